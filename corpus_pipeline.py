"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. All but the last preserve the schema of `docs` and keep `n_chars` in sync
with the text. Extra columns pass through regardless of their names, long texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import jaccard, packing, personal_data, quality, repeats
from sunledger.llm.corpus import read_table, refresh_char_count, read_tokenizer_file
from sunledger.llm.jobs import DECISION_THRESHOLD
from sunledger.llm.repeats import PASSAGE_BYTES
from sunledger.sources.workspace import (
    scoped_materializer,
    resolve_output_folder,
    write_table,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels.quality`.

    Null and empty texts are scored like any other, and duplicate rows get the same result.
    If there are no labelled documents to train on, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    model = quality.fit_quality_model(docs, labels)
    if not model.n_examples:
        return docs
    return docs.filter(
        quality.quality_score(F.col("text"), model) >= DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Texts with no words are never clustered and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that become empty.

    Texts that were already null or empty are kept unchanged.
    """
    row_template = (
        F.struct("*").withField("text", F.when(F.isnotnull("text"), "")).alias("row")
    )
    deduped_df = repeats.remove_repeats(
        docs.select("doc_id", "text", row_template), PASSAGE_BYTES, ["row"]
    )
    updated_row = F.col("row").withField("text", F.concat("row.text", "text"))
    filtered_df = deduped_df.filter((F.col("text") != "") | (F.col("n_bytes") == 0))
    return refresh_char_count(
        filtered_df.select(updated_row.alias("row")).select("row.*")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, numbers, secrets and learned identifiers with type placeholders.

    No rows are dropped. Null and empty texts are unchanged, and duplicates are redacted identically.
    """
    return refresh_char_count(personal_data.redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null as empty, and pack its pieces into 1024-token sequences."""
    pieces = packing.tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_pieces(pieces, docs.count())


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet.

    The packed pieces are written to `pieces.parquet` under `output` and returned.
    """
    # Fail fast on a missing tokenizer rather than after four stages.
    read_tokenizer_file(None, packing.DEFAULT_TOKENIZER)
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scoped_materializer() as materializer:
        for _, stage in cleaning_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        output_path = f"{resolve_output_folder(spark, output)}/pieces.parquet"
        return write_table(packing_stage(spark, docs, sf_dir), output_path)
