"""Job entry points that run the corpus operators on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import (
    cross_polytope,
    decontamination,
    jaccard,
    merge_dropout,
    merkle,
    order_minhash,
    packing,
    personal_data,
    quality,
    repeats,
    toxicity,
    warc_reader,
    warc_writer,
    whitening,
)
from sunledger.llm.corpus import read_table, refresh_char_count, select_texts
from sunledger.llm.labelled import in_fold
from sunledger.sources.workspace import resolve_output_folder, write_table

DECISION_THRESHOLD = 0.7


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by word n-gram Jaccard similarity and count each document's matches."""
    return jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), words, threshold
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.5, iterations: int = 3
) -> DataFrame:
    """List the PII spans in each document as kind:start:end, with offsets in code points.

    The per-kind counts and `base_sha256` cover only exact-format matches, which do not depend
    on the rest of the corpus. `spans` also includes likely secrets and the `n_discovered`
    spans learned from context.
    """
    docs = read_table(spark, data_dir, "documents")
    detections = personal_data.find_personal_data(docs, min_confidence, iterations)
    seed_spans = F.filter(
        "spans", lambda span: span.seed & span.kind.isin(*personal_data.EXACT_KINDS)
    )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(seed_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.EXACT_KINDS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: ~span.seed))
        .cast("long")
        .alias("n_discovered"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = quality.fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    score = quality.quality_score(F.col("text"), model)
    return _select_predictions(docs.select("doc_id", score.alias("score")), held_out)


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and keep the first per cluster."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return cross_polytope.find_near_duplicate_vectors(embeddings, threshold)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = toxicity.fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, which changes gradually with edits."""
    signature = order_minhash.fingerprint(F.col("text")).alias("fingerprint")
    return select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", signature
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 1024,
) -> DataFrame:
    """Build a plan that packs document chunks into as few training sequences as possible.

    Each chunk's token ids are replaced by their checksum, so only the plan is shuffled.
    """
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(docs, tokenizer, capacity)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, docs.count(), capacity)


def suffix_array_dedup(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 400,
    passage_length: int = repeats.PASSAGE_BYTES,
) -> DataFrame:
    """Remove long substrings that are duplicated in the corpus from each document.

    Returns removal counts, the remaining `text` and the removed `spans` as byte offsets. A
    shared fifty-word paragraph can be too short to be removed, so all repeats of at least
    `passage_length` bytes are reported in `passages`, which cover `n_repeated` bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    deduped = repeats.remove_repeats(docs, min_length, passage_length=passage_length)
    repeated_bytes = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
        "spans",
        repeated_bytes.alias("n_repeated"),
        "passages",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and list the records."""
    folder = f"{resolve_output_folder(spark, output)}/archives"
    warc_writer.write_archives(read_table(spark, data_dir, "pages"), folder)
    headers = F.col("headers")
    return warc_reader.read_archives(spark, folder).select(
        warc_writer.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc_writer.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
        "error",
    )


def sentencepiece_dropout(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document with BPE-dropout for one epoch and check that it round-trips."""
    docs = read_table(spark, data_dir, "documents")
    bpe_model = merge_dropout.SentencePieceBPEModel.load(model)
    encoded = merge_dropout.encode(docs, bpe_model, dropout, seed)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "lossless"
    )


def benchmark_decontamination(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = decontamination.WINDOW_WORDS,
    index: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Report which documents contain benchmark passages and how many of their words match.

    Writes the corpus index unless `index` points to one from an earlier run. If `clean` is set,
    also writes `documents` with the contaminated passages removed.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, output)
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = decontamination.find_contamination(
        _load_or_build_index(docs, folder, index), benchmark, window
    )
    if clean:
        cleaned = decontamination.remove_contamination(docs, matches)
        write_table(refresh_char_count(cleaned), f"{folder}/documents.parquet")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def leaked_benchmark_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = decontamination.WINDOW_WORDS,
    index: str | None = None,
) -> DataFrame:
    """Count the documents that each benchmark item leaked into.

    A model already trained on the corpus can still be evaluated on the items with no leaks.
    Writes the corpus index unless `index` points to one from an earlier run.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, output)
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = decontamination.find_contamination(
        _load_or_build_index(docs, folder, index), benchmark, window
    )
    return decontamination.find_leaked_items(benchmark, matches)


def merkle_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Merkle `manifest` whose root digest covers all documents, and return its leaves."""
    docs = read_table(spark, data_dir, "documents")
    manifest = merkle.build_manifest(
        docs, f"{resolve_output_folder(spark, output)}/manifest"
    )
    return manifest.leaves.withColumn("root", F.lit(manifest.root).cast("string"))


def audit_documents(
    spark: SparkSession, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """Verify each document against a manifest and flag modified or missing documents.

    `manifest` is a folder written by `merkle_manifest` and defaults to the one in `data_dir`. An
    id with missing rows gets one extra output row, which has no proof and is not verified.
    """
    saved_manifest = merkle.Manifest.read(spark, manifest or f"{data_dir}/manifest")
    docs = read_table(spark, data_dir, "documents")
    status_columns = {
        "root": F.lit(saved_manifest.root).cast("string"),
        "verified": F.lit(False),
    }
    missing = (
        merkle.find_missing_documents(saved_manifest, docs)
        .drop("n_missing")
        .withColumns(status_columns)
    )
    return audit_report(saved_manifest, docs).unionByName(
        missing, allowMissingColumns=True
    )


def audit_report(manifest: merkle.Manifest, docs: DataFrame) -> DataFrame:
    """Return the result of `merkle.audit` with each proof replaced by its digest."""
    audited = merkle.audit(manifest, docs).withColumn(
        "proof", merkle.proof_digest(F.col("proof"))
    )
    return audited.withColumnRenamed("proof", "proof_sha256")


def embedding_whitening(
    spark: SparkSession,
    data_dir: str,
    components: int = 4,
    output: str | None = None,
    fitted: str | None = None,
) -> DataFrame:
    """Compute each valid embedding's whitened coordinates on the top principal components.

    `deviation` grows quadratically with `n` and is null if it overflows 64 bits;
    `wide_deviation` is the same value with 38 digits of precision. A zero-variance component
    has an explained variance of 0 and null coordinates.

    The model is written to `output` as `whitening.json`. Passing that file as `fitted` skips
    fitting, so new vectors are projected into the same space as the earlier ones.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    if fitted:
        model = whitening.WhiteningModel.read(spark, fitted)
    else:
        model = whitening.fit_whitening(embeddings, components)
    if output:
        model.write(spark, f"{output}/whitening.json")
    component_numbers = list(
        range(1, 1 + min(components, len(model.sums) or components))
    )
    component_index = F.col("component") - 1
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whitening.whiten(embeddings, model)
        .withColumn("component", F.explode(F.lit(component_numbers)))
        .select(
            "vec_id",
            "component",
            F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            F.get("whitened", component_index).alias("whitened"),
            F.zeroifnull(F.get(explained, component_index)).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
            F.col("deviation").alias("wide_deviation"),
        )
    )


def _load_or_build_index(
    docs: DataFrame, folder: str, index_path: str | None
) -> DataFrame:
    if index_path:
        return docs.sparkSession.read.parquet(index_path)
    return write_table(decontamination.build_index(docs), f"{folder}/index.parquet")


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
