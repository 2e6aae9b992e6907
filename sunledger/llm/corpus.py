"""Corpus table readers and document helpers shared by all operators."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.sources.tables import Tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its stored schema."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def select_texts(docs: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select `doc_id`, `text` (with null replaced by an empty string) and `extra_columns`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_columns)


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if `docs` has that column."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(dtype)) if dtype else docs


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a 96-bit key for joining results back to rows, even with null or duplicate ids.

    Only rows with the same id and content share a key, so duplicate texts do not cause skew.
    """
    composite_key = F.concat_ws(
        ":", F.col(id_column).cast("string"), F.xxhash64(content_column).cast("string")
    )
    return F.coalesce(
        F.unhex(F.substring(F.md5(composite_key), 1, 24)), F.lit(b"")
    ).alias("row_key")


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, falling back to `default_name` in `TOKENIZER_DIR` if none is given."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or set TOKENIZER_DIR to where {default_name} is"
        )
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
