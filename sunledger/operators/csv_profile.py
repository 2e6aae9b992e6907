"""Profile CSV files, inferring column types from each file's values rather than column names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.csv_text import NULL_VALUES, parse_numeric_field, split_fields
from sunledger.functions.rows import evaluated_once
from sunledger.sources.history_csv import split_files


def profile_files(files: DataFrame) -> DataFrame:
    """Return the inferred `kind`, counts and numeric min/max for each file and column.

    `kind` is `empty`, `number`, `text` or `mixed`. Lines that do not match the header count as
    rows but contribute no values. A file without a header yields one row at position -1. Cells
    are aggregated map-side, so only the aggregates are shuffled.
    """
    lines = (
        split_files(files)
        .withColumn("part_rows", F.size("lines"))
        .select(
            "file_id",
            "header",
            "part_rows",
            # Prepend a null line so every column gets an output row, even if the file has no data.
            F.explode(F.array_prepend("lines", F.lit(None).cast("string"))).alias(
                "line"
            ),
        )
    )
    num_columns = F.array_size("header")
    cells = F.coalesce(split_fields("line"), F.array_repeat(F.lit(""), num_columns))
    value_count = F.col("value_count")
    number_count = F.col("number_count")
    kind = (
        F.when(value_count == 0, "empty")
        .when(number_count == value_count, "number")
        .when(number_count == 0, "text")
    )
    key_cols = ["file_id", "position", "column_name"]
    stat_cols = [value_count, number_count, "min_number", "max_number"]
    return (
        lines.withColumn("cells", evaluated_once(cells))
        .filter(F.array_size("cells").eqNullSafe(num_columns))
        .select("*", F.posexplode_outer("cells").alias("index", "cell"))
        .withColumns(
            {
                "position": F.coalesce("index", F.lit(-1)),
                "column_name": F.get("header", "index"),
                "column_count": F.zeroifnull(num_columns),
                "number": parse_numeric_field(F.col("cell")),
            }
        )
        .groupBy(*key_cols, "column_count")
        .agg(
            F.sum(F.when(F.isnull("line"), F.col("part_rows"))).alias("row_count"),
            F.count_if(~F.col("cell").isin(*NULL_VALUES)).alias("value_count"),
            F.count("number").alias("number_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
        .withColumn("kind", kind.otherwise("mixed"))
        .select(*key_cols, "row_count", "column_count", "kind", *stat_cols)
    )
