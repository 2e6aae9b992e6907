"""Match location names to sites despite differences in case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_locations(location_refs: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the row count and suggested site for each unmatched `location` per `table_name`.

    Names match if they differ only in case and whitespace. `candidates` counts
    the matching sites, and `site` is set only if there is exactly one.
    """
    normalized_name = F.regexp_replace(F.lower("location"), r"\s", "")
    site_lookup = sites.groupBy(normalized_name.alias("plain")).agg(
        F.count("*").alias("candidates"), F.min("location").alias("site")
    )
    return (
        location_refs.dropna(subset="location")
        .groupBy("table_name", "location")
        .agg(F.count("*").alias("row_count"))
        .join(sites, "location", "left_anti")
        .withColumn("plain", normalized_name)
        .join(site_lookup, "plain", "left")
        .select(
            "table_name",
            "location",
            "row_count",
            F.zeroifnull("candidates").alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("site")).alias("site"),
        )
    )
