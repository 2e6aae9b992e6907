"""Convert local wall-clock hours to UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.history import HOUR_KEY, add_hour_key
from sunledger.operators.skew import salted_join
from sunledger.sources.workspace import materialize

ZONE_HOUR_KEY = ["timezone", "ts"]

# IANA names for fixed offsets, which Spark accepts but the JVM does not list.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def filter_valid_timezones(sites: DataFrame) -> DataFrame:
    """Return the sites whose `timezone` is a known IANA name."""
    return sites.filter(_is_known_zone(sites.sparkSession))


def build_utc_lookup(hours: DataFrame) -> DataFrame:
    """Map each distinct `timezone` and local `ts` to its `earlier` and `later` UTC instants.

    The two differ only for ambiguous times (a DST overlap), and are null for nonexistent
    times (a DST gap). Conversion is slow, and this lookup has at most one row per zone
    and hour regardless of the number of sites.
    """
    local_ts = F.col("ts")
    first_utc = F.col("first")
    second_utc = F.col("second")
    # Spark resolves an ambiguous time to its earlier instant. The later one, if it
    # exists, uses the UTC offset in effect 24 hours later.
    next_day_utc = first_utc + F.expr("INTERVAL 24 HOURS")
    earlier = F.when(_to_local(first_utc) == local_ts, first_utc)
    later = F.when(_to_local(second_utc) == local_ts, second_utc).otherwise(earlier)
    return materialize(
        hours.select(*ZONE_HOUR_KEY)
        .dropna()
        .distinct()
        .withColumn(
            "first", F.convert_timezone(F.col("timezone"), F.lit("UTC"), local_ts)
        )
        .withColumn("second", local_ts - (_to_local(next_day_utc) - next_day_utc))
        .select(*ZONE_HOUR_KEY, earlier.alias("earlier"), later.alias("later"))
    )


def history_to_utc(history_hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each history row's UTC timestamp, or the reason it could not be converted.

    `status` is `ok`, `no_zone`, `skipped` (a DST gap) or `repeated` (a DST overlap).
    When an export has several rows for an ambiguous time, the first one loaded
    gets the earlier instant.
    """
    site_zones = filter_valid_timezones(sites).select("location", "timezone")
    hours = add_hour_key(history_hours).select("row_id", "export_id", *HOUR_KEY)
    with_zone = materialize(
        salted_join(hours, site_zones, ["location"], "left", ["row_id"])
    )
    with_utc = materialize(
        salted_join(
            with_zone, build_utc_lookup(with_zone), ZONE_HOUR_KEY, "left", ["row_id"]
        )
    )

    # Only rows in the one ambiguous hour per year are shuffled again.
    is_ambiguous = F.coalesce(F.col("earlier") < F.col("later"), F.lit(False))
    ambiguous_rows = with_utc.filter(is_ambiguous)
    export_hour_key = [*HOUR_KEY, "export_id"]
    first_row_ids = ambiguous_rows.groupBy(*export_hour_key).agg(
        F.min("row_id").alias("first_row_id")
    )
    with_first_row_id = salted_join(
        ambiguous_rows, first_row_ids, export_hour_key, spread_by=["row_id"]
    )
    is_first = F.col("row_id") == F.col("first_row_id")
    status = (
        F.when(F.col("timezone").isNull(), "no_zone")
        .when(F.col("earlier").isNull(), "skipped")
        .when(is_ambiguous, "repeated")
        .otherwise("ok")
    )
    return with_first_row_id.unionByName(
        with_utc.filter(~is_ambiguous), allowMissingColumns=True
    ).select(
        "row_id",
        "location",
        F.col("ts").alias("local_ts"),
        status.alias("status"),
        F.when(is_first, F.col("earlier")).otherwise(F.col("later")).alias("utc_ts"),
    )


def _to_local(utc_ts: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.col("timezone"), utc_ts)


def _is_known_zone(spark: SparkSession) -> Column:
    """Check `timezone` against the JVM's zone IDs; Spark has no validator and fails on bad ones."""
    jvm_zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    zone_names = [*jvm_zone_ids.strip("[]").split(", "), *_FIXED_OFFSET_ZONES]
    return F.expr(f"timezone IN ({', '.join(map(repr, zone_names))})")
