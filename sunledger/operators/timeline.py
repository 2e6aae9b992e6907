"""Parse service responses, `{"days": [{"hours": [...]}]}`, into one row per hour.

Decoding, validating, flattening and adding time keys parse each body once, in the JVM,
without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import parse_date, parse_datetime
from sunledger.functions.json_text import json_type, parse_json_document
from sunledger.schema import HOUR_KEYS, to_ddl, json_fields

GOOD_OUTCOMES = ("ok", "empty")


def build_hour_schema(
    elements: Sequence[str] = HOUR_KEYS, extra_fields: Mapping[str, str] | None = None
) -> str:
    """Build the DDL schema for decoding an hour. Keys outside it are skipped, not converted."""
    fields = {
        **json_fields(["date", "time", "datetime", *elements]),
        **(extra_fields or {}),
    }
    return f"struct<{to_ddl(fields)}>"


def decode_payloads(responses: DataFrame, hour_schema: str | None = None) -> DataFrame:
    """Add each body's `days`, decoding hours as `hour_schema`; null if there is no such list."""
    day_schema = (
        f"struct<datetime string, hours array<{hour_schema or build_hour_schema()}>>"
    )
    return responses.withColumn(
        "days", parse_json_document("body", f"struct<days array<{day_schema}>>")["days"]
    )


def summarize_days(decoded: DataFrame) -> DataFrame:
    """Return the hour count per response and decoded day; null if the day has no hours list."""
    days = decoded.select(
        "response_id", F.posexplode_outer("days").alias("day_pos", "day")
    )
    return (
        days.filter(F.col("day_pos").isNotNull())
        .select(
            "response_id",
            "day_pos",
            parse_date(F.col("day.datetime")).alias("date"),
            F.array_size("day.hours").alias("hours"),
        )
        .distinct()
    )


def check_responses(decoded: DataFrame) -> DataFrame:
    """Add each response's `outcome` and its number of usable `hours`.

    The outcome is the first match among `transport_error`, `http_error`,
    `malformed`, `empty` and `ok`. A body is well-formed if every day has a list of
    hours, and every hour and its day have a `datetime`.
    """

    def is_well_formed(day: Column) -> Column:
        has_date = day["datetime"].isNotNull()
        return F.forall(
            day["hours"], lambda hour: has_date & hour["datetime"].isNotNull()
        )

    hour_count = F.aggregate(
        "days", F.lit(0), lambda acc, day: acc + F.size(day["hours"])
    )
    outcome = (
        F.when(F.col("error").isNotNull(), "transport_error")
        .when(is_http_error(), "http_error")
        .when(~F.forall("days", is_well_formed).eqNullSafe(True), "malformed")
        .when(hour_count == 0, "empty")
        .otherwise("ok")
    )
    usable_hours = (
        F.when(F.col("outcome") == "ok", hour_count).otherwise(0).cast("bigint")
    )
    return decoded.withColumn("outcome", outcome).withColumn("hours", usable_hours)


def is_http_error() -> Column:
    return F.col("status").between(400, 599)


def is_good_response() -> Column:
    return F.col("outcome").isin(*GOOD_OUTCOMES)


def check_raw_responses(responses: DataFrame) -> DataFrame:
    """Run `check_responses` on raw responses, decoding only the fields it needs."""
    return check_responses(decode_payloads(responses, "struct<datetime string>")).drop(
        "days"
    )


def flatten_hours(
    checked: DataFrame, keep_cols: Sequence[str], strict: bool = False
) -> DataFrame:
    """Explode valid responses into hourly rows: `keep_cols`, `pos` in body order, `day`, `hour`.

    Invalid responses produce no rows, or fail the job if `strict` is set.
    """

    def attach_date_to_hours(day: Column) -> Column:
        date = day["datetime"].alias("day")
        return F.transform(
            day["hours"], lambda hour: F.struct(date, hour.alias("hour"))
        )

    hours = F.when(
        is_good_response(), F.flatten(F.transform("days", attach_date_to_hours))
    )
    if strict:
        hours = hours.otherwise(
            F.raise_error(F.concat(F.lit("Bad response: "), "outcome"))
        )
    exploded = checked.select(*keep_cols, F.posexplode(hours).alias("pos", "entry"))
    return exploded.select(*keep_cols, "pos", "entry.*")


def add_hour_keys(flattened: DataFrame) -> DataFrame:
    """Replace `day` and `hour` with `date`, `time`, the combined `ts` and the hour's fields.

    The date comes from the day and the time from the hour's `datetime`, unless the
    hour has its own `date` or `time`.
    """
    date = F.coalesce("hour.date", "day")
    time = F.coalesce("hour.time", "hour.datetime")
    fields = [
        name
        for name in flattened.schema["hour"].dataType.names
        if name not in ("date", "time")
    ]
    return flattened.select(
        *[name for name in flattened.columns if name not in ("day", "hour")],
        parse_date(date).alias("date"),
        time.alias("time"),
        parse_datetime(F.concat(date, F.lit("T"), time)).alias("ts"),
        *[f"hour.`{name}`" for name in fields],
    )


def parse_response_hours(
    responses: DataFrame,
    keep_cols: Sequence[str],
    hour_schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode, validate and flatten raw responses, then add time keys."""
    checked = check_responses(decode_payloads(responses, hour_schema))
    return add_hour_keys(flatten_hours(checked, keep_cols, strict))


def get_latest_response_hours(
    responses: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Return the hours of each location's latest valid, non-empty response."""
    checked = check_responses(decode_payloads(responses, build_hour_schema(elements)))
    # `max_by` skips rows whose sort key is null. A filter would parse each body a second time.
    sort_key = F.when(F.col("outcome") == "ok", F.struct("fetched_at", "response_id"))
    latest = checked.groupBy("location").agg(
        F.max_by(F.struct("response_id", "outcome", "days"), sort_key).alias("response")
    )
    flattened = flatten_hours(
        latest.select("location", "response.*"), ["location", "response_id"]
    )
    return add_hour_keys(flattened)


def explode_hour_keys(responses: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode valid responses into one row per hour and JSON key: `key_name` and `has_value`."""
    checked = check_responses(decode_payloads(responses, "map<string, string>"))
    keys = flatten_hours(checked, keep_cols).select(
        *keep_cols, F.explode("hour").alias("key_name", "value")
    )
    return keys.select(
        *keep_cols, "key_name", F.col("value").isNotNull().alias("has_value")
    )


def extract_extra_keys(responses: DataFrame) -> DataFrame:
    """Extract the hourly JSON keys that are not in the fixed schema, with their type and value.

    Only bodies containing such a key are parsed again, as variants to preserve their types.
    """

    def filter_extra_keys(hour: Column) -> Column:
        return F.map_filter(hour, lambda key, _: ~key.isin(*HOUR_KEYS))

    has_extra_keys = F.exists(
        "days",
        lambda day: F.exists(
            day["hours"], lambda hour: F.size(filter_extra_keys(hour)) > 0
        ),
    )
    candidates = check_responses(
        decode_payloads(responses, "map<string, string>")
    ).select(
        "response_id",
        "outcome",
        F.when(is_good_response() & has_extra_keys, F.col("body")).alias("body"),
    )
    hours = flatten_hours(
        decode_payloads(candidates, "map<string, variant>"), ["response_id"]
    )

    value = F.col("value")
    value_type = F.col("json_type")
    return (
        hours.select("response_id", "pos", F.explode(filter_extra_keys(F.col("hour"))))
        .withColumn("json_type", json_type(value))
        .select(
            "response_id",
            "pos",
            F.col("key").alias("key_name"),
            value_type,
            F.when(value_type == "number", value.cast("double")).alias("value_num"),
            F.when(value_type.isin("string", "boolean"), value.cast("string")).alias(
                "value_text"
            ),
            F.when(value_type.isin("array", "object"), F.to_json(value)).alias(
                "value_json"
            ),
        )
        .distinct()
    )
