"""Hours with a typed column for every key that the service sent, whatever the keys are."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import parse_date
from sunledger.functions.json_text import json_type
from sunledger.functions.names import plain_name, unique_names
from sunledger.operators.timeline import (
    decode_payloads,
    flatten_hours,
    check_raw_responses,
)

MAX_COLUMNS = 2000
# The column type of each JSON type. Items and members become text, nested ones JSON text.
COLUMN_TYPES = {
    "array": "array<string>",
    "boolean": "boolean",
    "null": "string",
    "number": "double",
    "object": "map<string, string>",
    "string": "string",
}


class Field(NamedTuple):
    """A key of the hours, and the column that holds its values of the commonest JSON type."""

    key_name: str
    column_name: str
    kind: str
    value_count: int
    misfits: int
    min_number: float | None
    max_number: float | None


FIELD_SCHEMA = (
    "key_name string, column_name string, kind string, value_count bigint, misfits bigint, "
    "min_number double, max_number double"
)


def parse_untyped_hours(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each hour of each good response, stamped, with a map of its `members`."""
    decoded = decode_payloads(check_raw_responses(responses), "map<string, variant>")

    def own(key: str) -> Column:
        return F.col("hour")[key].try_cast("string")

    return flatten_hours(decoded, keep).select(
        *keep,
        "pos",
        parse_date(F.coalesce(own("date"), "day")).alias("date"),
        F.coalesce(own("time"), own("datetime")).alias("time"),
        F.col("hour").alias("members"),
    )


def discover_fields(hours: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """Every key of all `open_hours` but the `known`, with all of a `Field` but its column.

    Of equally common types, the first in the alphabet wins.
    """
    kind, n = F.col("kind"), F.col("n")
    number = F.when(
        kind == "number", F.col("members")[F.col("key_name")].try_cast("double")
    )
    best = F.min(F.struct((-n).alias("rarity"), kind, n, "low", "high"))
    return (
        _explode_member_types(hours, skipped=known)
        .withColumn("number", number)
        .groupBy("key_name", "kind")
        .agg(
            F.count_if(kind != "null").alias("n"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
        .groupBy("key_name")
        .agg(best.alias("best"), F.sum(n).alias("values"))
        .selectExpr(
            "key_name",
            "best.kind",
            "best.n AS value_count",
            "values - best.n AS misfits",
            "best.low AS min_number",
            "best.high AS max_number",
        )
    )


def choose_fields(
    keys: DataFrame, taken: Sequence[str], count: int = MAX_COLUMNS
) -> list[Field]:
    """Give a column to the `count` keys of `discover_fields` that have the most values.

    Column names are plain, and differ in more than case from each other and from `taken`.
    """
    chosen = keys.orderBy(F.desc("value_count"), "key_name").take(count)
    chosen.sort(
        key=lambda row: (plain_name(row.key_name) != row.key_name, row.key_name)
    )
    names = unique_names([row.key_name for row in chosen], taken)
    return [Field(column_name=name, **row.asDict()) for name, row in zip(names, chosen)]


def widen_hours(hours: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """The stamps of `open_hours` and a column per field, whose metadata has the exact key.

    `fields` are those discovered in these hours, so only keys with misfits need a type check.
    """

    def fitting(_: Column, kind: Column, value: Column) -> Column:
        return F.when(kind.isNull() | (json_type(value) == kind), value)

    def column(place: int, field: Field) -> Column:
        value = F.get("values", place).try_cast(COLUMN_TYPES[field.kind])
        return value.alias(field.column_name, metadata={"key_name": field.key_name})

    # One pass puts the members in the order of `fields`. A lookup per column would search the
    # map each time, in a generated method that soon grows too large for the JVM to compile.
    checks = _to_string_map(
        {field.key_name: field.kind if field.misfits else None for field in fields}
    )
    values = F.map_values(F.map_zip_with(checks, "members", fitting))
    columns = [column(place, field) for place, field in enumerate(fields)]
    return hours.withColumn("values", values).select(*get_key_columns(hours), *columns)


def find_rejected_values(hours: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """The values that `widen` leaves out: not of the `expected` type, or without any column."""
    kinds = _to_string_map({field.key_name: field.kind for field in fields})
    key, kind = F.col("key_name"), F.col("kind")
    return (
        _explode_member_types(
            hours, skipped=[field.key_name for field in fields if not field.misfits]
        )
        .withColumn("expected", kinds[key])
        .filter(~kind.eqNullSafe(F.col("expected")) & (kind != "null"))
        .withColumn("value_json", F.to_json(F.col("members")[key]))
        .drop("members")
    )


def get_key_columns(hours: DataFrame) -> list[str]:
    """The columns of `open_hours` that say which hour a row is."""
    return [name for name in hours.columns if name != "members"]


def _explode_member_types(hours: DataFrame, skipped: Sequence[str]) -> DataFrame:
    """Each hour once for every `key_name` but the `skipped`, with the `kind` of its value."""
    return (
        hours.select("*", F.explode("members").alias("key_name", "value"))
        .filter(~F.col("key_name").isin(*skipped))
        .withColumn("kind", json_type(F.col("value")))
        .drop("value")
    )


def _to_string_map(entries: Mapping[str, str | None]) -> Column:
    texts = [F.lit(text) for entry in entries.items() for text in entry]
    return F.create_map(*texts).cast("map<string, string>")
