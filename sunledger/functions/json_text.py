"""Parse and serialize JSON stored in a string column."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel key is random so that input documents cannot spoof it.
_END_SENTINEL = uuid4().hex


def parse_json_document(text: Column | str, data_type: str) -> Column:
    """Parse a JSON document, returning null if it is truncated, invalid or has trailing data.

    A value of the wrong type becomes null without affecting other values.
    `from_json` also tolerates a malformed ending, so the document is wrapped in
    an object with a trailing sentinel key that the parser must reach.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(f',"{_END_SENTINEL}":null}}'))
    parsed = F.from_json(wrapped, f"map<string, {data_type}>", _STRICT_JSON_OPTIONS)
    expected_keys = F.lit(["value", _END_SENTINEL])
    # Bind the result to a lambda variable to avoid parsing the JSON twice.
    return F.transform(
        F.array(parsed), lambda doc: F.when(F.map_keys(doc) == expected_keys, doc.value)
    )[0]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_name = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(type_name.isin("boolean", "string", "array", "object"), type_name)
        .otherwise("number")
    )


def to_json_string(text: Column) -> Column:
    """Serialize a string as a JSON string literal, or `null`."""
    json_array = F.to_json(F.array(text))
    return F.btrim(json_array, F.lit("[]"))


def to_json_number(number: Column) -> Column:
    """Serialize a finite number as JSON, or `null`."""
    return F.coalesce(number.cast("string"), F.lit("null"))


def to_json_array(items: Column, indent: int | None, depth: int) -> Column:
    """Format already serialized items as a JSON array nested `depth` levels deep."""
    return (
        F.when(items.isNull(), "null")
        .when(F.size(items) == 0, "[]")
        .otherwise(_format_json_container("[", items, "]", indent, depth))
    )


def to_json_object(
    members: Mapping[str, Column], indent: int | None, depth: int
) -> Column:
    """Format already serialized values as a JSON object nested `depth` levels deep."""
    pairs = [F.concat(F.lit(f'"{key}": '), value) for key, value in members.items()]
    return _format_json_container("{", F.array(*pairs), "}", indent, depth)


def _format_json_container(
    opening: str, items: Column, closing: str, indent: int | None, depth: int
) -> Column:
    if not indent:
        return F.concat(F.lit(opening), F.array_join(items, ", "), F.lit(closing))
    outer_indent = "\n" + " " * indent * depth
    inner_indent = outer_indent + " " * indent
    body = F.array_join(items, "," + inner_indent)
    return F.concat(F.lit(opening + inner_indent), body, F.lit(outer_indent + closing))
