"""Parse CSV stored in a string column, for files whose headers may differ.

Spark's CSV source maps all files in a directory to one header by position, and
cannot distinguish a line with missing fields from one with trailing empty fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
NULL_VALUES = ("", "NA")

# Matches a comma and the following field. Group 1 is the field without its enclosing quotes.
# An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',"?((?<=,")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?'
# Matches a field that may have quoted line breaks, plus anything up to the next comma or line end.
_MULTILINE_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_lines(content: Column | str) -> Column:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    return F.array_remove(
        F.split(F.ltrim(content, F.lit(BYTE_ORDER_MARK)), r"\r?\n"), ""
    )


def split_multiline_records(content: Column | str) -> Column:
    """Split like `split_lines`, but preserve line breaks inside quoted fields."""
    text = F.ltrim(content, F.lit(BYTE_ORDER_MARK))
    record_pattern = f"{_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 0), "")


def split_fields(line: Column | str) -> Column:
    """Split a line into raw fields for `parse_string_field` or `parse_numeric_field`."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def count_fields(line: Column | str) -> Column:
    return F.array_size(split_fields(line))


def unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_string_field(field: Column) -> Column:
    """Return the unescaped field value, or null if it is empty."""
    return F.when(field != "", unescape_quotes(field))


def is_decimal(field: Column) -> Column:
    return field.rlike(_DECIMAL_PATTERN)


def parse_numeric_field(field: Column) -> Column:
    """Parse a decimal field as a double. Other values, such as `NA` and `NaN`, become null."""
    return F.when(is_decimal(field), field.cast("double"))
