"""URL path encoding and API key masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"

# Replacements that convert the form encoding produced by `url_encode` to URL path encoding.
_FORM_TO_PATH_ESCAPES = {"+": "%20", "*": "%2A", "%7E": "~", "%2C": ","}


def encode_path_segment(text: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits, commas and `-._~`."""
    encoded = F.url_encode(text)
    for form_escape, path_escape in _FORM_TO_PATH_ESCAPES.items():
        encoded = F.replace(encoded, F.lit(form_escape), F.lit(path_escape))
    return encoded


def decode_path_segment(segment: Column) -> Column:
    """Invert `encode_path_segment`. Input with invalid percent-encoding is returned unchanged."""
    return F.coalesce(
        F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
    )


def mask_api_keys(message: Column | str) -> Column:
    """Mask every value after `key=`, up to the next `&`, whitespace or end of string."""
    return F.regexp_replace(message, r"key=[^&\s]*", f"key={MASK}")


def mask_api_keys_in_body(body: Column) -> Column:
    """Mask like `mask_api_keys`, but also stop at quotes and tags to keep JSON and HTML intact."""
    masked = F.regexp_replace(body, r"""\bkey=[^&\s"'<\\]*""", f"key={MASK}")
    return F.when(body.contains("key="), masked).otherwise(body)
