"""Strictly typed accessors for JSON in VARIANT columns. Values of the wrong type are returned as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of body"


def parse_document(body: Column) -> Column:
    """Parse `body` as a VARIANT, returning null unless the entire string is a single valid JSON value."""
    # The parser stops after the first complete value, so append a sentinel to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def cast_to_schema(value: Column, schema: str) -> Column:
    """Cast `value` to a nested schema. Fields that do not match the schema become null."""
    return F.try_variant_get(value, "$", schema)


def text(value: Column, path: str = "$") -> Column:
    """Extract the JSON string at `path`. Only strings can be cast to binary, so the cast is a cheap type check."""
    return F.try_variant_get(value, path, "binary").cast("string")


def localized_text(value: Column) -> Column:
    """Extract text stored either as a plain string or as `{"default": text}`."""
    return F.coalesce(text(value, "$.default"), text(value))


def number(value: Column, kind: str = "double") -> Column:
    """Extract a JSON number as type `kind`, or null if it does not fit.

    Non-numeric values serialize with quotes, brackets or letters, so they fail the cast.
    """
    return F.to_json(value).try_cast(kind)
