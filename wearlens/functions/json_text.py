"""Parse a column of JSON text, rejecting truncated or malformed documents."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, from_json, lit, size, when

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def is_complete_json_object(text: Column) -> Column:
    """Check that the text is exactly one complete, non-empty JSON object. Never returns null.

    ``from_json`` stops after the first value and can return partial results for truncated input. Parsing the text
    as the first of two array elements, with a placeholder schema, forces it to validate the entire input.
    """
    items = from_json(
        concat(lit("["), text, lit(",null]")), "array<struct<_: string>>", _OPTIONS
    )
    return coalesce(text.rlike(r'^\s*+\{\s*+"') & (size(items) == 2), lit(False))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the fields declared in ``schema``, returning null unless the text is a complete, non-empty object."""
    return when(is_complete_json_object(text), from_json(text, schema, _OPTIONS))
