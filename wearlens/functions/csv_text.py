"""Parse a column of CSV text into records, fields and typed values.

Spark's CSV reader applies one schema to a whole scan, whereas each input file has its own header.
These expressions resolve columns per file and run entirely in the JVM. A quote opens a quoted field only at the
start of a field. All regexes use possessive quantifiers, so they run in linear time and long fields cannot
overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

# The regex a field must match to be cast to each SQL type.
_VALUE_PATTERNS = {
    "int": r"^[+-]?[0-9]++\z",
    "bigint": r"^[+-]?[0-9]++\z",
    "double": r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def _with_trailing_newline(text: Column) -> Column:
    return concat(_strip_bom(text), lit("\n"))


def lines(text: Column) -> Column:
    """Split text with LF or CRLF line endings into non-empty lines."""
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    return array_remove(
        split(replace(_with_trailing_newline(text), lit("\r\n"), lit("\n")), "\n"), ""
    )


def records(text: Column) -> Column:
    """Split CSV text into non-empty records. Quoted fields may span lines, but all quotes must be closed."""
    matches = regexp_extract_all(_with_trailing_newline(text), lit(rf"\G({_RECORD})\n"))
    return array_remove(
        transform(matches, lambda record: regexp_replace(record, r"\r\z", "")), ""
    )


def has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & ~_strip_bom(text).rlike(
        rf"^{_RECORD}(?:\n{_RECORD})*+\z"
    )


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))


def _unquote(field: Column) -> Column:
    return when(
        field.startswith('"'), regexp_replace(field, '^"|"("?)', "$1")
    ).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them, stopping at any unclosed quote."""
    return when(
        record.contains('"'), transform(_split_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def header_index(header: Column, column_name: str) -> Column:
    """Return the 0-based index of the first exact match for ``column_name`` in the header, or -1 if absent."""
    return (array_position(header, column_name) - 1).cast("int")


def cast_field(field: Column, type_name: str) -> Column:
    """Cast a field to the given SQL type, returning null if it is empty or cannot be parsed."""
    if type_name == "string":
        return when(field != "", field)
    value = field.try_cast(type_name)
    is_valid = field.rlike(_VALUE_PATTERNS[type_name])
    if type_name == "int":
        # A single character only casts if it is a digit, so flag values can skip the regex.
        is_valid = (octet_length(field) == 1) | is_valid
    return when(
        is_valid & (F.abs(value) < float("inf")) if type_name == "double" else is_valid,
        value,
    )
