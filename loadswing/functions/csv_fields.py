"""Column expressions for parsing individual lines of the plants' CSV exports.

Spark's CSV reader applies a schema by position, trims, and coerces malformed values. Exports
vary in layout from file to file and must be validated strictly, line by line.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps export header names to output column names.
HEADER_NAMES = {
    "Local_time": "local_time",
    "Unit": "unit",
    "RunNumber": "run_number",
    "MWSEL": "mwsel",
}
# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|-?inf)\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(_LINE_PATTERN), F.transform(fields, unquote))


def parse_header(first_line: Column) -> Column:
    """Strip any byte order mark from a file's first line and split it into fields."""
    return split_fields(F.regexp_replace(first_line, r"\A\uFEFF", ""))


def find_header_indices(header: Column) -> Column:
    """Return the first 0-based index of each of `HEADER_NAMES`, ignoring case, or -1 if absent."""
    lowercase_header = F.transform(
        header, lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )
    indices = [
        F.array_position(lowercase_header, name.lower()) - 1 for name in HEADER_NAMES
    ]
    return F.array(*(F.coalesce(index, F.lit(-1)).cast("int") for index in indices))


def extract_extra_fields(
    fields: Column, header: Column, known_indices: Column
) -> Column:
    """Map header names to the fields outside `known_indices`, or return null if there are none.

    To keep map keys unique, later occurrences of a duplicate name are suffixed with a newline and
    their index. A header name cannot contain a newline, so these keys never collide.
    """

    def to_map_entry(field: Column, index: Column) -> Column:
        name = F.get(header, index)
        is_first = F.array_position(header, name) == index + 1
        key = F.when(is_first, name).otherwise(
            F.concat_ws("\n", name, index.cast("string"))
        )
        return F.when(
            ~F.array_contains(known_indices, index),
            F.struct(key, null_if_missing(field)),
        )

    entries = F.array_compact(F.transform(fields, to_map_entry))
    return F.when(F.size(header) > len(HEADER_NAMES), F.map_from_entries(entries))


def null_if_missing(field: Column) -> Column:
    """Replace any of `MISSING_TOKENS` with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse_time(field: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with up to six fractional digits, or return null if invalid."""
    return F.when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))


def parse_integer(field: Column) -> Column:
    """Parse an optionally signed 64-bit integer, or return null if invalid."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def parse_number(field: Column) -> Column:
    """Parse inf, -inf or a decimal with optional sign and exponent, or return null if invalid."""
    return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast("double"))
