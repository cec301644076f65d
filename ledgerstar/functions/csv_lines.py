"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes and applies one header to all files. Ingestion needs
stricter handling: each line is validated against its own file's header and quarantined if malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# A field either contains no double quotes or is fully quoted with inner quotes doubled. Possessive
# quantifiers prevent backtracking, so matching is linear in the line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a single leading byte-order mark (BOM), if present."""
    return regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the line is malformed."""
    is_well_formed = line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_fields`` and unescape doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def to_id(value: Column) -> Column:
    """Parse an optionally signed integer as a bigint. Return null on invalid input or overflow."""
    return when(value.rlike(r"^[+-]?\d++\z"), value.try_cast("bigint"))


def to_number(value: Column) -> Column:
    """Parse optionally signed digits with an optional fractional part as a double. Return null for other input."""
    return when(value.rlike(r"^[+-]?\d++(?:\.\d++)?\z"), value.try_cast("double"))
