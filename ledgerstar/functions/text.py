"""String helpers for length checks, null markers and name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    like,
    lit,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    trim,
    upper,
    when,
)

# Strings that CSV producers use to represent missing values.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def longer_than(text: Column | str, max_length: int) -> Column:
    """Return whether ``text`` exceeds ``max_length`` code points, or false if it is null."""
    return coalesce(length(text) > max_length, lit(False))


def nullify_missing_values(text: Column) -> Column:
    """Replace values listed in ``NULL_MARKERS`` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison: uppercase, trim and collapse repeated spaces. Return null if empty."""
    return nullif(regexp_replace(trim(upper(text)), " {2,}", " "), lit(""))


def contains_like_pattern(upper_name: Column | str, pattern: str | None) -> Column:
    """Return whether an uppercased name contains the LIKE ``pattern``. Only ``%`` and ``_`` are special characters."""
    escaped = replace(upper(lit(pattern).cast("string")), lit("\\"), lit("\\\\"))
    return like(upper_name, concat(lit("%"), escaped, lit("%")))


def folded(text: Column | str) -> Column:
    """Uppercase ``text`` and strip trailing spaces to mimic the default collation of many databases."""
    return rtrim(upper(text))


def equals(text: Column | str, value: str, ignore_case: bool = False) -> Column:
    """Return whether ``text`` equals ``value``, or false if it is null. ``ignore_case`` applies ``folded`` first."""
    if ignore_case:
        return folded(text).eqNullSafe(value.upper())
    return (col(text) if isinstance(text, str) else text).eqNullSafe(value)
