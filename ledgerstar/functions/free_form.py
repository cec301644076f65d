"""Last-resort parser for free-form date strings that match no known format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def _build_names_pattern(*names: str) -> str:
    """Build a regex that matches any of the names or their three-letter abbreviations."""
    return "|".join(f"{name}|{name[:3]}" for name in names)


_DAY = r"(\d\d?)"
_MONTH_NAME = f"({_build_names_pattern(*MONTHS)})"
_MONTH = "(0?[1-9]|1[0-2])"
_YEAR = r"(\d{4})"
_ORDINAL_SUFFIX_PATTERN = "(?:st|nd|rd|th)?"
_MINUTES_SECONDS_PATTERN = r"(:\d\d?(?::\d\d?(?:\.\d{1,6})?)?)"
_TIMEZONE_PATTERN = r"(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d))?\z"

# Ordered (pattern, replacement) rules: '?<text>' becomes '<year>-<month>-<day>;<rest>', then ';<rest>' becomes ' <time>'.
# The first matching date rule consumes the '?' marker, and the first matching time rule consumes the ';' marker.
_REWRITE_RULES = (
    (rf"^\?(?:{_build_names_pattern(*WEEKDAYS)}) ", "?"),
    (rf"^\?{_DAY}{_ORDINAL_SUFFIX_PATTERN}([ -]){_MONTH_NAME}\2{_YEAR}", "$4-$3-$1;"),
    (rf"^\?{_MONTH_NAME}([ -]){_DAY}{_ORDINAL_SUFFIX_PATTERN}\2{_YEAR}", "$4-$1-$3;"),
    (rf"^\?{_YEAR}([-/.]){_MONTH}\2{_DAY}", "$1-$3-$4;"),
    (rf"^\?{_MONTH}([-/.]){_DAY}\2{_YEAR}", "$4-$1-$3;"),
    (rf"^\?{_DAY}([-/.]){_MONTH}\2{_YEAR}", "$4-$3-$1;"),
    *(
        (f"-(?:{_build_names_pattern(name)})-", f"-{number}-")
        for number, name in enumerate(MONTHS, start=1)
    ),
    (r";\z", " 0:0"),
    (rf";[ t]12{_MINUTES_SECONDS_PATTERN} ?[ap]m{_TIMEZONE_PATTERN}", " 0$1"),
    (
        rf";[ t](0?[1-9]|1[01]){_MINUTES_SECONDS_PATTERN} ?[ap]m{_TIMEZONE_PATTERN}",
        " $1$2",
    ),
    (rf";[ t](\d\d?){_MINUTES_SECONDS_PATTERN}{_TIMEZONE_PATTERN}", " $1$2"),
)
_NORMALIZED_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d+-\d+ [\d:.]+\z"


def parse_free_form_date(text: Column) -> Column:
    """Read texts such as 'Wed, 27 Mar 2024 16:05:09 +0700', 'March 3rd, 2024 4:05 PM' or '27.03.2024'; else null.

    Case, commas, extra blanks and a leading weekday don't count. The month comes before the day where both
    orders would fit. A zone is ignored and the wall-clock time kept. Nothing is ever filled in from the clock.
    """
    cleaned_text = concat(lit("?"), trim(regexp_replace(lower(text), "[ ,]+", " ")))
    normalized_text = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), _REWRITE_RULES, cleaned_text
    )
    pm_offset = make_dt_interval(
        hours=when(lower(text).contains("pm"), 12).otherwise(0)
    )
    return (
        regexp_extract(normalized_text, _NORMALIZED_TIMESTAMP_PATTERN, 0).try_cast(
            "timestamp_ntz"
        )
        + pm_offset
    )
