"""Date parsing for source feeds, and calendar arithmetic on wall-clock timestamps.

All timestamps are ``timestamp_ntz``. The session time zone is never applied,
so times that fall in a daylight saving gap are preserved as written.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    find_in_set,
    hour,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    trunc,
    when,
)

# Expected feed formats, in priority order. ``y`` matches four digits, ``dd`` and ``MM`` match two,
# and other numeric fields match one or two. A space matches one or more spaces.
DECLARED_FORMATS = (
    "dd-M-y H:m:s",
    "y-M-d H:m:s",
    "y-M-d",
    "d/M/y H:m:s",
    "M/d/y H:m:s",
)

# Fallback formats, tried in order and ignoring surrounding spaces. Brackets mark optional parts, ``Mon`` is an
# English month abbreviation and ``f`` is one to six fractional digits. Month-first takes priority over day-first.
FALLBACK_FORMATS = (
    "yMMdd",
    "y",
    "d Mon y",
    "y-M-dTH:m:s[.f]",
    "y-M-d[ H:m[:s[.f]]]",
    "y/M/d[ H:m[:s[.f]]]",
    "M-d-y[ H:m[:s[.f]]]",
    "d-M-y[ H:m[:s[.f]]]",
    "M/d/y[ H:m[:s[.f]]]",
    "d/M/y[ H:m[:s[.f]]]",
)

FALLBACK = "fallback"
UNPARSEABLE = "none"
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Month tokens only match 1 to 12, so a string that matches a format but is an invalid date, such as 30 February,
# can't be valid in a later format either. Only the first matching format needs to be parsed.
_FORMAT_TOKEN_REGEXES = {
    "y": r"(?!0000)\d{4}",
    "Mon": f"(?i:{'|'.join(MONTH_NAMES)})",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "H": r"\d\d?",
    "m": r"\d\d?",
    "s": r"\d\d?",
    "f": r"\d{1,6}",
    ".": r"\.",
    " ": " +",
    "[": "(?:",
    "]": ")?",
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join(map(re.escape, _FORMAT_TOKEN_REGEXES)))

# Captures the three leading date fields in any supported format. The remainder is the time of day.
_DATE_FIELDS_PATTERN = r"^ *(\d{1,4})[-/ ]*([A-Za-z]{3}|\d{0,2})[-/ ]*(\d*)[ T]*"

# Fast path: nearly all values use the first two formats, zero-padded, and parse by position at a third of the cost.
_COMMON_DAY_FIRST_PATTERN = r"^\d\d-(?:0\d|1[0-2])-[1-9]\d\d\d \d\d:\d\d:\d\d\z"
_COMMON_YEAR_FIRST_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _matches_format(text: Column, date_format: str, padding: str = "") -> Column:
    pattern = _FORMAT_TOKEN_PATTERN.sub(
        lambda match: _FORMAT_TOKEN_REGEXES[match.group()], date_format
    )
    return text.rlike(rf"^{padding}{pattern}{padding}\z")


def _iso_order_replacement(text: Column, date_format: str) -> Column:
    """Build the regex replacement for ``_DATE_FIELDS_PATTERN`` that reorders a format's fields to year-month-day."""
    if "Mon" in date_format:
        month_name = lower(regexp_extract(text, "[A-Za-z]+", 0))
        month = find_in_set(month_name, lit(",".join(MONTH_NAMES)))
        return concat(lit("$3-"), month.cast("string"), lit("-$1 "))
    fields = [
        token[0]
        for token in _FORMAT_TOKEN_PATTERN.findall(date_format)
        if token[0] in "yMd"
    ]
    return lit(
        "-".join(f"${fields.index(f) + 1}" if f in fields else "1" for f in "yMd") + " "
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a timestamp using the first matching format. Return null if none matches.

    '05-01-2024 10:00:00' matches the first declared format and parses as 5 January, while
    '5-1-2024 10:00:00' only matches a fallback format and parses as 1 May.
    """
    day = text.substr(1, 2)
    month = text.substr(3, 4)
    year = text.substr(7, 4)
    time = text.substr(11, 9)
    iso_text = (
        when(text.rlike(_COMMON_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_COMMON_DAY_FIRST_PATTERN), concat(year, month, day, time))
        .otherwise(_normalize_date_text(text))
    )
    return iso_text.try_cast("timestamp_ntz")


def _normalize_date_text(text: Column) -> Column:
    """Reorder the date fields to year-month-day using the first matching format. Return null if none matches."""
    first_format, *other_formats = DECLARED_FORMATS
    replacement = when(
        _matches_format(text, first_format), _iso_order_replacement(text, first_format)
    )
    for date_format in other_formats:
        replacement = replacement.when(
            _matches_format(text, date_format),
            _iso_order_replacement(text, date_format),
        )
    for date_format in FALLBACK_FORMATS:
        replacement = replacement.when(
            _matches_format(text, date_format, padding=" *"),
            _iso_order_replacement(text, date_format),
        )
    return regexp_replace(text, lit(_DATE_FIELDS_PATTERN), replacement)


def detect_date_format(text: Column, parsed: Column) -> Column:
    """Return the declared format ``parse_date`` used, else ``FALLBACK``, or ``UNPARSEABLE`` if ``parsed`` is null."""
    format_name = when(parsed.isNull(), UNPARSEABLE)
    for date_format in DECLARED_FORMATS:
        format_name = format_name.when(_matches_format(text, date_format), date_format)
    return format_name.otherwise(FALLBACK)


def from_excel_serial(serial: Column) -> Column:
    """Convert an Excel serial date to a millisecond-precision timestamp, or null outside 1900-03-01 to 9999-12-31."""
    seconds = (F.round(serial * 86_400_000).cast("decimal(15,0)") / 1000).cast(
        "decimal(18,6)"
    )
    excel_epoch = lit("1899-12-30").cast("timestamp_ntz")
    return when(
        (serial >= 61) & (serial < 2_958_466),
        excel_epoch + make_dt_interval(secs=seconds),
    )


def as_date(value: date | str | None) -> date | None:
    """Parse an ISO date string, returning dates and None unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def month_range(start_date: date | str, end_date: date | str) -> list[date]:
    """Return the first day of each month from ``start_date``'s month to ``end_date``'s month, inclusive."""
    start_month, end_month = (
        day.year * 12 + day.month - 1
        for day in (as_date(start_date), as_date(end_date))
    )
    if end_month < start_month:
        raise ValueError(f"{end_date} lies before {start_date}")
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(start_month, end_month + 1)
    ]


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def floor_timestamp(timestamp: Column | str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` within its hour. ``minutes`` should divide 60 evenly."""
    minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp), mins=minute
    )


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
