"""Tests for date parsing. All malformed strings are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from ledgerstar.functions.dates import (
    detect_date_format,
    from_excel_serial,
    month_range,
    parse_date,
)
from ledgerstar.functions.free_form import parse_free_form_date
from ledgerstar.plans.quality.dates import free_form_date_guess
from ledgerstar.session import create_local_df
from tests.helpers import at, feed_row, plan_of, rows

EXPECTED_PARSES = {
    "21-01-2024 14:00:00": ("dd-M-y H:m:s", "2024-01-21 14:00"),
    "05-01-2024 10:00:00": ("dd-M-y H:m:s", "2024-01-05 10:00"),
    "21-1-2024   4:5:6": ("dd-M-y H:m:s", "2024-01-21 04:05:06"),
    "2024-1-5 9:1:2": ("y-M-d H:m:s", "2024-01-05 09:01:02"),
    "2024-03-10 02:30:00": ("y-M-d H:m:s", "2024-03-10 02:30"),
    "1582-10-10 00:00:00": ("y-M-d H:m:s", "1582-10-10"),
    "0001-01-01": ("y-M-d", "0001-01-01"),
    "03/04/2024 10:00:00": ("d/M/y H:m:s", "2024-04-03 10:00"),
    "01/25/2024 10:00:00": ("M/d/y H:m:s", "2024-01-25 10:00"),
    "5-1-2024 10:00:00": ("fallback", "2024-05-01 10:00"),
    "01-25-2024 10:00:00": ("fallback", "2024-01-25 10:00"),
    " 05-01-2024 10:00:00": ("fallback", "2024-05-01 10:00"),
    "03/04/2024": ("fallback", "2024-03-04"),
    "20240229": ("fallback", "2024-02-29"),
    "2024": ("fallback", "2024-01-01"),
    "7 jAN 2024": ("fallback", "2024-01-07"),
    "2024-01-17T09:10:00.5": ("fallback", "2024-01-17 09:10:00.500"),
}
UNPARSEABLE_DATES = (
    None,
    "",
    "today",
    "45308",
    "29-02-2023 10:00:00",
    "021-01-2024 14:00:00",
    "0000-01-01 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01 10:00:00Z",
    "2024-01-01 10:00:00\n",
    "2024-01-01T10:00",
    "2024-01-01 10:00:00.1234567",
    "２０２４-01-01",
)


def read(spark, texts) -> dict:
    text = col("text")
    parsed = create_local_df(
        spark, [(value,) for value in texts], "text string"
    ).withColumn("parsed", parse_date(text))
    results = parsed.select(
        text, detect_date_format(text, col("parsed")), "parsed"
    ).collect()
    return {text: (date_format, timestamp) for text, date_format, timestamp in results}


def reference_parse_date(text: str) -> tuple[str, datetime | None]:
    """Parse a date string by trying each format in priority order with strptime."""
    text = re.sub(" +", " ", text)
    declared = {"y-M-d H:m:s": "%Y-%m-%d %X", "y-M-d": "%Y-%m-%d"}
    declared |= {"d/M/y H:m:s": "%d/%m/%Y %X", "M/d/y H:m:s": "%m/%d/%Y %X"}
    if re.match(r"\d\d-", text):
        declared = {"dd-M-y H:m:s": "%d-%m-%Y %X", **declared}
    date_patterns = (
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m-%d-%Y",
        "%d-%m-%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
    )
    fallbacks = ["%Y-%m-%dT%X", "%Y-%m-%dT%X.%f"]
    fallbacks += [
        date_fmt + time_fmt
        for date_fmt in date_patterns
        for time_fmt in ("", " %H:%M", " %X", " %X.%f")
    ]
    candidates = [
        *(declared.items() if text == text.strip() else ()),
        *(("fallback", fmt) for fmt in fallbacks),
    ]
    for date_format, pattern in candidates:
        try:
            return date_format, datetime.strptime(
                text.strip(), pattern.replace("%X", "%H:%M:%S")
            )
        except ValueError:
            continue
    return "none", None


def test_parses_formats_in_priority_order(spark):
    assert read(spark, EXPECTED_PARSES) == {
        text: (fmt, at(timestamp)) for text, (fmt, timestamp) in EXPECTED_PARSES.items()
    }


def test_unparseable_dates_return_null(spark):
    assert read(spark, UNPARSEABLE_DATES) == dict.fromkeys(
        UNPARSEABLE_DATES, ("none", None)
    )


def test_random_strings_match_reference_parser(spark):
    pick = random.Random(0).choice
    numbers = (
        "0",
        "00",
        "1",
        "01",
        "2",
        "02",
        "04",
        "12",
        "13",
        "23",
        "24",
        "29",
        "30",
        "31",
        "32",
        "59",
        "60",
    )

    def random_date_string() -> str:
        fields = [pick(numbers), pick(numbers)]
        fields.insert(
            pick((0, 2)), pick(("2024", "2023", "1900", "0000", "0987", "9999"))
        )
        time = pick((" ", " ", "  ", "T")) + ":".join(
            pick(numbers) for _ in range(pick((2, 3, 3, 3)))
        )
        suffix = pick(("", time, time, time, time + ".25", time + " "))
        return pick(("", "", "", " ")) + pick("-/").join(fields) + suffix

    texts = {random_date_string() for _ in range(20_000)}
    assert read(spark, texts) == {text: reference_parse_date(text) for text in texts}


def test_converts_excel_serial_dates(spark):
    serials = create_local_df(
        spark,
        [(45308.5,), (61.0,), (60.0,), (1e300,), (float("nan"),)],
        "serial double",
    )
    actual = [
        timestamp
        for (timestamp,) in serials.select(from_excel_serial(col("serial"))).collect()
    ]
    assert actual == [at("2024-01-17 12:00"), at("1900-03-01"), None, None, None]


def test_guesses_cover_only_undeclared_formats_and_never_use_current_date(
    spark, extracts
):
    texts = (
        "2024-01-17",
        None,
        "17 Jan 2024",
        "45308",
        "January 17, 2024 3:05 pm",
        "2024-01-17 09:00+07:00",
        "today",
    )
    source = extracts(
        transaction_csv=[feed_row(n, n, text) for n, text in enumerate(texts)]
    )
    guesses = free_form_date_guess(spark, source)
    assert "Python" not in plan_of(guesses)
    assert rows(guesses, "row_no", "method", "guessed_date") == [
        (2, "fallback", at("2024-01-17")),
        (3, "serial", at("2024-01-17")),
        (4, "free_form", at("2024-01-17 15:05")),
        (5, "free_form", at("2024-01-17 09:00")),
        (6, "none", None),
    ]


def test_parses_free_form_dates(spark):
    parseable = {
        "Wed, 27 Mar 2024 16:05:09 +0700": "2024-03-27 16:05:09",
        " SUNDAY,  march 3RD,2024 12:05am utc ": "2024-03-03 00:05",
        "Sep-1-2024 12:00 PM": "2024-09-01 12:00",
        "2nd-May-2024T4:5:6.5pm-03:00": "2024-05-02 16:05:06.500",
        "05.03.2024": "2024-05-03",
        "27.03.2024 16:05": "2024-03-27 16:05",
        "2024.3.10T02:30Z": "2024-03-10 02:30",
    }
    unparseable = (
        "30 February 2024",
        "1 May 0000",
        "3 Sept 2024",
        "3-May 2024",
        "1.5-2024",
        "1 May 2024 13:00 pm",
    )
    unparseable += (
        "1 May 2024 0:30 am",
        "1 May 2024 24:00",
        "1 May 2024 UTC",
        "1 May 20245",
        "?1 May 2024",
    )
    unparseable += ("16:05", None)
    texts = create_local_df(
        spark, [(text,) for text in (*parseable, *unparseable)], "text string"
    )
    expected = {
        text: at(timestamp) for text, timestamp in parseable.items()
    } | dict.fromkeys(unparseable)
    assert (
        dict(texts.select("text", parse_free_form_date(col("text"))).collect())
        == expected
    )


def test_month_range_is_inclusive_and_rejects_reversed_bounds():
    assert month_range("2023-12-31", date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    with pytest.raises(ValueError):
        month_range("2024-02-01", "2024-01-31")
