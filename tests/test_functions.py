"""Tests for column expressions and the release calendar."""

import string
import sys
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deedflow.functions.calendar import get_due_releases, get_provisional_cutoff
from deedflow.functions.coercion import (
    day_first_to_compact,
    from_compact_date,
    from_iso_date,
    to_number,
    to_whole_number,
)
from deedflow.functions.text import WHITESPACE_CHARS, strip, title_case
from tests.awkward import BOM

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=12), min_size=40, max_size=80)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


def test_whitespace_chars_match_unicode_whitespace():
    assert sorted(WHITESPACE_CHARS) == [
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    ]


@few_large_examples
@given(texts(WHITESPACE_CHARS + "aàé青" + BOM))
def test_strip_matches_python_str_strip(spark, values):
    assert evaluate(spark, strip, values) == [value.strip() for value in values]


@few_large_examples
@given(texts(string.ascii_letters + " |'-3\t$\\ßǆﬁÔéİ青ª"))
def test_title_case_matches_python_str_title(spark, values):
    assert evaluate(spark, title_case, values) == [value.title() for value in values]


@pytest.mark.parametrize(
    ("convert", "valid", "invalid"),
    [
        (
            to_number,
            {".5": 0.5, "640.": 640, "+7": 7, "-1.5E2": -150, "007": 7},
            [
                "",
                ".",
                "1,000",
                "12d",
                "12F",
                "NaN",
                "inf",
                "1e999",
                " 1",
                "1\n",
                "0x1p3",
                "١",
            ],
        ),
        (
            to_whole_number,
            {"2771.0": 2771, "1e3": 1000, "-2147483648": -(2**31)},
            ["2771.5", "2147483648", "12d"],
        ),
        (
            from_compact_date,
            {"20240229": date(2024, 2, 29), "00010101": date(1, 1, 1)},
            ["20230229", "2023011", "202301011", "00000101", "2023-1-1", "20230101\n"],
        ),
        (
            from_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-1-1", "2023", "2023-01-01T00"],
        ),
    ],
)
def test_conversions_are_strict(spark, convert, valid, invalid):
    assert evaluate(spark, convert, [*valid, *invalid, None]) == [
        *valid.values(),
        *[None] * len(invalid),
        None,
    ]


def test_only_valid_day_first_dates_are_reformatted(spark):
    passthrough_values = ["31/02/1995", "5/3/95", "5/3/0000", "19950305", "", None]
    actual = evaluate(
        spark, day_first_to_compact, ["5/3/1995", "05/03/0995", *passthrough_values]
    )
    assert actual == ["19950305", "09950305", *passthrough_values]


@pytest.mark.parametrize(
    ("run_date", "first", "last"),
    [
        (date(2024, 3, 4), "20240101", "20240212"),
        (date(2024, 3, 5), "20240101", "20240219"),
        (date(2025, 1, 21), "20250106", "20250106"),
    ],
)
def test_weekly_releases_are_due_after_two_week_lag(run_date, first, last):
    weekly_releases = [
        name for name, kind in get_due_releases(run_date) if kind == "weekly"
    ]
    assert (weekly_releases[0], weekly_releases[-1]) == (first, last)


def test_only_yearly_releases_are_due_early_in_january():
    assert get_due_releases(date(2025, 1, 20)) == [
        (str(year), "yearly") for year in range(1990, 2025)
    ]


@pytest.mark.parametrize("day", [4, 10])
def test_provisional_cutoff_is_constant_within_week(day):
    assert get_provisional_cutoff(date(2024, 3, day)) == date(2023, 11, 28)
