"""Unit tests for column expressions, evaluated on literal values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatlens.functions import dates, money, parsing, text
from seatlens.schemas import MONEY_TYPE


@pytest.fixture
def value_of(spark):
    return lambda column: spark.sql("SELECT 1").select(column).first()[0]


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ("3.7", 3),
        ("12abc", 12),
        ("4e1", 4),
        ("abc", 0),
        ("", 0),
        (None, None),
        ("-0.5", 0),
        (" \t\n\v\f\r+5", 5),
        ("- 5", 0),
        ("1,004", 1),
        ("７", 0),
        ("0" * 40 + "9", 9),
        ("9223372036854775808", 2**63 - 1),
        ("-9223372036854775809", -(2**63)),
    ],
)
def test_parse_int_lenient(value_of, raw, expected):
    assert value_of(parsing.parse_int_lenient(F.lit(raw).cast("string"))) == expected


@pytest.mark.parametrize(
    ("kind", "raw", "expected"),
    [
        ("date", "2024-02-29", date(2024, 2, 29)),
        ("date", "0001-01-01", date(1, 1, 1)),
        ("date", "2025-02-29", None),
        ("date", "0000-01-01", None),
        ("date", "2025-1-01", None),
        ("date", "2025-01-01\n", None),
        ("date", "2025-01-01T00:00", None),
        ("bigint", "-007", -7),
        ("bigint", "+7", None),
        ("bigint", " 7", None),
        ("bigint", "9" * 19, None),
        (MONEY_TYPE, "-1.5", Decimal("-1.5")),
        (MONEY_TYPE, "1.505", None),
        (MONEY_TYPE, "1.", None),
        (MONEY_TYPE, "9" * 16, Decimal("9" * 16)),
        (MONEY_TYPE, "9" * 17, None),
        (MONEY_TYPE, "9" * 50, None),
    ],
)
def test_parse_strict(value_of, kind, raw, expected):
    assert value_of(parsing.parse_strict(F.lit(raw), kind)) == expected


def test_fold_only_trims_spaces_and_lowercases_ascii(value_of):
    assert value_of(text.fold(F.lit("  On LÉAVE\t "))) == "on lÉave\t"


def test_format_id_pads_without_truncating(value_of):
    assert [value_of(text.format_id("S", F.lit(n), 4)) for n in (7, 123456)] == [
        "S0007",
        "S123456",
    ]


@pytest.mark.parametrize(
    ("amount", "nearest", "cut"),
    [
        ("1234.99", "$1,235", "$1,234"),
        ("2.50", "$2", "$2"),
        ("3.50", "$4", "$3"),
        ("-5.50", "$-6", "$-5"),
        ("-0.40", "$0", "$0"),
        ("9007199254740993.00", "$9,007,199,254,740,993", "$9,007,199,254,740,993"),
    ],
)
def test_format_dollars(value_of, amount, nearest, cut):
    amount_col = F.lit(Decimal(amount))
    assert value_of(money.format_dollars(amount_col)) == nearest
    assert value_of(money.format_dollars(amount_col, truncate=True)) == cut


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (122, 222, "55.0%"),
        (49, 400, "12.2%"),
        (51, 400, "12.8%"),
        (20, 1, "2000.0%"),
        (1, 0, None),
        (23, 80, "28.8%"),
        (Decimal("0.23"), Decimal("0.80"), "28.8%"),
    ],
)
def test_format_percent(value_of, part, whole, expected):
    assert (
        value_of(money.format_percent(money.percentage(F.lit(part), F.lit(whole))))
        == expected
    )


def test_month_arithmetic_ignores_day_of_month(value_of):
    last_of_january = F.lit(date(2024, 1, 31))
    assert value_of(dates.months_elapsed(last_of_january, F.lit(date(2024, 2, 1)))) == 1
    assert value_of(dates.first_of_month(last_of_january, -2)) == date(2023, 11, 1)


@pytest.mark.parametrize("day", [date(1, 1, 9), date(1969, 12, 31), date(9999, 12, 31)])
def test_month_number_round_trips_to_month_start(value_of, day):
    month_number = dates.month_number(F.lit(day.isoformat()).cast("date"))
    assert value_of(dates.month_start(month_number)) == day.replace(day=1)


def test_consecutive_month_ranges(value_of):
    assert value_of(dates.consecutive_month_ranges(F.lit([9, 2, 1, 5, 3, 8]))) == [
        (1, 3),
        (5, 5),
        (8, 9),
    ]


def test_time_buckets_ignore_daylight_saving(value_of):
    timestamps = [
        F.lit(f"2025-03-09 {time}").cast("timestamp_ntz")
        for time in ("01:59:59.999999", "02:00:00", "02:59:59", "03:00:00")
    ]
    buckets = [value_of(dates.time_bucket(ts, timedelta(hours=1))) for ts in timestamps]
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2]
