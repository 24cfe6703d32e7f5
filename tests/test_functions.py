"""Tests for column expressions. All malformed inputs are synthetic."""

import csv as standard_csv
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from macrotide.functions import dates, numbers, text
from macrotide.operators.rows import create_small_df
from tests.support import day, parse_datetime


def apply(spark, column_fn, inputs, data_type="string"):
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2020-1-01",
        "2020-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-1T",
        "0000-01-01",
    ]
    valid = {date_str: day(date_str) for date_str in ("2020-02-29", "0001-01-01")}
    check(spark, text.parse_date, valid | dict.fromkeys(invalid))


def test_strict_parse_date_raises_on_invalid_input_but_allows_blanks(spark):
    def parse_strict(column):
        return text.parse_date(column, strict=True)

    check(spark, parse_strict, {"": None, None: None, "2020-01-31": day("2020-01-31")})
    with pytest.raises(PySparkException, match="2020-02-30"):
        apply(spark, parse_strict, ["2020-02-30"])


def test_parse_mixed_date_uses_month_first_format(spark):
    cases = {
        "02/01/1915": day("1915-02-01"),
        "1915-02-01": day("1915-02-01"),
        "2/1/1915": None,
        "13/01/1915": None,
    }
    check(
        spark,
        text.parse_mixed_date,
        cases | dict.fromkeys(["01/01/0000", "02/30/1915", "02/01/1915 "]),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "1,000",
        "0x1p3",
        "1e999",
        "\t1",
        "1\n",
        "1e",
        "٣",
    ]
    check(
        spark,
        text.parse_number,
        {"1e3": 1000.0, " +.5 ": 0.5, "2.": 2.0, "-1.5E-1": -0.15}
        | dict.fromkeys(invalid),
    )


def test_parse_integer_returns_null_on_malformed_input_or_overflow(spark):
    cases = {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        " 7": None,
        "7.0": None,
        "-": None,
    }
    check(spark, lambda column: text.parse_integer(column, "int"), cases)


def test_split_tags_deduplicates_and_trims_only_spaces(spark):
    check(
        spark,
        text.split_tags,
        {"|a b| a b |A||  |\tc|": ["a b", "A", "\tc"], "": [], None: []},
    )


def test_relative_change_treats_null_current_value_as_zero(spark):
    cases = {(6.0, 4.0): 0.5, (5.0, 0.0): None, (5.0, None): None, (None, 5.0): -1.0}
    check(
        spark,
        lambda pair: numbers.relative_change(col(pair)[0], col(pair)[1]),
        cases,
        "array<double>",
    )


def test_log_return_requires_positive_values_and_avoids_overflow(spark):
    cases = {
        (2.0, 2.0): 0.0,
        (-2.0, -1.0): None,
        (1.0, 0.0): None,
        (1e300, 1e-300): pytest.approx(1381.551),
    }
    check(
        spark,
        lambda pair: numbers.log_return(col(pair)[0], col(pair)[1]),
        cases,
        "array<double>",
    )


def test_integer_average_truncates_without_precision_loss(spark):
    assert apply(spark, numbers.integer_average, [2, 5, None], "bigint") == [3]
    assert apply(
        spark, numbers.integer_average, [2**60 + 1, 2**60 + 2], "bigint"
    ) == [2**60 + 1]


def test_floor_timestamp_ignores_daylight_saving(spark):
    cases = {
        parse_datetime("2025-03-09 02:45:10"): parse_datetime("2025-03-09 02:30"),
        parse_datetime("2025-11-02 01:30:00"): parse_datetime("2025-11-02 01:30"),
        parse_datetime("1969-12-31 23:59:59"): parse_datetime("1969-12-31 23:30"),
    }
    check(
        spark,
        lambda column: dates.floor_timestamp(column, 1800),
        cases,
        "timestamp_ntz",
    )
