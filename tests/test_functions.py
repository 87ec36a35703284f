"""Scalar rules: ids, numbers, dates, rounding, folding and display formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotaflow.functions import (
    comma_decimal,
    dayfirst_or_iso_date,
    digits,
    exchange_fund_id,
    file_month,
    first_non_empty,
    fold_text,
    iso_date,
    plain_number,
    round_half_even,
    safe_percent,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_digits_removes_punctuation(spark):
    assert one(spark, digits, "40.207.913/0008-66") == "40207913000866"
    assert one(spark, digits, None) == ""
    assert one(spark, digits, "123") == "123"


@pytest.mark.parametrize(
    "text,expected",
    [("1.234,56", 1234.56), ("1.234", 1.234), ("1,234.56", 1.23456), ("", None), ("abc", None), (" 12,5 ", 12.5), ("-", None)],
)
def test_comma_decimal(spark, text, expected):
    assert one(spark, comma_decimal, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1,5", None), ("1d", None), ("NaN", None), ("1e3", 1000.0), (" 2.50 ", 2.5), ("Infinity", None), ("-.5", -0.5), ("", None)],
)
def test_plain_number_rejects_non_dot_decimals(spark, text, expected):
    assert one(spark, plain_number, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2023-05-01", dt.date(2023, 5, 1)), ("2023-5-4", dt.date(2023, 5, 4)), ("2023-02-30", None), ("04/05/2023", None), ("", None)],
)
def test_iso_date(spark, text, expected):
    assert one(spark, iso_date, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/05/2023", dt.date(2023, 5, 1)),
        ("30/02/2023", None),
        ("1-5-2023", dt.date(2023, 5, 1)),
        ("2023-05-01", dt.date(2023, 5, 1)),
        ("45322", dt.date(2024, 1, 31)),
        ("x", None),
    ],
)
def test_exchange_dates(spark, text, expected):
    assert one(spark, dayfirst_or_iso_date, text) == expected


def test_exchange_id_gets_leading_zero_back(spark):
    assert one(spark, exchange_fund_id, "1234567000189") == "01234567000189"
    assert one(spark, exchange_fund_id, "01.234.567/0001-89") == "01234567000189"


def test_file_month(spark):
    assert one(spark, file_month, "inf_diario_fi_202305.zip") == dt.date(2023, 5, 1)
    assert one(spark, file_month, "cotas_bolsa_2023S1.xlsx") is None


@pytest.mark.parametrize("x,n,expected", [(2.5, 0, 2.0), (3.5, 0, 4.0), (-0.001, 2, 0.0), (8.333333, 2, 8.33), (0.125, 2, 0.12)])
def test_round_half_even(spark, x, n, expected):
    got = one(spark, lambda c: round_half_even(c, n), x, "double")
    assert got == expected
    assert str(got) != "-0.0"


def test_safe_percent_zero_total(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (1.0, 4.0)], "v double, t double")
    assert [r[0] for r in df.select(safe_percent("v", "t")).collect()] == [0.0, 0.0, 25.0]


def test_first_non_empty_counts_spaces(spark):
    df = spark.createDataFrame([("", " ", "x"), (None, "", None)], "a string, b string, c string")
    assert [r[0] for r in df.select(first_non_empty("a", "b", "c")).collect()] == [" ", None]


def test_fold_text_strips_accents_and_case(spark):
    assert one(spark, fold_text, "Pêndulo ÀS três, \u212bre") == "pendulo as tres, are"
    assert one(spark, fold_text, None) == ""


def test_first_matching_date_format(spark):
    from quotaflow.functions import parse_date_formats

    # The text fits the last two formats, and the earlier one of them counts.
    formats = ["yyyyMMdd", "d.M.yyyy", "M.d.yyyy"]
    assert one(spark, lambda c: parse_date_formats(c, formats), "3.11.2019") == dt.date(2019, 11, 3)
    assert one(spark, lambda c: parse_date_formats(c, formats), "3.31.2019") == dt.date(2019, 3, 31)
    assert one(spark, lambda c: parse_date_formats(c, formats), "31/3/2019") is None


def test_strict_date_parsing_fails_on_unknown_format(spark):
    from quotaflow.functions import parse_date_formats

    with pytest.raises(Exception, match="no date format matches"):
        one(spark, lambda c: parse_date_formats(c, ["dd/MM/yyyy"], strict=True), "2023/05/01")
