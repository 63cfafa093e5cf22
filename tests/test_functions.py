"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.amounts import integer_divide, safe_divide
from starloom.functions.dates import (
    timestamp_at_second_of_day,
    age_in_years,
    date_key,
    is_weekend,
    seconds_between,
)
from starloom.functions.parsing import parse_date, parse_integer
from starloom.sales.orders import line_revenue
from tests.support.frames import make_df


def assert_evaluates_to(spark, expression, schema, cases):
    """Check `expression` on each case: inputs matching `schema`, then the expected result."""
    actual = (
        make_df(spark, schema, [case[:-1] for case in cases])
        .select(expression)
        .collect()
    )
    assert [row[0] for row in actual] == [case[-1] for case in cases]


def test_date_key_ignores_time_and_preserves_null(spark):
    cases = [(datetime(2024, 2, 29, 23, 59, 59, 999999), 20240229), (None, None)]
    assert_evaluates_to(spark, date_key("at"), "at timestamp_ntz", cases)


def test_weekend_is_saturday_and_sunday(spark):
    cases = [(date(2024, 1, day), day in (6, 7)) for day in range(5, 9)]
    assert_evaluates_to(spark, is_weekend("day"), "day date", cases)


def test_out_of_range_second_of_day_returns_null(spark):
    noon = datetime(2023, 9, 3, 12)
    cases = [
        (noon, 1800, datetime(2023, 9, 3, 0, 30)),
        (noon, 86399, datetime(2023, 9, 3, 23, 59, 59)),
        *((noon, second, None) for second in (86400, -1, 2**62, None)),
        (None, 5, None),
    ]
    expression = timestamp_at_second_of_day("day", F.col("second"))
    assert_evaluates_to(spark, expression, "day timestamp_ntz, second bigint", cases)


def test_seconds_between_ignores_daylight_saving(spark):
    cases = [(datetime(2023, 9, 2, 23), datetime(2023, 9, 3, 0, 30), 5400)]
    expression = seconds_between(F.col("a"), F.col("b"))
    assert_evaluates_to(spark, expression, "a timestamp_ntz, b timestamp_ntz", cases)


def test_age_increments_on_birthday(spark):
    birth_date = date(2000, 2, 29)
    expected_ages = {
        date(2000, 2, 28): None,
        date(2001, 2, 28): 0,
        date(2001, 3, 1): 1,
        date(2004, 2, 29): 4,
    }
    expression = age_in_years(F.lit(birth_date), F.col("day"))
    assert_evaluates_to(spark, expression, "day date", list(expected_ages.items()))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    # The malformed dates are synthetic test data.
    invalid = [
        "2023-02-29",
        "2023-2-3",
        "2023",
        "0000-01-01",
        "2023-02-03\n",
        "2023-02-03 10",
        "",
    ]
    cases = [
        (" 2024-02-29  ", date(2024, 2, 29)),
        (None, None),
        *((text, None) for text in invalid),
    ]
    assert_evaluates_to(spark, parse_date("text"), "text string", cases)


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    # The malformed numbers are synthetic test data.
    invalid = ["1.250.000", "1.0", "1e3", "٣", "3\n", "--3", "2147483648", "", None]
    cases = [
        (" +07 ", 7),
        ("-2147483648", -(2**31)),
        *((text, None) for text in invalid),
    ]
    assert_evaluates_to(spark, parse_integer("text", "int"), "text string", cases)


def test_integer_divide_truncates_toward_zero(spark):
    assert_evaluates_to(
        spark,
        integer_divide(F.col("n"), 3600),
        "n bigint",
        [(93784, 26), (-93784, -26)],
    )


def test_safe_divide_by_zero_returns_null(spark):
    assert_evaluates_to(
        spark, safe_divide("a", "b"), "a int, b int", [(1, 4, 0.25), (1, 0, None)]
    )


def test_revenue_is_rounded_half_away_from_zero(spark):
    price = Decimal("0.0001")
    discount = Decimal("0.9950")
    cases = [
        (1, price, discount, Decimal("0.000001")),
        (-5, price, discount, Decimal("-0.000003")),
    ]
    schema = "orderqty int, unitprice decimal(19,4), unitpricediscount decimal(19,4)"
    assert_evaluates_to(spark, line_revenue(), schema, cases)
