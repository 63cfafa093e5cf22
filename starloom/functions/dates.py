"""Column expressions for dates and `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def midnight(value: Column | str) -> Column:
    """Truncate the value to the start of its day, as a `timestamp_ntz`."""
    return F.to_date(value).cast("timestamp_ntz")


def month_key(value: Column | str) -> Column:
    """Return the value's month as a yyyyMM integer."""
    return F.year(value) * 100 + F.month(value)


def date_key(value: Column | str) -> Column:
    """Return the value's date as a yyyyMMdd integer."""
    return month_key(value) * 100 + F.dayofmonth(value)


def date_key_to_month_key(key_column: str) -> Column:
    """Convert a column of yyyyMMdd date keys to yyyyMM month keys."""
    return F.floor(F.col(key_column) / 100).cast("int")


def is_weekend(value: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(value) >= 5


def timestamp_at_second_of_day(date_column: Column | str, seconds: Column) -> Column:
    """Add `seconds` to midnight on the given date. Return null if the offset is outside the day."""
    is_within_day = seconds.between(0, SECONDS_PER_DAY - 1)
    return midnight(date_column) + F.make_dt_interval(
        secs=F.when(is_within_day, seconds)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two `timestamp_ntz` values."""
    # timestamp_diff would convert via the session time zone and shift times that fall in a DST gap.
    return (end - start).cast("bigint")


def age_in_years(birth_date: Column, on: Column) -> Column:
    """Return the age in completed years as of `on`, or null if `on` precedes the birth date.

    The age increments on the birthday itself.
    """
    return F.when(
        birth_date <= on,
        F.floor((date_key(on) - date_key(birth_date)) / 10_000).cast("int"),
    )


def day_count_percentile(days_column: str, percentile: int) -> Column:
    """Return the exact discrete percentile (0-100) of a column of integer day counts.

    The aggregate keeps one counter per distinct value, so its state is bounded by the date range.
    """
    return F.expr(
        f"percentile_disc({percentile / 100}) WITHIN GROUP (ORDER BY `{days_column}`)"
    ).cast("int")
