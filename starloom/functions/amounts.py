"""Exact arithmetic on monetary amounts and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
REVENUE_TYPE = "decimal(38,6)"


def money_total(column: str) -> Column:
    """Return the exact sum of a monetary column, aliased to the same name."""
    return F.sum(column).cast(MONEY_TOTAL_TYPE).alias(column)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return `dividend / divisor` as a double, or null if `divisor` is 0."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient as a bigint, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
