"""Date dimensions and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, is_weekend, midnight


def build_date_dimension(
    df: DataFrame,
    date_cols: Sequence[str],
    grain: Literal["timestamp", "day"] = "timestamp",
) -> DataFrame:
    """Build a date dimension with one row per distinct non-null value in `date_cols`.

    `datekey` is unique at day grain. At timestamp grain, timestamps on the same day share a key.
    """
    to_grain = {"timestamp": F.to_timestamp_ntz, "day": midnight}[grain]
    dates = df.select(F.explode(F.array(*map(to_grain, date_cols))).alias("date"))
    return with_calendar_fields(dates.dropna().distinct())


def with_calendar_fields(dates: DataFrame) -> DataFrame:
    """Add the date key, calendar fields and 0/1 weekend flag derived from the `date` column."""
    return dates.withColumns(
        {
            "datekey": date_key("date"),
            "year": F.year("date"),
            "month": F.month("date"),
            "day": F.dayofmonth("date"),
            "quarter": F.quarter("date"),
            "is_weekend": is_weekend("date").cast("int"),
        }
    )


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Generate one row per day from `start_date` through `end_date`, in column `date_col`."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )


def fill_missing_days(
    df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return one row per series and day from `start_date` through `end_date`.

    Rows outside the range are dropped. All other columns of `df` are treated as measures and
    zero-filled on missing days. The bounds may be None only if `df` is empty.
    """
    measure_cols = [name for name in df.columns if name not in (*series_cols, date_col)]
    start = F.lit(start_date).cast("date")
    end = F.lit(end_date).cast("date")
    date_spine = (
        df.select(*series_cols)
        .distinct()
        .withColumn(date_col, F.explode(F.sequence(start, end)))
    )
    return (
        df.filter(F.col(date_col).between(start, end))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*series_cols, date_col)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measure_cols))
    )
