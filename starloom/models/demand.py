"""Daily order forecasts per territory.

Daily orders are too sparse to model per territory, so a single regularised Poisson regression
fits the trend, seasonality and weekday effects on data pooled across all territories and days.
This baseline is then scaled by each territory's level over the trailing year, and by a separate
factor for special days that recur annually.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import safe_divide
from starloom.operators.calendars import fill_missing_days
from starloom.operators.joins import lookup
from starloom.runtime import checkpoint
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources

_DAY_COLUMN = "order_day"
_DAYS_PER_YEAR = 365
_FOURIER_ORDER = 2
# Prior standard deviation of each coefficient, on the log scale. If the history is too short to
# separate trend from seasonality, the prior shrinks both toward zero.
_PRIOR_STDDEV = 0.2
# The indicator for months with no orders is large so that its effect is barely regularised.
_IDLE_FEATURE_VALUE = 50.0
# Threshold for treating a day of the year as special, in standard deviations from the baseline.
_SPECIAL_DAY_DEVIATIONS = 5


def demand_forecast(
    spark: SparkSession,
    source: Source,
    first: date = date(2024, 10, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Return forecast and actual daily orders per territory from `first` through `last`.

    The model is trained on orders before `first`. Territories with no such orders are excluded.
    """
    order_counts = checkpoint(
        open_sales_sources(spark, source)["salesorderheader"]
        .filter(F.isnotnull("territoryid"))
        .groupBy("territoryid", F.to_date("orderdate").alias(_DAY_COLUMN))
        .agg(F.count("*").alias("orders"))
    )
    is_train = F.col(_DAY_COLUMN) < F.lit(first)
    train_start = (
        order_counts.filter(is_train).agg(F.min(_DAY_COLUMN)).first()[0] or first
    )
    territories = order_counts.filter(is_train).select("territoryid").distinct()
    eligible_counts = lookup(order_counts, territories, ["territoryid"], "inner")
    daily_df = checkpoint(
        fill_missing_days(
            eligible_counts, ["territoryid"], _DAY_COLUMN, train_start, last
        )
    )

    baseline_df = _with_seasonal_baseline(daily_df, first).withColumn(
        "day_of_year", F.dayofyear(_DAY_COLUMN)
    )
    train_df = baseline_df.filter(is_train)
    territory_levels = (
        train_df.filter(F.col(_DAY_COLUMN) >= F.lit(first - timedelta(_DAYS_PER_YEAR)))
        .groupBy("territoryid")
        .agg(safe_divide(F.sum("orders"), F.sum("pattern")).alias("level"))
    )
    forecast = F.col("pattern") * F.col("level") * F.coalesce("special", F.lit(1.0))
    return (
        baseline_df.filter(~is_train)
        .join(territory_levels, "territoryid")
        .join(_estimate_special_day_factors(train_df), "day_of_year", "left")
        .select(
            "territoryid",
            _DAY_COLUMN,
            F.col("orders").alias("actual_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _with_seasonal_baseline(daily_df: DataFrame, first: date) -> DataFrame:
    """Add `pattern`, the expected orders of an average territory, fitted on days before `first`."""
    train_df = daily_df.filter(F.col(_DAY_COLUMN) < F.lit(first))
    daily_means = train_df.groupBy(_DAY_COLUMN).agg(F.avg("orders").alias("label"))
    total_orders = train_df.agg(F.sum("orders")).first()[0]
    if total_orders is None:
        # Without training orders no territory is eligible, so the DataFrame is empty.
        return daily_df.withColumn("pattern", F.lit(0.0))
    # Flag months with no orders, such as the gap after an order misdated by years. They would
    # otherwise be fitted as a steep trend.
    is_idle = (
        F.max("label").over(Window.partitionBy(F.trunc(_DAY_COLUMN, "month"))) == 0
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        regParam=1 / (total_orders * _PRIOR_STDDEV**2),
        tol=1e-3,
        predictionCol="pattern",
    )
    daily_means = checkpoint(daily_means.withColumn("idle", is_idle))
    model = regression.fit(daily_means.withColumn("features", _build_features(first)))
    flagged_df = lookup(
        daily_df, daily_means.select(_DAY_COLUMN, "idle"), [_DAY_COLUMN]
    )
    return model.transform(
        flagged_df.withColumn("features", _build_features(first))
    ).drop("features", "idle")


def _build_features(origin: date) -> Column:
    """Build the trend, weekday and yearly Fourier features. `idle` days get only an indicator."""
    years = F.datediff(_DAY_COLUMN, F.lit(origin)) / 365.25
    features = [
        years,
        *((F.weekday(_DAY_COLUMN) == weekday).cast("double") for weekday in range(7)),
    ]
    for harmonic in range(1, _FOURIER_ORDER + 1):
        features += [
            F.sin(math.tau * harmonic * years),
            F.cos(math.tau * harmonic * years),
        ]
    idle_features = F.lit([_IDLE_FEATURE_VALUE] + [0.0] * len(features))
    return array_to_vector(
        F.when(F.col("idle"), idle_features).otherwise(F.array(F.lit(0.0), *features))
    )


def _estimate_special_day_factors(train_df: DataFrame) -> DataFrame:
    """Estimate multipliers for days of the year that are outliers across years, e.g. sale days."""
    abs_z_score = safe_divide(
        F.abs(F.col("seen") - F.col("expected")), F.sqrt("expected")
    )
    return (
        train_df.groupBy("day_of_year")
        .agg(
            F.sum("orders").alias("seen"),
            F.sum("pattern").alias("expected"),
            (F.min(_DAY_COLUMN) < F.max(_DAY_COLUMN)).alias("recurs"),
        )
        .filter(F.col("recurs") & (abs_z_score > _SPECIAL_DAY_DEVIATIONS))
        .select("day_of_year", safe_divide("seen", "expected").alias("special"))
    )
