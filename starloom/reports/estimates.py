"""Approximate reports that use fixed-size sketches to trade a small error for far less shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.records import get_distinct_requests
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import Target, open_target

SKETCH_TABLE = "monthly_customer_sketches"

# 2^14 registers: at most about 8 KB per sketch, with a standard error below 1%.
_SKETCH_LOG_SIZE = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of customers per territory and month."""
    year = F.year("orderdate").alias("year")
    month = F.month("orderdate").alias("month")
    return orders.groupBy("territoryid", year, month).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customerid", _SKETCH_LOG_SIZE).alias("sketch"),
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates for each month ('2023-04'), year ('2023') and 'all'."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("territoryid", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write monthly customer sketches and use them to estimate distinct customers per territory."""
    store = open_target(spark, target)
    store.write(
        SKETCH_TABLE,
        build_customer_sketches(open_sales_sources(spark, source)["salesorderheader"]),
    )
    return distinct_customers(store.read(SKETCH_TABLE))


def approx_wait_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 of valid wait times, in seconds, per service and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "valid_wait", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        get_distinct_requests(
            open_care_sources(spark, source),
            "servicio_pos",
            "fecha_solicitud",
            "valid_wait",
        )
        .filter(F.isnotnull("valid_wait"))
        .groupBy("servicio_pos", F.year("fecha_solicitud").alias("year"))
        .agg(
            F.count("*").alias("requests"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
