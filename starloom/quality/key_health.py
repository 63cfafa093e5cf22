"""Surrogate key checks: failed dimension lookups and key drift between refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import safe_divide
from starloom.functions.dates import date_key_to_month_key
from starloom.operators.joins import union_all
from starloom.operators.keys import build_key_map
from starloom.sales.dimensions import CUSTOMER, KEYED_DIMENSIONS
from starloom.sales.facts import FACTS, SalesFact
from starloom.sales.orders import distinct_lines
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import Target, open_target


def null_key_rates(fact: SalesFact, df: DataFrame) -> DataFrame:
    """Compute the null rate of each surrogate key per order month, for a built or stored fact."""
    keys = [dimension.key for dimension in fact.dimensions]
    null_counts = (F.count_if(F.isnull(key)).alias(key) for key in keys)
    return (
        df.groupBy(date_key_to_month_key("orderdatekey").alias("month"))
        .agg(F.count("*").alias("fact_rows"), *null_counts)
        .unpivot(["month", "fact_rows"], keys, "column_name", "null_keys")
        .select(
            F.lit(fact.table).alias("table_name"),
            "column_name",
            "month",
            "fact_rows",
            "null_keys",
            safe_divide("null_keys", "fact_rows").alias("null_share"),
        )
    )


def unresolved_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed dimension lookups per fact, dimension and month."""
    sales = open_sales_sources(spark, source)
    # Matching doesn't depend on the surrogate key's value, so a constant avoids generating keys.
    dimensions = {
        dimension.table: dimension.rows(sales).withColumn(dimension.key, F.lit(1))
        for dimension in KEYED_DIMENSIONS
    }
    lines = distinct_lines(sales)
    return union_all(
        null_key_rates(fact, fact.keyed_lines(lines, sales, dimensions))
        for fact in FACTS
    )


def detect_key_drift(
    old_df: DataFrame, new_df: DataFrame, key: str, natural_key: str
) -> DataFrame:
    """Compare surrogate keys across two dimension versions, one row per natural key in `new_df`.

    `status` is 'added', 'same' or 'moved', and `old_key_now_means` is the natural key that a
    fact row still holding the old surrogate key would now resolve to.
    """
    old_keys = build_key_map(old_df, key, [natural_key]).withColumnRenamed(
        key, "old_key"
    )
    new_keys = build_key_map(new_df, key, [natural_key]).withColumnRenamed(
        key, "new_key"
    )
    reverse_lookup = new_df.select(key, natural_key).toDF(
        "old_key", "old_key_now_means"
    )
    status = (
        F.when(F.isnull("old_key"), "added")
        .when(F.col("old_key") == F.col("new_key"), "same")
        .otherwise("moved")
    )
    return (
        new_keys.join(
            old_keys.join(reverse_lookup, "old_key", "left"), natural_key, "left"
        )
        .withColumn("status", status)
        .select(natural_key, "old_key", "new_key", "status", "old_key_now_means")
    )


def refresh_key_drift(spark: SparkSession, source: Source, target: Target) -> DataFrame:
    """Report how a refresh from `source` would reassign the customer keys stored in `target`.

    Nothing is written. Key drift is why a refresh of the dimensions must also rebuild the facts.
    """
    existing_df = open_target(spark, target).read_all([CUSTOMER.table])[CUSTOMER.table]
    return detect_key_drift(
        existing_df, CUSTOMER.build(spark, source), CUSTOMER.key, "customerid"
    )
