"""Data profiling for arbitrary tables: row counts, value counts and frequent keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import union_all

# Lower the sketch's support threshold so that values exactly at the cutoff are still candidates.
_SKETCH_MARGIN = 0.8


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, rows in tables.items()
    )


def key_counts(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows, distinct keys (including null) and max rows per key for each table in `keys`."""
    return union_all(
        tables[name]
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .agg(
            F.lit(name).alias("table_name"),
            F.sum("_rows").alias("row_count"),
            F.count("*").alias("keys"),
            F.max("_rows").alias("max_rows_per_key"),
        )
        for name, key in keys.items()
    ).fillna(0)


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency."""
    columns_by_type = defaultdict(list)
    for name, data_type in rows.dtypes:
        columns_by_type[data_type].append(name)
    counts = union_all(
        value_counts(rows, names)
        .withColumn("filled", F.isnotnull("value"))
        .drop("value")
        for names in columns_by_type.values()
    )
    is_not_null = F.col("filled")
    frequency = F.col("value_rows")
    # One placeholder row per column keeps the columns of an empty table in the profile.
    placeholders = rows.sparkSession.tvf.explode(F.lit(rows.columns)).toDF(
        "column_name"
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, frequency)).alias("top_count"),
        )
        .fillna(0)
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`value_rows`) per `column_name` and `value` in one scan of same-typed columns."""
    return (
        rows.select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("value_rows"))
        .select(
            F.lit(list(columns))[F.col("position")].alias("column_name"),
            "value",
            "value_rows",
        )
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that account for at least `min_share` of a column, for same-typed columns.

    A fixed-size sketch per column finds candidates with no false negatives. A second scan counts
    only those candidates, which avoids shuffling all of a column's distinct values. Returns
    `column_name`, `value`, `value_rows` and `table_rows`.
    """
    candidate_values = rows.freqItems(list(columns), min_share * _SKETCH_MARGIN).first()
    candidate_cols = (
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidate_values, strict=True)
    )
    # Each column has one row per candidate, plus a null row that counts all its other values.
    table_rows = F.sum("value_rows").over(Window.partitionBy("column_name"))
    return (
        value_counts(rows.select(*candidate_cols), columns)
        .withColumn("table_rows", table_rows)
        .filter(F.isnotnull("value"))
        .filter(F.col("value_rows") >= F.col("table_rows") * Decimal(str(min_share)))
    )
