"""Audit a stored sales warehouse: row counts, checksums and key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.constraints import (
    ForeignKey,
    KeyConstraint,
    enforce_constraints,
)
from starloom.operators.joins import union_all
from starloom.operators.profiling import row_counts
from starloom.sales.dimensions import DATE_TABLE, DIMENSION_TABLES, KEYED_DIMENSIONS
from starloom.sales.facts import DATE_KEYS, FACT_TABLES, FACTS
from starloom.sales.orders import LINE_ID
from starloom.sources.stores import TableStore

WAREHOUSE_TABLES = (*DIMENSION_TABLES, *FACT_TABLES)


def count_warehouse_rows(store: TableStore) -> DataFrame:
    """Count the rows of the nine stored tables, with subtotals and a grand total labeled 'all'."""
    table_type = F.when(F.col("table_name").isin(*FACT_TABLES), "fact").otherwise(
        "dimension"
    )
    return (
        row_counts(store.read_all(WAREHOUSE_TABLES))
        .withColumn("kind", table_type)
        .rollup("kind", "table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna("all")
    )


def warehouse_checksums(store: TableStore) -> DataFrame:
    """Compute each table's row count and the sum of its keys, for comparing two warehouses."""

    def compute_checksum(table: str, df: DataFrame) -> DataFrame:
        key_columns = (
            F.col(name) for name in df.columns if name.endswith(("_key", "datekey"))
        )
        key_sums = (
            F.coalesce(F.sum(key.cast("decimal(38,0)")), F.lit(0))
            for key in key_columns
        )
        return df.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            sum(key_sums).alias("key_sum"),
        )

    return union_all(
        compute_checksum(*item) for item in store.read_all(WAREHOUSE_TABLES).items()
    )


def verify_warehouse(store: TableStore) -> None:
    """Raise a ConstraintError on null or duplicate primary keys, or on orphaned foreign keys."""
    key_constraints = [KeyConstraint(DATE_TABLE, ["date"])]
    key_constraints += [
        KeyConstraint(dimension.table, [dimension.key])
        for dimension in KEYED_DIMENSIONS
    ]
    key_constraints += [KeyConstraint(table, [LINE_ID]) for table in FACT_TABLES]
    foreign_keys = [
        ForeignKey(fact.table, dimension.key, dimension.table, dimension.key)
        for fact in FACTS
        for dimension in fact.dimensions
    ]
    foreign_keys += [
        ForeignKey(table, key, DATE_TABLE, "datekey")
        for table in FACT_TABLES
        for key in DATE_KEYS
    ]
    enforce_constraints(store.read_all(WAREHOUSE_TABLES), key_constraints, foreign_keys)


def read_stored_facts(store: TableStore) -> DataFrame:
    """Union both fact tables, adding `table_name`. Key columns missing from a fact are null."""
    internet_df, reseller_df = (
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in store.read_all(FACT_TABLES).items()
    )
    return internet_df.unionByName(reseller_df, allowMissingColumns=True)


def read_fact_keys(store: TableStore) -> DataFrame:
    """Read the surrogate keys of every line in both fact tables."""
    return read_stored_facts(store).select(
        "table_name",
        LINE_ID,
        "product_key",
        "customer_key",
        "reseller_key",
        "employee_key",
        "territory_key",
        "promotion_key",
    )
