"""Apply updates to previously loaded orders, such as a later ship date, to the fact tables.

Incremental and streaming loads are append-only. This job rebuilds only the month partitions that
contain changed orders, so the fact tables must be partitioned by order month.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_ntz_literal, month_key
from starloom.operators.joins import union_all
from starloom.plans.fact_tables import MonthIndex, with_order_month
from starloom.runtime import checkpoint, run_concurrently
from starloom.sales.dimensions import KEYED_TABLES
from starloom.sales.facts import FACT_TABLES, FACTS, SalesFact, build_together
from starloom.sales.orders import ORDER_ID, ORDER_MONTH, filter_by_months
from starloom.sources.declared import Source, Tables
from starloom.sources.merging import key_range_filter
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import (
    ParquetStore,
    Target,
    open_parquet_target,
    get_partition_values,
)


def correct_facts(
    spark: SparkSession, source: Source, target: Target, since: datetime
) -> list[int]:
    """Rebuild each month of both fact tables with a header or line modified at or after `since`.

    An order that moved to another month or channel, or no longer counts as a sale, is removed from
    its old partition. Surrogate keys are looked up in the existing dimensions. Returns the rebuilt
    months as yyyyMM. The job is idempotent.
    """
    sales = open_sales_sources(spark, source)
    store = open_parquet_target(spark, target)
    for table in FACT_TABLES:
        store.recover(table)
        store.require_partitioning(table, ORDER_MONTH)
    dimensions = store.read_all(KEYED_TABLES)
    months = _find_changed_months(sales, store, since)
    if not months:
        return months
    affected_sales = filter_by_months(sales, months)

    def overwrite_partitions(fact: SalesFact, lines: DataFrame) -> None:
        rows = with_order_month(lines)
        MonthIndex(store, fact).add(rows)
        store.replace_partitions(fact.table, rows, ORDER_MONTH, emptied=months)

    with build_together(
        FACTS, affected_sales["salesorderdetail"], affected_sales, dimensions
    ) as fact_rows:
        writers = {
            fact.table: partial(overwrite_partitions, fact, fact_rows[fact.table])
            for fact in FACTS
        }
        run_concurrently(spark, writers)
    return months


def _find_changed_months(
    sales: Tables, store: ParquetStore, since: datetime
) -> list[int]:
    """Return the months that contain changed orders in either the source or the target."""
    headers = sales["salesorderheader"]
    is_changed = F.col("modifieddate") >= timestamp_ntz_literal(since)
    changes = (rows.filter(is_changed) for rows in (headers, sales["salesorderdetail"]))
    changed_orders = checkpoint(
        union_all(rows.select(ORDER_ID) for rows in changes).distinct()
    )

    tables_with_month = [headers.withColumn(ORDER_MONTH, month_key("orderdate"))]
    for fact in FACTS:
        months = MonthIndex(store, fact).months_of(changed_orders)
        tables_with_month.append(store.read_partitions(fact.table, ORDER_MONTH, months))
    order_months = union_all(
        rows.select(ORDER_ID, ORDER_MONTH) for rows in tables_with_month
    )
    candidates = order_months.filter(
        key_range_filter(changed_orders, ORDER_ID)
    ).distinct()
    return get_partition_values(candidates.join(changed_orders, ORDER_ID), ORDER_MONTH)
