"""Rebuild the sales warehouse: seven dimensions first, then the two facts that reference them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.profiling import key_counts
from starloom.plans.fact_tables import replace_fact
from starloom.plans.progress import RefreshLog
from starloom.plans.sales_audit import read_fact_keys, count_warehouse_rows
from starloom.runtime import checkpoint, run_concurrently
from starloom.sales.dimensions import (
    DATE_TABLE,
    DIMENSION_TABLES,
    KEYED_DIMENSIONS,
    dim_date,
)
from starloom.sales.facts import FACTS, SalesFact, build_together
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import TableStore, Target, open_target

_DIMENSIONS_STEP = "dimensions"
_DIMENSION_SOURCES = {
    table for dimension in KEYED_DIMENSIONS for table in dimension.sources
}
_FACT_SOURCES = {"salesorderheader", "salesorderdetail", "customer", "salesperson"}


def full_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    with_dimensions: bool = True,
    by_month: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse tables from the full sources and return their row counts.

    Without `with_dimensions`, only the facts are rebuilt, using keys from the stored dimensions.
    With `by_month`, the facts are partitioned by an added `order_month` column.

    An interrupted refresh is safe to rerun. Reusing a `run_id` declares that the sources haven't
    changed, so the rerun skips the steps that were already completed.
    """
    sales = open_sales_sources(spark, source).pinned()
    store = open_target(spark, target)
    sales.check(
        _FACT_SOURCES | _DIMENSION_SOURCES if with_dimensions else _FACT_SOURCES
    )
    log = RefreshLog(store, run_id)

    if with_dimensions and not log.has_finished(_DIMENSIONS_STEP):
        _replace_dimensions(sales, store, log)
    _replace_facts(sales, store, log, by_month)
    return count_warehouse_rows(store)


def load_dimensions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild only the seven dimensions, and count their rows and distinct natural keys.

    Surrogate keys are reassigned, so run `load_facts` before using the stored facts again.
    """
    store = open_target(spark, target)
    _replace_dimensions(
        open_sales_sources(spark, source).pinned(), store, RefreshLog(store)
    )
    natural_keys = {
        dimension.table: dimension.natural_key for dimension in KEYED_DIMENSIONS
    }
    counts = key_counts(
        store.read_all(DIMENSION_TABLES), {DATE_TABLE: ["datekey"], **natural_keys}
    )
    return counts.select(
        "table_name", "row_count", F.col("keys").alias("lookup_values")
    )


def load_facts(
    spark: SparkSession, source: Source, target: Target, *, by_month: bool = False
) -> DataFrame:
    """Rebuild both facts against the stored dimensions, and return the keys of every stored line.

    A customer or product that is newer than the stored dimensions gets a null key.
    """
    store = open_target(spark, target)
    _replace_facts(
        open_sales_sources(spark, source).pinned(), store, RefreshLog(store), by_month
    )
    return read_fact_keys(store)


def _replace_dimensions(sales: Tables, store: TableStore, log: RefreshLog) -> None:
    """Build all seven dimensions before writing any, so that a failed build keeps the old ones."""
    build_tasks = {
        dimension.table: partial(dimension.build, store.spark, sales)
        for dimension in KEYED_DIMENSIONS
    }
    build_tasks[DATE_TABLE] = lambda: checkpoint(dim_date(store.spark, sales))
    dimensions = run_concurrently(store.spark, build_tasks)
    log.forget()
    store.replace_all(dimensions)
    log.finish(_DIMENSIONS_STEP)


def _replace_facts(
    sales: Tables, store: TableStore, log: RefreshLog, by_month: bool
) -> None:
    pending_facts = [fact for fact in FACTS if not log.has_finished(fact.table)]
    if not pending_facts:
        return
    lines = sales["salesorderdetail"]
    dimensions = store.read_all(DIMENSION_TABLES)

    def write_fact(fact: SalesFact, df: DataFrame) -> None:
        replace_fact(store, fact, df, by_month)
        log.finish(fact.table)

    with build_together(pending_facts, lines, sales, dimensions) as fact_dfs:
        write_tasks = {
            fact.table: partial(write_fact, fact, fact_dfs[fact.table])
            for fact in pending_facts
        }
        run_concurrently(store.spark, write_tasks)
