"""Append-only incremental loads of the sales warehouse that preserve existing surrogate keys."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_ntz_literal
from starloom.plans.fact_tables import append_lines, get_load_log_table
from starloom.runtime import cached, run_concurrently
from starloom.sales.dimensions import DATE_TABLE, KEYED_DIMENSIONS, Dimension, dim_date
from starloom.sales.facts import INTERNET_SALES, LINE_COLUMNS, SalesFact
from starloom.sales.orders import ORDER_ID, with_headers
from starloom.sources.declared import Source
from starloom.sources.merging import append_with_serial_key, key_range_filter
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import TableStore, Target, open_target

_MODIFIED_DATE = "modifieddate"
_ORDER_TABLES = ("salesorderheader", "salesorderdetail")


class _Watermarks(NamedTuple):
    headers_reached: datetime
    lines_reached: datetime


def extend_dimensions(
    spark: SparkSession,
    source: Source,
    target: Target,
    dimensions: Sequence[Dimension] = KEYED_DIMENSIONS,
) -> None:
    """Append new dates and dimension rows, assigning surrogate keys above the current maximum.

    Existing rows never change, so existing facts stay valid. A changed customer or product gets an
    additional row, and facts keep referencing its first row until the next refresh.
    """
    sales = open_sales_sources(spark, source)
    store = open_target(spark, target)

    def get_new_rows(table: str, rows: DataFrame) -> DataFrame:
        if not store.exists(table):
            return rows.distinct()
        return rows.subtract(store.read(table).select(*rows.columns))

    def append_dimension_rows(dimension: Dimension) -> None:
        new_df = get_new_rows(dimension.table, dimension.rows(sales))
        append_with_serial_key(
            store, dimension.table, new_df, dimension.key, dimension.order_by
        )

    def append_dates() -> None:
        store.write(
            DATE_TABLE, get_new_rows(DATE_TABLE, dim_date(spark, sales)), "append"
        )

    tasks = {
        dimension.table: partial(append_dimension_rows, dimension)
        for dimension in dimensions
    }
    run_concurrently(spark, {DATE_TABLE: append_dates, **tasks})


def load_increment(
    spark: SparkSession,
    source: Source,
    target: Target,
    before: datetime | None = None,
    fact: SalesFact = INTERNET_SALES,
) -> None:
    """Append the order lines that became complete since the last load.

    If `before` is set, only headers and lines modified before it are read. A line is complete once
    both it and its header have arrived, in either order. Surrogate keys come from the stored
    dimensions, and a fact table created by these loads records each line's `load_number`.

    The two extracts share no snapshot and either may lag, so `<fact>_loads` tracks a watermark for
    each. Loads are idempotent: rerunning a completed or interrupted load adds no duplicates.
    """
    sales = open_sales_sources(spark, source)
    store = open_target(spark, target)
    cutoff_filter = (
        F.lit(True)
        if before is None
        else F.col(_MODIFIED_DATE) < timestamp_ntz_literal(before)
    )
    headers, lines = (sales[table].filter(cutoff_filter) for table in _ORDER_TABLES)
    load_count, last_watermarks = _get_last_load(store, get_load_log_table(fact))
    new_watermarks = _Watermarks(
        *map(_advance_watermark, (headers, lines), last_watermarks)
    )
    if load_count and new_watermarks == last_watermarks:
        return

    dimensions = store.read_all(dimension.table for dimension in fact.dimensions)
    load_number = F.lit(load_count + 1).alias("load_number")
    completed_lines = (
        _get_newly_completed_lines(headers, lines, last_watermarks)
        if load_count
        else lines
    )
    with cached(completed_lines.select(*LINE_COLUMNS)) as batch_df:
        append_lines(
            store, fact, batch_df, with_headers(sales, headers), dimensions, load_number
        )

    watermark_columns = (
        timestamp_ntz_literal(ts).alias(name)
        for name, ts in new_watermarks._asdict().items()
    )
    log_entry = spark.range(1, numPartitions=1).select(load_number, *watermark_columns)
    store.write(get_load_log_table(fact), log_entry, "append")


def _get_last_load(store: TableStore, log_table: str) -> tuple[int, _Watermarks]:
    """Return the number of completed loads and the latest watermarks."""
    if store.exists(log_table):
        if last_load := store.read(log_table).orderBy(F.desc("load_number")).first():
            return last_load.load_number, _Watermarks(
                last_load.headers_reached, last_load.lines_reached
            )
    return 0, _Watermarks(datetime.min, datetime.min)


def _advance_watermark(rows: DataFrame, reached: datetime) -> datetime:
    newer_df = rows.filter(F.col(_MODIFIED_DATE) > timestamp_ntz_literal(reached))
    return newer_df.agg(F.max(_MODIFIED_DATE)).first()[0] or reached


def _get_newly_completed_lines(
    headers: DataFrame, lines: DataFrame, reached: _Watermarks
) -> DataFrame:
    """Return the lines that are new or have a new header.

    Watermarks are inclusive because an extract may end partway through rows with equal timestamps.
    """
    is_new = F.col(_MODIFIED_DATE) >= timestamp_ntz_literal(reached.lines_reached)
    new_orders = headers.filter(
        F.col(_MODIFIED_DATE) >= timestamp_ntz_literal(reached.headers_reached)
    ).select(ORDER_ID)
    earlier_lines = lines.filter(~is_new & key_range_filter(new_orders, ORDER_ID))
    return lines.filter(is_new).unionByName(
        earlier_lines.join(new_orders, ORDER_ID, "left_semi")
    )
