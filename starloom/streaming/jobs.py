"""Registry of file-based streaming jobs, keyed by target table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sales.dimensions import Dimension
from starloom.sales.facts import INTERNET_SALES, RESELLER_SALES
from starloom.sales.order_fact import ORDER_DIMENSIONS, ORDER_FACT
from starloom.sources.care import MEMBER_RECORDS
from starloom.sources.declared import Source, SourceTable
from starloom.sources.sales import (
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_VERSIONS,
    open_sales_sources,
)
from starloom.sources.stores import Target, open_target
from starloom.streaming import facts, members, order_changes, orders
from starloom.streaming.feeds import Schedule, read_file_stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its source tables and required dimension tables."""

    run: Callable[..., StreamingQuery]
    feeds: Sequence[SourceTable]
    dimensions: Sequence[Dimension] = ()

    def start(
        self,
        spark: SparkSession,
        source: Source,
        target: Target,
        input_dir: str,
        schedule: Schedule,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the job, streaming Parquet files from one subdirectory of `input_dir` per table."""
        store = open_target(spark, target)
        streams = [
            read_file_stream(spark, table, f"{input_dir}/{table.name}", files_per_batch)
            for table in self.feeds
        ]
        if not self.dimensions:
            return self.run(*streams, store, schedule)
        dimensions = store.read_all(dimension.table for dimension in self.dimensions)
        return self.run(
            *streams, open_sales_sources(spark, source), dimensions, store, schedule
        )


STREAMS = {
    INTERNET_SALES.table: StreamJob(
        facts.stream_internet_fact, [ORDER_LINES], INTERNET_SALES.dimensions
    ),
    RESELLER_SALES.table: StreamJob(
        facts.stream_reseller_fact,
        [ORDER_HEADERS, ORDER_LINES],
        RESELLER_SALES.dimensions,
    ),
    ORDER_FACT: StreamJob(
        order_changes.stream_order_fact, [ORDER_VERSIONS], ORDER_DIMENSIONS
    ),
    orders.DAY_DIMENSION: StreamJob(orders.stream_day_dimension, [ORDER_HEADERS]),
    orders.DAILY_ORDERS: StreamJob(orders.stream_order_totals, [ORDER_HEADERS]),
    members.MEMBER_STATUS: StreamJob(members.stream_current_members, [MEMBER_RECORDS]),
}
