"""Streaming loads for the sales fact tables, using the same rules as the batch refresh.

An order line can be duplicated, or arrive before or after its header, with unbounded delay. No
watermark can cover that, so these jobs avoid Spark's streaming state. They persist state in tables
instead, and each micro-batch reads only the partitions it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.grain import deduplicate_rows
from starloom.plans.fact_tables import append_lines
from starloom.runtime import cached, temporary_tables
from starloom.sales.facts import INTERNET_SALES, LINE_COLUMNS, RESELLER_SALES
from starloom.sales.orders import LINE_ID, ORDER_ID, with_headers
from starloom.sources.declared import Tables
from starloom.sources.merging import BLOCK, append_new, id_block
from starloom.sources.stores import ParquetStore, TableStore, get_partition_values
from starloom.streaming.feeds import Schedule

SEEN_HEADERS = "stream_seen_headers"
EARLY_LINES = "stream_early_lines"

_HAS_HEADER = "has_header"


def stream_internet_fact(
    lines: DataFrame,
    sales: Tables,
    dimensions: Tables,
    store: TableStore,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each streamed online order line to the internet sales fact table exactly once.

    Lines are joined to the orders in `sales`, which must be complete: a line with no matching
    header is dropped rather than buffered.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            append_lines(store, INTERNET_SALES, batch_df, sales, dimensions)

    return schedule.start(lines.select(*LINE_COLUMNS), process_batch)


def stream_reseller_fact(
    headers: DataFrame,
    lines: DataFrame,
    sales: Tables,
    dimensions: Tables,
    store: TableStore,
    schedule: Schedule,
    orders_per_block: int = 1_000_000,
) -> StreamingQuery:
    """Join header and line streams and append each reseller line to the fact table exactly once.

    Headers are retained for late-arriving lines, and lines are buffered only until their header
    arrives. Both are kept in the state store (see `open_state_store`), partitioned by order ID
    block. `orders_per_block` must not change for the lifetime of the stream. `sales` supplies the
    customers and salespeople.
    """
    headers = headers.drop("ordernote", "modifieddate")
    state_store = open_state_store(store, schedule)

    def process_batch(batch_df: DataFrame) -> None:
        with temporary_tables(store.spark) as materialize:
            with cached(batch_df) as df:
                blocks = get_partition_values(df, BLOCK)
                new_headers_df = df.filter(F.isnull(LINE_ID)).select(
                    *headers.columns, BLOCK
                )
                new_lines_df = df.filter(F.isnotnull(LINE_ID)).select(
                    *LINE_COLUMNS, BLOCK
                )
                append_new(state_store, SEEN_HEADERS, new_headers_df, ORDER_ID, BLOCK)
                seen_headers_df = state_store.read_partitions(
                    SEEN_HEADERS, BLOCK, blocks
                ).drop(BLOCK)
                candidates_df = materialize(
                    _get_candidate_lines(
                        _with_early_lines(state_store, new_lines_df, blocks),
                        seen_headers_df,
                    )
                )
            matched_df = candidates_df.filter(_HAS_HEADER)
            append_lines(
                store,
                RESELLER_SALES,
                matched_df,
                with_headers(sales, seen_headers_df),
                dimensions,
            )
            # Evict buffered lines only after they are written, so a failure cannot lose data.
            unmatched_df = candidates_df.filter(~F.col(_HAS_HEADER)).drop(_HAS_HEADER)
            state_store.replace_partitions(
                EARLY_LINES, unmatched_df, BLOCK, emptied=blocks
            )

    # Union both record types into one stream; header rows have a null line ID.
    combined_df = headers.unionByName(
        lines.select(*LINE_COLUMNS), allowMissingColumns=True
    )
    return schedule.start(
        combined_df.select("*", id_block(ORDER_ID, orders_per_block)), process_batch
    )


def open_state_store(store: TableStore, schedule: Schedule) -> ParquetStore:
    """Open the stream's state tables, stored alongside its offsets in the checkpoint directory."""
    return ParquetStore(store.spark, f"{schedule.progress.rstrip('/')}/memory")


def _get_candidate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return deduplicated lines whose order is offline or has no header yet, using one shuffle."""
    header_flags_df = headers.select(
        ORDER_ID, "onlineorderflag", F.lit(True).alias(_HAS_HEADER)
    )
    return (
        deduplicate_rows(lines, LINE_ID, ORDER_ID)
        .join(header_flags_df, ORDER_ID, "left")
        .withColumn(_HAS_HEADER, F.isnotnull(_HAS_HEADER))
        .filter(~F.col(_HAS_HEADER) | ~F.col("onlineorderflag"))
        .drop("onlineorderflag")
    )


def _with_early_lines(
    state_store: ParquetStore, lines: DataFrame, blocks: list[int]
) -> DataFrame:
    state_store.recover(EARLY_LINES)
    if not state_store.exists(EARLY_LINES):
        state_store.write(EARLY_LINES, lines.limit(0), partition_by=BLOCK)
    return lines.unionByName(state_store.read_partitions(EARLY_LINES, BLOCK, blocks))
