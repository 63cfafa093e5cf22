"""Maintain the order-level fact table from a stream of out-of-order header versions."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.runtime import cached
from starloom.sales.order_fact import ORDER_FACT, build_order_fact_rows
from starloom.sales.orders import ORDER_ID
from starloom.sources.declared import Tables
from starloom.sources.merging import BLOCK, id_block, key_range_filter, upsert
from starloom.sources.stores import TableStore, open_parquet_target
from starloom.streaming.feeds import Schedule

_VERSION = "versionid"


def stream_order_fact(
    versions: DataFrame,
    sales: Tables,
    dimensions: Tables,
    store: TableStore,
    schedule: Schedule,
    orders_per_block: int = 1_000_000,
) -> StreamingQuery:
    """Apply streamed header versions to fact_sales_orders as inserts, updates and deletes.

    An order's current header is the version with the highest ID. The order is deleted while that
    version is cancelled or has no sales channel. The streaming state holds the latest version of
    every order, so stale or duplicate versions have no effect, however late they arrive. `sales`
    supplies the order lines, customers and salespeople.

    The fact table is current after every batch. It is partitioned by order ID block, which unlike
    the order month never changes, and each batch rewrites only the affected partitions.
    """
    parquet_store = open_parquet_target(versions.sparkSession, store)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            batch_df.select("*", id_block(ORDER_ID, orders_per_block))
        ) as changes_df:
            batch_tables = {
                "salesorderheader": changes_df.filter(F.col("status") != "cancelled"),
                "salesorderdetail": sales["salesorderdetail"]
                .filter(key_range_filter(changes_df, ORDER_ID))
                .join(changes_df, ORDER_ID, "left_semi"),
            }
            fact_df = build_order_fact_rows(
                ChainMap(batch_tables, sales), dimensions, _VERSION, BLOCK
            )
            upsert(parquet_store, ORDER_FACT, fact_df, [ORDER_ID], BLOCK, changes_df)

    attribute_cols = (
        name for name in versions.columns if name not in (_VERSION, ORDER_ID)
    )
    latest_df = versions.groupBy(ORDER_ID).agg(
        F.max(F.struct(_VERSION, *attribute_cols)).alias("latest")
    )
    return schedule.start(
        latest_df.select(ORDER_ID, "latest.*"), process_batch, "update"
    )
