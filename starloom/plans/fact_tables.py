"""Write the sales fact tables, either unpartitioned or partitioned by order month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_to_month_key
from starloom.runtime import cached, temporary_tables
from starloom.sales.facts import SalesFact
from starloom.sales.orders import LINE_ID, ORDER_ID, ORDER_MONTH, with_headers
from starloom.sources.declared import Tables
from starloom.sources.merging import key_range_filter
from starloom.sources.stores import TableStore, get_partition_values

_ORDER_BLOCK = "order_run"
_ORDER_BLOCK_BITS = 6


@dataclass(frozen=True)
class MonthIndex:
    """Index that maps each block of 64 order IDs to a fact table's month partitions.

    An order's date can be amended, so its header doesn't identify the partition holding its lines.
    Entries are written before the lines they describe, so the index may list extra months but never
    misses one. It is built lazily, and a sentinel row with a null block marks it as complete.
    """

    store: TableStore
    fact: SalesFact

    @property
    def table(self) -> str:
        """The name of the index table in the store."""
        return f"{self.fact.table}_months"

    def months_of(self, orders: DataFrame) -> list[int]:
        """Return the months that may contain lines of `orders`. Evaluates `orders` twice."""
        store = self.store
        if (
            not store.exists(self.table)
            or store.read(self.table).filter(F.isnull(_ORDER_BLOCK)).isEmpty()
        ):
            entries = _build_index_entries(store.read(self.fact.table))
            store.write(self.table, entries)
            sentinel = store.spark.range(1, numPartitions=1).select(
                F.lit(0).alias(ORDER_MONTH)
            )
            store.write(
                self.table, entries.limit(0).unionByName(sentinel, True), "append"
            )
        blocks = orders.select(_order_block()).distinct()
        entries_in_range = store.read(self.table).filter(
            key_range_filter(blocks, _ORDER_BLOCK)
        )
        return get_partition_values(
            entries_in_range.join(blocks, _ORDER_BLOCK, "left_semi"), ORDER_MONTH
        )

    def add(self, lines: DataFrame) -> None:
        """Append index entries for lines that are about to be written."""
        self.store.write(self.table, _build_index_entries(lines), "append")


def get_load_log_table(fact: SalesFact) -> str:
    """Return the name of the table that holds the fact's incremental load watermarks."""
    return f"{fact.table}_loads"


def with_order_month(df: DataFrame) -> DataFrame:
    """Add the yyyyMM column used to partition a fact table."""
    return df.withColumn(ORDER_MONTH, date_key_to_month_key("orderdatekey"))


def replace_fact(
    store: TableStore, fact: SalesFact, df: DataFrame, by_month: bool
) -> None:
    """Overwrite a fact table. Partitioning it `by_month` allows replacing single months later."""
    store.clear(get_load_log_table(fact))
    store.clear(MonthIndex(store, fact).table)
    if by_month:
        store.write(fact.table, with_order_month(df), partition_by=ORDER_MONTH)
    else:
        store.write(fact.table, df)


def append_lines(
    store: TableStore,
    fact: SalesFact,
    lines: DataFrame,
    sales: Tables,
    dimensions: Tables,
    *audit_columns: Column,
) -> None:
    """Look up surrogate keys for a batch of `lines` and append the new ones without duplicates.

    A new fact table is partitioned by month and includes `audit_columns`; an existing one keeps its
    layout. Reads of a partitioned fact are pruned to the months of the batch's orders, and header
    reads to its order ID range. The batch is evaluated several times, so it should be cached.
    """
    store.recover(fact.table)
    sales_in_range = with_headers(
        sales, sales["salesorderheader"].filter(key_range_filter(lines, ORDER_ID))
    )
    keyed_df = fact.keyed_batch(lines, sales_in_range, dimensions)
    batch_df = with_order_month(keyed_df.select("*", *audit_columns))
    index = MonthIndex(store, fact)
    if not store.exists(fact.table):
        store.clear(index.table)
        store.write(fact.table, batch_df, "append", ORDER_MONTH)
        return
    with cached(batch_df), temporary_tables(store.spark) as materialize:
        if store.partition_column(fact.table) == ORDER_MONTH:
            existing_df = store.read_partitions(
                fact.table, ORDER_MONTH, index.months_of(batch_df)
            )
            index.add(batch_df)
        else:
            existing_df = store.read(fact.table)
        # Shuffle only the IDs to find lines that are already loaded. Spark then knows how small
        # the result is and can broadcast it instead of shuffling full rows.
        existing_ids = existing_df.filter(key_range_filter(batch_df, LINE_ID)).select(
            LINE_ID
        )
        duplicate_ids = materialize(existing_ids.join(batch_df, LINE_ID, "left_semi"))
        new_df = batch_df.join(duplicate_ids, LINE_ID, "left_anti")
        store.write(fact.table, new_df.to(existing_df.schema), "append")


def _order_block() -> Column:
    return F.shiftright(ORDER_ID, _ORDER_BLOCK_BITS).alias(_ORDER_BLOCK)


def _build_index_entries(lines: DataFrame) -> DataFrame:
    return (
        lines.select(_order_block(), ORDER_MONTH)
        .distinct()
        .sortWithinPartitions(_ORDER_BLOCK)
    )
