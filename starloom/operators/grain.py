"""Change a table's grain: deduplicate to one full row per key, or replicate each row.

The first or last row is selected with an aggregate, so partial aggregation runs before the shuffle
and a hot key costs no more than a rare one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import repartition_by_row_count, measure_key_skew

_COPIES_PER_CHUNK = 4096


def deduplicate_rows(
    rows: DataFrame,
    row_id: str,
    parent_id: str,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate on the non-null `row_id`, assuming rows with the same ID are identical.

    If `parent_id` is not skewed, rows are partitioned and sorted by it, so a downstream join or
    aggregate on the parent needs no second shuffle. With a very large parent or many duplicates,
    rows are instead deduplicated within each task and then shuffled by `row_id`.

    `enrich` adds columns first, so that a join on another key doesn't reshuffle the sorted rows.
    """
    skew_stats = measure_key_skew(rows, parent_id)
    rows = enrich(rows) if enrich else rows
    if skew_stats.lopsided:
        return rows.dropDuplicates([row_id])
    rows = repartition_by_row_count(rows, parent_id, skew_stats.row_count)
    previous_id = F.lag(row_id).over(Window.partitionBy(parent_id).orderBy(row_id))
    flagged = rows.withColumn("_is_copy", previous_id.eqNullSafe(F.col(row_id)))
    # A sort-merge join to the parent table reuses this partitioning and order, beating a broadcast.
    return flagged.filter(~F.col("_is_copy")).drop("_is_copy").hint("merge")


def keep_first(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest `order_by` values per key, preferring non-null values."""
    nulls_last = [expr for name in order_by for expr in (F.isnull(name), F.col(name))]
    return _keep_one_per_key(rows, key, F.min_by, F.struct(*nulls_last))


def keep_last(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the largest `order_by` values per key, preferring non-null values."""
    return _keep_one_per_key(rows, key, F.max_by, F.struct(*order_by))


def repeat_rows(
    rows: DataFrame, times: Column, index_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row `times` times, at least once, with a 1-based copy number in `index_col`.

    Rows are exploded in chunks to avoid large arrays. If `spread_by` gives the columns that
    identify a row, the chunks are repartitioned to distribute each row's copies across tasks.
    """
    chunks = rows.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), times, F.lit(_COPIES_PER_CHUNK)))
    )
    if spread_by:
        chunks = chunks.repartition(*spread_by, index_col)
    chunk_end = F.least(F.col(index_col) + _COPIES_PER_CHUNK - 1, times)
    return chunks.withColumn(index_col, F.explode(F.sequence(index_col, chunk_end)))


def _keep_one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    sort_key: Column,
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in key))
    deduplicated = rows.groupBy(*key).agg(
        agg_func(non_key_struct, sort_key).alias("_kept")
    )
    return deduplicated.select(*key, "_kept.*").select(*rows.columns)
