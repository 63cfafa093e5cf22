"""Row numbering and running aggregates over ordered rows, for groups of any size.

A window function sorts each group in a single task. These operators instead split the rows into
range partitions of similar size, so a large group spans many tasks. Each partition is processed
independently and then adjusted using one summary row per preceding partition. Spark resamples the
range boundaries in every job, so the partitioned rows are checkpointed before being read twice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.runtime import checkpoint

Ordering = Sequence[Column | str]

_PARTITION_ID = "_slice"
_GROUP = "_group"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    first: int = 1,
    *,
    unique: bool = False
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at `first`.

    Rows are numbered in ascending order of `order_by` and then of all other columns, nulls last,
    so the numbers don't depend on how the input is ordered or partitioned. If `order_by` is known
    to be `unique`, the other columns are neither sampled nor compared.
    """
    order = _sort_keys(
        order_by if unique else list(dict.fromkeys([*order_by, *rows.columns]))
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_rows = _range_partition(rows, order).sortWithinPartitions(*order)
    partitioned = checkpoint(sorted_rows.withColumn(output_col, position))

    num_partitions = partitioned.rdd.getNumPartitions()
    sizes = (
        dict(partitioned.groupBy(_PARTITION_ID).count().collect())
        if num_partitions > 1
        else {}
    )
    preceding_sizes = (sizes.get(index, 0) for index in range(num_partitions - 1))
    offsets = F.lit(list(accumulate(preceding_sizes, initial=first)))
    return partitioned.select(
        (offsets[F.col(_PARTITION_ID)] + F.col(output_col)).alias(output_col),
        *rows.columns
    )


def with_preceding_sum(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each named value's sum over the group's preceding rows (0 for the first row)."""

    def null_safe_add(*terms: Column) -> Column:
        return reduce(operator.add, (F.coalesce(term, F.lit(0)) for term in terms))

    return _aggregate_preceding_rows(
        rows, group_by, order_by, values, F.sum, null_safe_add
    )


def with_preceding_value(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the last non-null value of each named expression over the group's preceding rows."""
    last_non_null = partial(F.last, ignorenulls=True)
    return _aggregate_preceding_rows(
        rows, group_by, order_by, values, last_non_null, F.coalesce
    )


def _sort_keys(order_by: Ordering) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def _range_partition(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Break ties by source partition ID. This distributes even large runs of identical rows and,
    # unlike a random salt, is deterministic when a task is retried.
    return (
        rows.withColumn(_PARTITION_ID, F.spark_partition_id())
        .repartitionByRange(*order, _PARTITION_ID)
        .withColumn(_PARTITION_ID, F.spark_partition_id())
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    combine: Callable[..., Column],
) -> DataFrame:
    """Aggregate preceding rows within each partition, then combine with earlier partitions."""
    order = _sort_keys(order_by)
    window = Window.partitionBy(_PARTITION_ID, _GROUP).orderBy(*order)

    def aggregate_up_to(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.struct(
            *(agg_func(value).over(frame).alias(name) for name, value in values.items())
        )

    is_last_in_group = F.lead(F.lit(True)).over(window).isNull()
    # Within a partition, _local covers a group's preceding rows; _whole (last row only) covers all.
    partial_aggs = {
        "_local": aggregate_up_to(-1),
        "_whole": F.when(is_last_in_group, aggregate_up_to(0)),
    }
    grouped = rows.withColumn(_GROUP, F.struct(*group_by))
    partitioned = checkpoint(
        _range_partition(grouped, [F.col(_GROUP), *order]).withColumns(partial_aggs)
    )

    # Safe to broadcast: at most one carryover row per partition, regardless of data size.
    carryover = F.broadcast(
        _compute_partition_carryover(partitioned, list(values), agg_func)
    )
    partitioned = partitioned.join(carryover, [_PARTITION_ID, _GROUP], "left")
    partial_cols = ("_local", "_carried")
    results = (
        combine(*(F.col(column)[name] for column in partial_cols)).alias(name)
        for name in values
    )
    return partitioned.select(*rows.columns, *results)


def _compute_partition_carryover(
    partitioned: DataFrame, names: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Compute the aggregate carried into each partition's first group from earlier partitions.

    Only a partition's last group can continue into later partitions.
    """
    last_group = F.max(F.struct(_GROUP, "_whole"))
    first_group = F.struct(F.min(_GROUP).alias(_GROUP), F.lit(None).alias("_whole"))
    boundaries = (
        partitioned.filter(F.col("_whole").isNotNull())
        .groupBy(_PARTITION_ID)
        .agg(F.array(first_group, last_group).alias("_edges"))
        .select(_PARTITION_ID, F.inline("_edges"))
    )
    preceding = (
        Window.partitionBy(_GROUP)
        .orderBy(_PARTITION_ID)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.struct(
        *(agg_func(F.col("_whole")[name]).over(preceding).alias(name) for name in names)
    )
    return (
        boundaries.withColumn("_carried", carryover)
        .filter(F.col("_whole").isNull())
        .drop("_whole")
    )
