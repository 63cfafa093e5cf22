"""Measure row counts and key skew so operators can choose a strategy and partition size."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000

_SKEW_FACTOR = 2
# With fewer partitions, even a key with a third of the rows would barely register as skewed.
_MIN_PARTITIONS = 16


class SkewStats(NamedTuple):
    """The total row count and whether the key is skewed, as defined by `is_lopsided`."""

    row_count: int
    lopsided: bool


def is_lopsided(rows: DataFrame, key: str) -> bool:
    """Return whether shuffling by `key` could produce a partition over twice the average size."""
    return measure_key_skew(rows, key).lopsided


def measure_key_skew(rows: DataFrame, key: Column | str) -> SkewStats:
    """Measure the row count and partition skew of a shuffle by `key`.

    Only the key column is read, and it is aggregated during the scan to one exact count per
    shuffle partition.
    """
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")),
        _MIN_PARTITIONS,
    )
    partition_counts = rows.groupBy(F.pmod(F.hash(key), F.lit(num_partitions))).count()
    sizes = [row["count"] for row in partition_counts.collect()]
    return SkewStats(
        sum(sizes), max(sizes, default=0) > _SKEW_FACTOR * sum(sizes) / num_partitions
    )


def repartition_by_row_count(
    rows: DataFrame, key: str | Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by an evenly distributed `key` into partitions of about `ROWS_PER_TASK` rows.

    Spark sizes tasks by compressed bytes, but sorting numeric rows takes many times that space.
    A downstream join, window or aggregate on the key reuses this shuffle. The input is returned
    unchanged if the target partition count does not exceed the default parallelism.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    columns = [key] if isinstance(key, str) else key
    return (
        rows.repartition(num_partitions, *columns)
        if num_partitions > parallelism
        else rows
    )
