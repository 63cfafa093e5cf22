"""Allocate parent amounts to line items pro rata, with no rounding loss."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.amounts import MONEY_TYPE
from starloom.operators.skew import repartition_by_row_count, is_lopsided

_MONEY_UNIT = Decimal("0.0001")
_WEIGHT_SCALE = 1_000_000
_MAX_CHUNKS = 4096
# Each block of 1024 consecutive line IDs hashes to a single chunk.
_RUN_BITS = 10


def allocate(
    lines: DataFrame,
    parents: DataFrame,
    parent_id: str,
    line_id: str,
    weight_col: str,
    share_cols: Mapping[str, str],
) -> DataFrame:
    """Join lines to their parents and allocate each parent's amounts pro rata by `weight_col`.

    `share_cols` maps each output column to the parent money column to allocate. Rows with the same
    integer `line_id` are duplicates and count once. Negative weights are clamped to 0, and if all
    of a parent's weights are 0 its amounts are split evenly.

    Each share is the difference between two floored running totals, so its rounding error is less
    than 0.0001 and the shares sum exactly to the parent amount.
    """
    weighted_lines = lines.withColumns(
        {
            "_weight": (F.greatest(weight_col, F.lit(0)) * _WEIGHT_SCALE).cast(
                "decimal(38,0)"
            ),
            "_piece": F.xxhash64(F.shiftright(line_id, _RUN_BITS)).bitwiseAND(
                _MAX_CHUNKS - 1
            ),
        }
    )
    # Both strategies order a parent's lines by chunk and then ID, so they produce identical shares.
    rank_lines = (
        _rank_lines_by_chunk if is_lopsided(lines, parent_id) else _rank_lines_by_parent
    )
    ranked_lines = rank_lines(weighted_lines, parents, parent_id, line_id)

    is_even_split = F.col("_total") == 0
    total_weight = F.when(is_even_split, F.col("_lines")).otherwise(F.col("_total"))
    end = F.when(is_even_split, F.col("_position")).otherwise(F.col("_running"))
    start = end - F.when(is_even_split, 1).otherwise(F.col("_weight"))

    def compute_share(amount_col: str) -> Column:
        units = (F.col(amount_col) * int(1 / _MONEY_UNIT)).cast("decimal(19,0)")
        end_units, start_units = (
            F.floor(units * bound / total_weight) for bound in (end, start)
        )
        return ((end_units - start_units) * F.lit(_MONEY_UNIT)).cast(MONEY_TYPE)

    return ranked_lines.select(
        *dict.fromkeys([*lines.columns, *parents.columns]),
        *(
            compute_share(amount_col).alias(name)
            for name, amount_col in share_cols.items()
        ),
    )


def _rank_lines_by_parent(
    lines: DataFrame, parents: DataFrame, parent_id: str, line_id: str
) -> DataFrame:
    """Rank lines within each parent and join them to the parent row.

    Adds the row number (`_position`), line count (`_lines`), cumulative weight (`_running`) and
    total weight (`_total`). Each parent is processed by one task after a single shuffle.
    """
    running_window, full_window = _get_window_frames(
        Window.partitionBy(parent_id).orderBy("_piece", line_id)
    )
    window_cols = {
        "_position": F.count("*").over(running_window),
        "_running": F.sum("_weight").over(running_window),
        "_lines": F.count("*").over(full_window),
        "_total": F.sum("_weight").over(full_window),
    }
    partitioned_lines = repartition_by_row_count(
        lines.repartition(parent_id), parent_id, lines.count()
    )
    distinct_lines = partitioned_lines.dropDuplicates([parent_id, line_id])
    return distinct_lines.withColumns(window_cols).join(parents, parent_id)


def _rank_lines_by_chunk(
    lines: DataFrame, parents: DataFrame, parent_id: str, line_id: str
) -> DataFrame:
    """Rank lines like `_rank_lines_by_parent`, but chunk skewed parents across multiple tasks."""
    # A full-row distinct prevents column pruning, so both branches reuse the same shuffle.
    distinct_lines = lines.distinct()

    running_window, full_window = _get_window_frames(
        Window.partitionBy(parent_id).orderBy("_piece")
    )
    chunk_offsets = (
        distinct_lines.groupBy(parent_id, "_piece")
        .agg(F.count("*").alias("_size"), F.sum("_weight").alias("_weight"))
        .select(
            parent_id,
            "_piece",
            (F.sum("_size").over(running_window) - F.col("_size")).alias(
                "_lines_before"
            ),
            (F.sum("_weight").over(running_window) - F.col("_weight")).alias(
                "_weight_before"
            ),
            F.sum("_size").over(full_window).alias("_lines"),
            F.sum("_weight").over(full_window).alias("_total"),
        )
    )
    chunk_window, _ = _get_window_frames(
        Window.partitionBy(parent_id, "_piece").orderBy(line_id)
    )
    window_cols = {
        "_position": F.col("_lines_before") + F.count("*").over(chunk_window),
        "_running": F.col("_weight_before") + F.sum("_weight").over(chunk_window),
    }
    return distinct_lines.join(
        chunk_offsets.join(parents, parent_id), [parent_id, "_piece"]
    ).withColumns(window_cols)


def _get_window_frames(window: WindowSpec) -> tuple[WindowSpec, WindowSpec]:
    """Return the cumulative and full-partition frames of an ordered window."""
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return window.rowsBetween(start, Window.currentRow), window.rowsBetween(start, end)
