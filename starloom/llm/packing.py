"""Bin-pack documents into training sequences, using lower bounds to check optimality.

Pieces are randomly assigned to partitions of bounded size, and each partition is packed with
best-fit decreasing. A partition whose sequence count equals its lower bound is provably optimal
and is left unchanged. The rest are paired up: each pair pools and repacks the pieces of its
underfilled sequences, and splits the result between both partitions if it uses fewer sequences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    build_list_column,
    lengths_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    get_values_and_offsets,
)
from starloom.llm.bin_packing import best_fit_decreasing, compute_lower_bound
from starloom.llm.frames import (
    Columns,
    Materialiser,
    doc_id,
    map_batches,
    map_groups,
    stored,
    row_as_struct,
    text_or_empty,
    working_tables,
)
from starloom.llm.tokens import TokenEncoder, compute_id_checksums
from starloom.operators.ordered import number_rows

PIECES_PER_PARTITION = 1 << 15
MAX_REPACK_ROUNDS = 3

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENTS_SCHEMA = "key long, length long, partition long, bin long, offset long, bins long, bound long"


def encode_and_split(
    docs: DataFrame, encoder: TokenEncoder, capacity: int, with_ids: bool = True
) -> DataFrame:
    """Encode each document and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` within the document, `length`, `ids_crc32` and,
    if `with_ids` is set, `ids`. Null or empty text yields one piece containing only the end token.
    Duplicate rows and rows with a null id are processed like any other row.
    """
    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    texts_df = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts_df, partial(_encode_and_split_batch, encoder, capacity), schema
    )


def pack(
    pieces_df: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_repack_rounds: int = MAX_REPACK_ROUNDS,
) -> DataFrame:
    """Pack pieces into as few sequences of at most `capacity` tokens as possible.

    Adds or replaces `sequence_id`, `offset` (zero-based, with no gaps between pieces) and the
    optimality certificate: `partition`, `partition_sequences` and `partition_bound`, a lower bound
    on that partition's sequence count. Pieces of equal length may swap places between runs.

    Raises ValueError if any `length` is null or not between 1 and `capacity`.
    """
    key = F.monotonically_increasing_id().alias("key")
    keyed_df = stored(
        pieces_df.select(key, F.col("length").cast("long"), row_as_struct())
    )
    total_count, valid_count = keyed_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}."
        )

    num_partitions = max(-(-total_count // pieces_per_partition), 1)
    partitioned_df = keyed_df.select(
        "key", "length", F.pmod(F.xxhash64("key"), num_partitions).alias("partition")
    )
    with working_tables(pieces_df.sparkSession) as materialise:
        placements_df = materialise(
            map_groups(
                partitioned_df,
                ["partition"],
                partial(_pack_partition, capacity),
                _PLACEMENTS_SCHEMA,
            )
        )
        placements_df = stored(
            _repack_partitions(placements_df, capacity, max_repack_rounds, materialise)
        )

    output_columns = {
        "sequence_id": F.shiftleft("partition", 32) + F.col("bin"),
        "offset": F.col("offset"),
        "partition": F.col("partition"),
        "partition_sequences": F.col("bins"),
        "partition_bound": F.col("bound"),
    }
    row = F.col("whole_row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return (
        keyed_df.join(placements_df, "key")
        .select(row.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence.

    Returns `sequence_id`, the concatenated `ids`, and the `doc_ids` and `offsets` of the pieces.
    Every piece has at least one token, so group size is bounded by the sequence capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _repack_partitions(
    placements_df: DataFrame, capacity: int, max_rounds: int, materialise: Materialiser
) -> DataFrame:
    """Repack random pairs of partitions that exceed their lower bound.

    Runs for up to `max_rounds` rounds, stopping early if a round does not reduce the sequence count.
    """
    for round_idx in range(max_rounds):
        above_bound_df = (
            placements_df.filter("bins > bound").select("partition").distinct()
        )
        randomised_df = above_bound_df.withColumn(
            "draw", F.xxhash64("partition", F.lit(round_idx))
        )
        ranked_df = number_rows(randomised_df, "rank", ["draw"], first=0)
        if ranked_df.count() < 2:
            break
        pairs_df = ranked_df.select("partition", F.expr("rank DIV 2").alias("pair"))
        paired_df = placements_df.join(pairs_df, "partition")
        repacked_df = map_groups(
            paired_df,
            ["pair"],
            partial(_repack_partition_pair, capacity),
            _PLACEMENTS_SCHEMA,
        )
        previous_df = placements_df
        placements_df = materialise(
            placements_df.filter("bins = bound").union(repacked_df)
        )
        if _count_sequences(placements_df) == _count_sequences(previous_df):
            break
    return placements_df


def _count_sequences(placements_df: DataFrame) -> int:
    return placements_df.filter("offset = 0").count()


def _encode_and_split_batch(
    encoder: TokenEncoder, capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = get_values_and_offsets(encoder.encode(batch["text"]))
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    id_offsets = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": np.diff(id_offsets),
        "ids_crc32": compute_id_checksums(ids, id_offsets),
        "ids": build_list_column(ids, id_offsets),
    }


def _iter_sorted_columns(table: pa.Table, *names: str) -> Iterator[np.ndarray]:
    """Yield the named columns sorted by `key`, so that task retries are deterministic."""
    sorted_table = table.sort_by("key")
    return (sorted_table[name].to_numpy().copy() for name in names)


def _pack_partition(capacity: int, group: pa.Table) -> Columns:
    keys, lengths, partitions = _iter_sorted_columns(
        group, "key", "length", "partition"
    )
    return _build_placements(
        keys, lengths, partitions, best_fit_decreasing(lengths, capacity), capacity
    )


def _repack_partition_pair(capacity: int, pair: pa.Table) -> Columns:
    keys, lengths, partitions, bins = _iter_sorted_columns(
        pair, "key", "length", "partition", "bin"
    )
    unique_partitions, partition_indices = np.unique(partitions, return_inverse=True)
    bins = bins * len(unique_partitions) + partition_indices
    is_underfilled = np.bincount(bins, lengths)[bins] < capacity
    new_bins = best_fit_decreasing(lengths[is_underfilled], capacity)
    if len(np.unique(new_bins)) < len(np.unique(bins[is_underfilled])):
        partitions[is_underfilled] = unique_partitions[
            new_bins % len(unique_partitions)
        ]
        bins[is_underfilled] = bins.max() + 1 + new_bins
    return _build_placements(keys, lengths, partitions, bins, capacity)


def _build_placements(
    keys: np.ndarray,
    lengths: np.ndarray,
    partitions: np.ndarray,
    bins: np.ndarray,
    capacity: int,
) -> Columns:
    """Renumber each partition's bins from 0 and compute piece offsets, bin counts and lower bounds."""
    order = np.lexsort((-lengths, bins))
    keys = keys[order]
    lengths = lengths[order]
    partitions = partitions[order]
    bins = bins[order]
    global_offsets = lengths_to_offsets(lengths)[:-1]
    offsets = global_offsets - np.maximum.accumulate(
        np.where(is_run_start(bins), global_offsets, 0)
    )
    bin_counts = np.empty_like(bins)
    lower_bounds = np.empty_like(bins)
    for partition in np.unique(partitions):
        mask = partitions == partition
        unique_bins, bins[mask] = np.unique(bins[mask], return_inverse=True)
        bin_counts[mask], lower_bounds[mask] = len(unique_bins), compute_lower_bound(
            lengths[mask], capacity
        )
    return {
        "key": keys,
        "length": lengths,
        "partition": partitions,
        "bin": bins,
        "offset": offsets,
        "bins": bin_counts,
        "bound": lower_bounds,
    }
