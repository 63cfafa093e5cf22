"""Partition a corpus into task-sized shards and count hash keys across them.

Several operators scan every text, aggregate over the whole corpus, and then apply the results to
the texts. Between passes the texts stay in their shards, and only annotations keyed by shard and
row are exchanged. No step joins on `doc_id`, so ids may be null or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    build_binary_column,
    get_bytes_and_offsets,
    mix_hashes,
    lengths_to_offsets,
    get_run_offsets,
)
from starloom.llm.frames import (
    Columns,
    Schema,
    doc_id,
    map_groups,
    get_shuffle_partitions,
    stored,
    make_table_builder,
    row_as_struct,
    text_or_empty,
)

KeyCountLookup = Callable[[np.ndarray], np.ndarray]

SHARD_BYTES = 6 << 20

_ROW_OVERHEAD_BYTES = 64
_MAX_DUPLICATE_FRACTION = 1 / 8
_MAX_KEY_COUNT = np.iinfo(np.uint16).max
_KEY_COUNTS_SCHEMA = "shard int, bucket int, keys binary, counts binary"


def text_hash() -> Column:
    """Return a hash of the text, used as a tiebreaker between rows with the same id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


@dataclass(frozen=True)
class Shards:
    """A corpus partitioned into `count` shards.

    `rows` has the columns `doc_id`, `text`, `text_hash`, `shard` (zero-based) and optionally
    `whole_row`. Tasks receive each shard sorted by id and text hash, so row indices are stable
    across passes.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int, keep_rows: bool = False) -> "Shards":
        """Hash-partition documents on id and text, which spreads duplicate texts and sources evenly.

        Rows with the same id and text hash to the same shard. If that skew could overfill a shard,
        rows are partitioned by position instead and materialised so that shard assignments are
        stable across passes.
        """
        df = docs.select(
            doc_id(), text_or_empty(), text_hash(), *[row_as_struct()] * keep_rows
        )
        row_hash = F.xxhash64("doc_id", "text_hash")
        total_bytes, max_duplicate_bytes = _measure_byte_sizes(df, row_hash)
        num_shards = max(
            -(-total_bytes // shard_bytes), get_shuffle_partitions(docs.sparkSession)
        )

        def assign_shards(shard_key: Column) -> DataFrame:
            return df.withColumn(
                "shard", F.pmod(shard_key, F.lit(num_shards)).cast("int")
            )

        if max_duplicate_bytes > _MAX_DUPLICATE_FRACTION * shard_bytes:
            return cls(
                stored(assign_shards(F.xxhash64(F.monotonically_increasing_id()))),
                num_shards,
            )
        return cls(assign_shards(row_hash), num_shards)

    def with_notes(
        self,
        annotations_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: Schema,
    ) -> DataFrame:
        """Cogroup the rows with `annotations_df` on `shard` and apply `func` to each group."""
        build_table = make_table_builder(schema)
        cogrouped = self.rows.groupBy("shard").cogroup(annotations_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, annotations: build_table(
                func(_sort_shard(shard), annotations)
            ),
            schema,
        )

    def with_counts(
        self,
        keys_of: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, KeyCountLookup], Columns],
        schema: Schema,
    ) -> DataFrame:
        """Count 64-bit keys globally, then call `func` with each shard and a lookup for its keys.

        Counts are consistent across shards, and a count of 1 guarantees that a key is unique.
        Counts saturate at 65,535. About one in several thousand is inflated by a hash collision,
        because keys are reduced to a bucket and 32 bits for the shuffle. Each shard pre-aggregates
        its keys, so a hot key is shuffled only once per shard.
        """
        partial_counts_df = map_groups(
            self.rows,
            ["shard"],
            partial(_count_shard_keys, keys_of, self.count),
            _KEY_COUNTS_SCHEMA,
        )
        duplicate_counts_df = map_groups(
            partial_counts_df, ["bucket"], _aggregate_duplicate_keys, _KEY_COUNTS_SCHEMA
        )
        buckets = self.count
        return self.with_notes(
            duplicate_counts_df,
            lambda shard, key_counts: func(
                shard, partial(_lookup_key_counts, key_counts, buckets)
            ),
            schema,
        )


def _measure_byte_sizes(df: DataFrame, row_hash: Column) -> tuple[int, int]:
    """Return the total size in bytes and the maximum bytes added by duplicates of a single row."""
    row_bytes = F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    group_sizes_df = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes_df.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _to_bucketed_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Rehash each key and replace its upper 32 bits with a bucket id."""
    hashes = mix_hashes(keys)
    return ((hashes >> 32) * np.uint64(buckets) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


def _count_shard_keys(
    keys_of: Callable[[pa.Table], np.ndarray], buckets: int, shard: pa.Table
) -> Columns:
    keys = np.sort(_to_bucketed_keys(keys_of(shard), buckets))
    run_offsets = get_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    bucket_offsets = get_run_offsets(keys >> 32)
    shard_ids = np.full(len(bucket_offsets) - 1, shard["shard"][0].as_py())
    return _pack_key_counts(
        shard_ids,
        keys[bucket_offsets[:-1]] >> 32,
        keys,
        np.diff(run_offsets),
        bucket_offsets,
    )


def _aggregate_duplicate_keys(bucket: pa.Table) -> Columns:
    """Return, per shard, the global counts of its keys that occur more than once in the corpus."""
    keys, counts, offsets = _unpack_key_counts(bucket)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, counts)[key_indices]
    duplicate_indices = np.flatnonzero(totals > 1)
    lengths = np.diff(np.searchsorted(duplicate_indices, offsets))
    shards_with_duplicates = bucket.select(["shard", "bucket"]).filter(lengths > 0)
    return _pack_key_counts(
        *shards_with_duplicates.columns,
        keys[duplicate_indices],
        totals[duplicate_indices],
        lengths_to_offsets(lengths[lengths > 0])
    )


def _lookup_key_counts(answers: pa.Table, buckets: int, keys: np.ndarray) -> np.ndarray:
    duplicate_keys, counts, offsets = _unpack_key_counts(answers)
    bucket_ids = np.repeat(
        answers["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    match_indices = pc.index_in(
        pa.array(_to_bucketed_keys(keys, buckets)),
        pa.array(bucket_ids << 32 | duplicate_keys),
    )
    return np.append(counts, np.uint16(1))[
        match_indices.fill_null(len(counts)).to_numpy()
    ]


def _pack_key_counts(
    shard: object,
    bucket: object,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> Columns:
    return {
        "shard": shard,
        "bucket": bucket,
        "keys": build_binary_column(keys.astype(np.uint32), offsets),
        "counts": build_binary_column(
            np.minimum(counts, _MAX_KEY_COUNT).astype(np.uint16), offsets
        ),
    }


def _unpack_key_counts(
    key_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = get_bytes_and_offsets(key_counts["keys"])
    return (
        keys.view(np.uint32),
        get_bytes_and_offsets(key_counts["counts"])[0].view(np.uint16),
        offsets // 4,
    )
