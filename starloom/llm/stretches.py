"""Find and group candidate duplicate regions of a corpus using winnowing.

Each window of symbols (bytes or words) selects its minimum-hash n-gram as its anchor (Schleimer,
Wilkerson and Aiken, 2003). Identical windows select identical anchors, so partitioning by anchor
and dropping anchors that occur only once never loses a duplicate. Consecutive windows that select
the same n-gram form a stretch.

Two rules limit skew. A stretch with many identical copies is compared only once, and the others
are reported as duplicates of the first occurrence. If an anchor still has too many stretches, they
are exploded into individual windows, which only need exact matching.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import hash_ngrams, is_run_start, find_row_indices
from starloom.llm.frames import (
    Columns,
    Materialiser,
    doc_id_sort_key,
    get_shuffle_partitions,
)
from starloom.llm.shards import SHARD_BYTES, KeyCountLookup, Shards
from starloom.operators.joins import lookup

# Columns that locate a stretch, in the sort order that determines the first occurrence.
LOCATION_COLUMNS = ["id_rank", "text_hash", "shard", "row", "start", "doc_id"]

_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits for text shards, stretch buckets and stretches per anchor.

    A stretch with more than `copies_per_stretch` copies is deduplicated before comparison. These
    limits only bound memory use and do not affect what is removed.
    """

    shard_bytes: int = SHARD_BYTES
    bucket_bytes: int = 3 << 20
    stretches_per_anchor: int = 4096
    copies_per_stretch: int = 8


class Stretches(NamedTuple):
    """Parallel arrays of each stretch's row index, start, length, anchor and anchor offset."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


class WinnowedShard(NamedTuple):
    """A shard's stretches and their byte ranges in `content`."""

    stretches: Stretches
    content: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class Candidates(NamedTuple):
    """Stretches that still need comparing, and exact duplicates already found.

    `buckets` holds each stretch's location, `bucket`, `anchor`, `lead` and `content`. `copies`
    holds the `place`, `length` and `first` occurrence of each duplicate found by the skew rules.
    """

    buckets: DataFrame
    copies: DataFrame


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Stretches:
    """Group the windows of every text into stretches. Ties go to the leftmost n-gram."""
    n_windows = max(len(symbols) - window + 1, 0)
    blocks = [
        _select_minimisers(
            symbols[block_start : block_start + _BLOCK_SIZE + window - 1],
            block_start,
            window,
            gram,
        )
        for block_start in range(0, max(n_windows, 1), _BLOCK_SIZE)
    ]
    first_windows, positions, anchors = map(np.concatenate, zip(*blocks))
    is_new_anchor = is_run_start(positions)
    first_windows = first_windows[is_new_anchor]
    positions = positions[is_new_anchor]
    anchors = anchors[is_new_anchor]

    rows = find_row_indices(positions, offsets)
    starts = np.maximum(first_windows, offsets[rows])
    ends = np.minimum(
        np.append(first_windows, n_windows)[1:] + window - 1, offsets[rows + 1]
    )
    columns = rows, starts - offsets[rows], ends - starts, anchors, positions - starts
    return Stretches(*(column[ends - starts >= window] for column in columns))


def find_candidates(
    shards: Shards,
    cut: Callable[[pa.Table], WinnowedShard],
    extract_window: Callable[[Column, Column], Column],
    window: int,
    sizes: TaskSizes,
    materialise: Materialiser,
) -> Candidates:
    """Find the stretches whose anchors occur more than once.

    `cut` winnows a shard, and `extract_window(content, offset)` slices one window from a stretch.
    The result reads from tables persisted by `materialise`.
    """
    schema = (
        "doc_id long, text_hash long, shard int, row int, start int, length int,"
        " digest binary, anchor long, lead int, content binary"
    )
    extract_candidates = partial(
        _extract_shard_candidates, cut, sizes.copies_per_stretch
    )
    candidates = shards.with_counts(
        lambda shard: cut(shard).stretches.anchor, extract_candidates, schema
    )
    occurrences = (
        materialise(candidates)
        .withColumn("id_rank", doc_id_sort_key())
        .withColumn("place", F.struct(LOCATION_COLUMNS))
    )

    # This table grows with the corpus, so always use a sort-merge join.
    frequent_digests = materialise(
        _find_first_occurrences(occurrences, sizes.copies_per_stretch)
    ).hint("merge")
    annotated = lookup(
        occurrences.filter("content IS NOT NULL"), frequent_digests, ["digest"]
    )
    to_compare = annotated.filter("first IS NULL OR first = place")
    anchor_counts = to_compare.groupBy("anchor").count()
    skewed_anchors = materialise(
        anchor_counts.filter(F.col("count") > sizes.stretches_per_anchor)
    )

    offset = F.col("offset")
    windows = (
        to_compare.join(skewed_anchors, "anchor", "semi")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - window)))
        .select(
            F.unhex(F.md5(extract_window(F.col("content"), offset))).alias("digest"),
            F.col("place")
            .withField("start", F.col("place.start") + offset)
            .alias("place"),
            F.lit(window).alias("length"),
        )
    )
    duplicates = _join_first_occurrences(occurrences, frequent_digests).union(
        _join_first_occurrences(windows, _find_first_occurrences(windows, more_than=1))
    )

    total_bytes = occurrences.agg(F.sum(F.length("content"))).first()[0] or 0
    n_buckets = max(
        -(-total_bytes // sizes.bucket_bytes),
        get_shuffle_partitions(occurrences.sparkSession),
    )
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(n_buckets)).alias("bucket")
    buckets = to_compare.join(skewed_anchors, "anchor", "anti")
    return Candidates(
        buckets.select(bucket, *LOCATION_COLUMNS, "anchor", "lead", "content"),
        duplicates,
    )


def filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the stretches whose anchor repeats within the bucket, sorted by location."""
    _, anchor_indices, counts = np.unique(
        bucket["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    return bucket.filter(counts[anchor_indices] > 1).sort_by(
        [(name, "ascending") for name in LOCATION_COLUMNS]
    )


def _find_first_occurrences(occurrences: DataFrame, more_than: int) -> DataFrame:
    """Return the `first` location of each `digest` whose count exceeds `more_than`."""
    digest_stats = occurrences.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    return digest_stats.filter(F.col("copies") > more_than).drop("copies")


def _join_first_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    return lookup(occurrences, first_occurrences, ["digest"], "inner").select(
        "place", "length", "first"
    )


def _select_minimisers(
    symbols: np.ndarray, block_start: int, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows in a block where the minimiser changes, with its position and hash."""
    hashes = hash_ngrams(symbols, gram)
    min_keys = hashes * np.uint64(0xD6E8FEB86659FD93) & ~_POSITION_MASK
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    span, ngrams_per_window = 1, window - gram + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    first_windows = np.flatnonzero(is_run_start(min_keys))
    positions = (min_keys[first_windows] & _POSITION_MASK).astype(np.int64)
    return block_start + first_windows, block_start + positions, hashes[positions]


def _extract_shard_candidates(
    cut: Callable[[pa.Table], WinnowedShard],
    most_copies: int,
    shard: pa.Table,
    counts_of: KeyCountLookup,
) -> Columns:
    """Return a row per stretch with a repeated anchor. Copies past `most_copies` omit `content`."""
    stretches, content, begins, ends = cut(shard)
    is_repeated = counts_of(stretches.anchor) > 1
    stretches = Stretches(*(column[is_repeated] for column in stretches))
    raw = content.tobytes()
    digest_counts = Counter()
    digests = []
    contents = []
    for begin, end in zip(begins[is_repeated].tolist(), ends[is_repeated].tolist()):
        stretch_bytes = raw[begin:end]
        digests.append(xxhash.xxh3_128_digest(stretch_bytes))
        digest_counts[digests[-1]] += 1
        contents.append(
            stretch_bytes if digest_counts[digests[-1]] <= most_copies else None
        )
    return {
        **{
            name: shard[name].take(stretches.row)
            for name in ("doc_id", "text_hash", "shard")
        },
        **stretches._asdict(),
        "anchor": stretches.anchor.view(np.int64),
        "digest": digests,
        "content": contents,
    }
