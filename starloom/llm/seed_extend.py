"""Deduplicate passages with seed-and-extend matching, keeping the first occurrence.

Documents are joined on short word anchors selected by winnowing. All seeds that share an anchor
are extended together, one word at a time in each direction, and split into equivalence classes
where they differ, which avoids pairwise comparison. A match that reaches the length threshold uses
the earliest seed in its class as its source, and contiguous matches are merged into maximal repeats.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    build_list_column,
    merge_spans,
    is_run_start,
    mask_outside_spans,
    combine_chunks,
)
from starloom.llm.frames import Columns, map_groups, stored, working_tables
from starloom.llm.shards import Shards
from starloom.llm.stretches import (
    WinnowedShard,
    TaskSizes,
    find_candidates,
    winnow,
    filter_shared_anchors,
)
from starloom.llm.words import split_words

_MATCHES_SCHEMA = (
    "shard int, row int, start int, length int, source_id long, source_start int"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string,"
    " repeats array<struct<start: int, length: int, source_id: long, source_start: int>>"
)
_DROPPED = -1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    seed_words: int = 6,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every window of `min_words` consecutive words that also occurs earlier in the input.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if it has a
    smaller document id or starts earlier in the same text, as judged before any removal.

    Returns one row per input row, with `doc_id`, `n_words`, `n_removed`, `kept_text` (remaining
    words joined by single spaces) and `repeats`. Each repeat has its start and length in words and
    the location of an earlier occurrence.

    Nothing is removed from null, empty or short texts. Null ids sort last, and rows with the same
    id are ordered by text hash. Among duplicate rows, one is treated as the first occurrence.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("A seed must have from 1 to min_words words.")

    def extract_window(content: Column, offset: Column) -> Column:
        words = F.split(content.cast("string"), " ")
        return F.array_join(F.slice(words, offset + 1, min_words), " ")

    shards = Shards.of(docs, sizes.shard_bytes)
    winnow_func = partial(_winnow_shard, min_words, seed_words)
    extend_func = partial(_extend_seeds, min_words, seed_words)
    with working_tables(docs.sparkSession) as materialise:
        buckets_df, copies_df = find_candidates(
            shards, winnow_func, extract_window, min_words, sizes, materialise
        )
        extended_df = map_groups(buckets_df, ["bucket"], extend_func, _MATCHES_SCHEMA)
        duplicates_df = copies_df.filter("place != first").select(
            "place.shard",
            "place.row",
            "place.start",
            "length",
            "first.doc_id",
            "first.start",
        )
        matches_df = stored(extended_df).union(
            stored(duplicates_df.toDF(*extended_df.columns))
        )
    return shards.with_notes(matches_df, _remove_matches, _RESULT_SCHEMA)


def _winnow_shard(min_words: int, seed_words: int, shard: pa.Table) -> WinnowedShard:
    words = split_words(shard["text"]).respaced()
    spans = winnow(words.hashes(), words.offsets, min_words, seed_words)
    first_word = words.offsets[spans.row] + spans.start
    last_word = first_word + spans.length - 1
    return WinnowedShard(
        spans,
        words.content,
        words.starts[first_word],
        words.starts[last_word] + words.lengths[last_word],
    )


def _extend_seeds(min_words: int, seed_words: int, bucket: pa.Table) -> Columns:
    seeds = filter_shared_anchors(bucket)
    words = split_words(seeds["content"])
    _, word_ids = words.vocabulary()
    anchor_offsets = seeds["lead"].to_numpy()
    anchor_positions = words.offsets[:-1] + anchor_offsets
    anchor_ids = np.unique(seeds["anchor"].to_numpy(), return_inverse=True)[1]
    left_extensions = list(
        _iter_extension_classes(
            anchor_ids,
            word_ids,
            anchor_positions - 1,
            -1,
            anchor_offsets,
            min_words - seed_words,
        )
    )
    right_extensions = list(
        _iter_extension_classes(
            anchor_ids,
            word_ids,
            anchor_positions,
            1,
            words.offsets[1:] - anchor_positions,
            min_words,
        )
    )

    matches = []
    for left_length, left_classes in enumerate(left_extensions):
        earliest = _refine_classes(
            left_classes, right_extensions[min_words - left_length]
        )
        duplicates = np.flatnonzero(
            (earliest != _DROPPED) & (earliest != np.arange(len(earliest)))
        )
        matches.append(
            (duplicates, earliest[duplicates], anchor_offsets[duplicates] - left_length)
        )
    seed_idx, source_idx, offset = map(np.concatenate, zip(*matches))

    first_idx, length = merge_spans(
        seed_idx * len(anchor_offsets) + source_idx,
        offset,
        np.full(len(seed_idx), min_words),
    )
    seed_idx = seed_idx[first_idx]
    source_idx = source_idx[first_idx]
    offset = offset[first_idx]
    start = seeds["start"].to_numpy()
    return {
        "shard": seeds["shard"].take(seed_idx),
        "row": seeds["row"].take(seed_idx),
        "start": start[seed_idx] + offset,
        "length": length,
        "source_id": seeds["doc_id"].take(source_idx),
        "source_start": start[source_idx]
        + anchor_offsets[source_idx]
        - anchor_offsets[seed_idx]
        + offset,
    }


def _iter_extension_classes(
    classes: np.ndarray,
    word_ids: np.ndarray,
    starts: np.ndarray,
    step: int,
    available_words: np.ndarray,
    max_words: int,
) -> Iterator[np.ndarray]:
    """Yield the seeds' equivalence classes after extending by 0 to `max_words` words.

    Words are read from `starts` in the direction given by `step`.
    """
    yield classes
    for distance in range(max_words):
        next_word_ids = np.where(
            available_words > distance,
            word_ids.take(starts + step * distance, mode="clip"),
            _DROPPED,
        )
        classes = _refine_classes(classes, next_word_ids)
        yield classes


def _refine_classes(labels_a: np.ndarray, labels_b: np.ndarray) -> np.ndarray:
    """Map each seed to the earliest seed with the same pair of labels, dropping singletons."""
    active = np.flatnonzero((labels_a != _DROPPED) & (labels_b != _DROPPED))
    _, first_idx, group_ids, group_sizes = np.unique_all(
        labels_a[active] << 32 | labels_b[active]
    )
    classes = np.full(len(labels_a), _DROPPED)
    classes[active] = np.where(
        group_sizes[group_ids] > 1, active[first_idx[group_ids]], _DROPPED
    )
    return classes


def _merge_overlapping_matches(matches: pa.Table) -> pa.Table:
    """Merge overlapping matches with the same row, source and shift, then sort by row and start."""
    shift = matches["start"].to_numpy() - matches["source_start"].to_numpy()
    keys = ["row", "source_id", "shift"]
    sorted_matches = matches.append_column("shift", pa.array(shift))
    sorted_matches = sorted_matches.sort_by([(key, "ascending") for key in keys])
    key_columns = (sorted_matches[key].fill_null(-(1 << 31)).to_numpy() for key in keys)
    diagonal_ids = np.cumsum(is_run_start(*key_columns))
    first_idx, length = merge_spans(
        diagonal_ids,
        sorted_matches["start"].to_numpy(),
        sorted_matches["length"].to_numpy(),
    )
    repeats = (
        sorted_matches.take(first_idx)
        .drop_columns("length")
        .append_column("length", pa.array(length))
    )
    return repeats.sort_by([("row", "ascending"), ("start", "ascending")])


def _remove_matches(shard: pa.Table, matches: pa.Table) -> Columns:
    words = split_words(shard["text"])
    repeats = _merge_overlapping_matches(matches)
    row, start, length = (
        repeats[name].to_numpy() for name in ("row", "start", "length")
    )
    first_idx, span_lengths = merge_spans(row, start, length)
    span_starts = words.offsets[row[first_idx]] + start[first_idx]
    remaining_words = words.subset(
        mask_outside_spans(len(words.starts), span_starts, span_lengths)
    )
    fields = ["start", "length", "source_id", "source_start"]
    repeat_structs = pa.StructArray.from_arrays(
        [combine_chunks(repeats[name]) for name in fields], fields
    )
    return {
        "doc_id": shard["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(words.offsets - remaining_words.offsets),
        "kept_text": remaining_words.joined(),
        "repeats": build_list_column(
            repeat_structs, np.searchsorted(row, np.arange(len(shard) + 1))
        ),
    }
