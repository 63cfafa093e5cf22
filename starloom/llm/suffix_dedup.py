"""Remove every occurrence of long repeated byte strings using sharded suffix arrays.

Text is partitioned by content rather than by document. Each window is bucketed by its winnowing
anchor, so all suffixes with a long common prefix land in the same suffix array and the arrays need
no merging. Within each array, adjacent suffixes whose common prefix reaches the threshold mark the
bytes to remove. A heavily duplicated stretch is added to its array only once to avoid task skew.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    build_binary_column,
    get_bytes_and_offsets,
    build_list_column,
    merge_spans,
    lengths_to_offsets,
    mask_outside_spans,
    find_row_indices,
    offsets_to_row_indices,
    get_run_offsets,
)
from starloom.llm.frames import Columns, map_groups, stored, working_tables
from starloom.llm.shards import Shards
from starloom.llm.stretches import (
    WinnowedShard,
    Stretches,
    TaskSizes,
    find_candidates,
    winnow,
    filter_shared_anchors,
)
from starloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array

MIN_BYTES = 200

_ANCHOR_BYTES = 32
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
_SPANS_SCHEMA = "shard int, row int, start int, length int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: int, length: int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every sequence of at least `min_bytes` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. Returns
    `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for every row. A span may
    split a multi-byte character. Nothing is removed from null, empty or short texts. Ids are only
    passed through, so repeated rows count as duplicates of each other.
    """
    shards = Shards.of(docs, sizes.shard_bytes)
    return shards.with_notes(
        _find_repeated_spans(shards, min_bytes, sizes),
        _build_shard_result,
        _RESULT_SCHEMA,
    )


def drop_repeated_text(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove characters that overlap a repeated span from `text`, keeping all rows and columns.

    A fully duplicated text becomes empty, and a null text stays null.
    """
    shards = Shards.of(docs, sizes.shard_bytes, keep_rows=True)
    text = F.col("whole_row.text")
    row_without_text = F.col("whole_row").withField("text", F.substring(text, 1, 0))
    passthrough_shards = Shards(
        shards.rows.withColumn("whole_row", row_without_text), shards.count
    )
    spans = _find_repeated_spans(
        Shards(shards.rows.drop("whole_row"), shards.count), min_bytes, sizes
    )
    schema = StructType([passthrough_shards.rows.schema["whole_row"]]).add(
        "kept", "string"
    )
    updated_row = F.col("whole_row").withField("text", F.concat(text, "kept"))
    cleaned = passthrough_shards.with_notes(spans, _remove_repeated_characters, schema)
    return cleaned.select(updated_row.alias("row")).select("row.*")


def _find_repeated_spans(shards: Shards, min_bytes: int, sizes: TaskSizes) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")

    def extract_window(content: Column, offset: Column) -> Column:
        return F.substring(content, offset + 1, min_bytes)

    winnow_shard = partial(_winnow_shard, min_bytes)
    with working_tables(shards.rows.sparkSession) as materialise:
        buckets, duplicates = find_candidates(
            shards, winnow_shard, extract_window, min_bytes, sizes, materialise
        )
        bucket_spans = map_groups(
            buckets, ["bucket"], partial(_find_bucket_repeats, min_bytes), _SPANS_SCHEMA
        )
        duplicate_spans = duplicates.select(
            "place.shard", "place.row", "place.start", "length"
        )
        return stored(bucket_spans).union(stored(duplicate_spans))


def _winnow_shard(min_bytes: int, shard: pa.Table) -> WinnowedShard:
    content, offsets = get_bytes_and_offsets(shard["text"])
    raw_stretches = winnow(
        content, offsets, min_bytes, min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    )
    stretches = _merge_periodic_stretches(raw_stretches, min_bytes)
    begins = offsets[stretches.row] + stretches.start
    return WinnowedShard(stretches, content, begins, begins + stretches.length)


def _merge_periodic_stretches(stretches: Stretches, max_distance: int) -> Stretches:
    """Merge adjacent stretches that share an anchor and start within `max_distance`.

    This avoids emitting one row per period of periodic text. The first stretch of each run stays
    separate so that the anchor still counts as repeated.
    """
    run_offsets = get_run_offsets(stretches.row, stretches.anchor)
    run_ids = offsets_to_row_indices(run_offsets)
    group_offsets = get_run_offsets(
        run_ids,
        (stretches.start - stretches.start[run_offsets[run_ids]] - 1) // max_distance,
    )
    merged = Stretches(*(column[group_offsets[:-1]] for column in stretches))
    ends = (stretches.start + stretches.length)[group_offsets[1:] - 1]
    return merged._replace(length=ends - merged.start)


def _find_bucket_repeats(min_bytes: int, bucket: pa.Table) -> Columns:
    """Find the repeated spans in a bucket's stretches using a suffix array."""
    stretches = filter_shared_anchors(bucket)
    content, content_offsets = get_bytes_and_offsets(stretches["content"])
    text = np.insert(content, content_offsets[1:], _SEPARATOR)
    offsets = content_offsets + np.arange(len(content_offsets))
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))

    matches = np.flatnonzero(lcp >= min_bytes)
    is_repeat_start = np.zeros(len(text), bool)
    is_repeat_start[matches] = is_repeat_start[predecessors[matches]] = True
    starts = np.flatnonzero(is_repeat_start)
    stretch_indices = find_row_indices(starts, offsets)
    in_bounds = starts + min_bytes < offsets[stretch_indices + 1]
    starts = starts[in_bounds]
    stretch_indices = stretch_indices[in_bounds]
    first_indices, length = merge_spans(
        stretch_indices, starts, np.full(len(starts), min_bytes)
    )
    locations = stretches.select(["shard", "row", "start"]).take(
        stretch_indices[first_indices]
    )
    start = (
        locations["start"].to_numpy()
        + starts[first_indices]
        - offsets[stretch_indices[first_indices]]
    )
    return {
        "shard": locations["shard"],
        "row": locations["row"],
        "start": start,
        "length": length,
    }


def _remove_spans(
    content: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Return each text's merged spans and the bytes that remain after removing them."""
    first_indices, length = merge_spans(row, start, length)
    row = row[first_indices]
    start = start[first_indices]
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([start, length], ["start", "length"])
    retained_bytes = content[
        mask_outside_spans(len(content), offsets[row] + start, length)
    ]
    retained_offsets = offsets - lengths_to_offsets(length)[span_offsets]
    return build_list_column(spans, span_offsets), build_binary_column(
        retained_bytes, retained_offsets
    )


def _build_shard_result(shard: pa.Table, notes: pa.Table) -> Columns:
    content, offsets = get_bytes_and_offsets(shard["text"])
    row, start, length = (notes[name].to_numpy() for name in ("row", "start", "length"))
    spans, retained_bytes = _remove_spans(content, offsets, row, start, length)
    return {
        "doc_id": shard["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": spans,
        "kept": retained_bytes,
    }


def _remove_repeated_characters(shard: pa.Table, notes: pa.Table) -> Columns:
    content, offsets = get_bytes_and_offsets(shard["text"])
    row, start, length = (notes[name].to_numpy() for name in ("row", "start", "length"))
    is_continuation_byte = np.append(content >> 6 == 0b10, False)
    begin = offsets[row] + start
    end = begin + length
    for _ in range(3):
        begin = begin - is_continuation_byte[begin]
        end = end + is_continuation_byte[end]
    _, retained_bytes = _remove_spans(
        content, offsets, row, begin - offsets[row], end - begin
    )
    return {"whole_row": shard["whole_row"], "kept": retained_bytes.view(pa.string())}
