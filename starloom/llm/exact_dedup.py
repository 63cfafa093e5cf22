"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. The
first pass stores only each text's length and prefix hash. Rows with a unique length, or a unique
prefix for that length, need no further checks. Only the remaining candidates are reread and fully
hashed: a bitmap filter of their ids is broadcast to the scan, so no text is shuffled to find them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import (
    doc_id,
    doc_id_sort_key,
    stored,
    row_as_struct,
    text_or_empty,
)
from starloom.operators.joins import lookup

PREFIX_CHARS = 64
# Maximum number of 64-bit rows in the filter. As it saturates, false positives cause extra texts
# to be hashed, but results are unaffected.
_FILTER_SLOTS = 1 << 20
# Skips single spaces, which account for nearly all whitespace and need no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace in `text` with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for every row.

    Each duplicate group keeps exactly one row: the one with the smallest id, nulls last. Null and
    empty texts are equal. Identical rows all count towards `group_size`, and only one is kept.
    """
    carry = carry or {}
    passthrough = F.struct(
        doc_id(), *(column.alias(name) for name, column in carry.items())
    )
    rows = docs.select(doc_id(), text_or_empty(), passthrough.alias("carried"))
    sketches = stored(
        rows.select("doc_id", "carried", *_build_sketch_columns(prefix_chars))
    )
    id_filter = _build_candidate_filter(sketches)

    sort_key = F.struct(
        doc_id_sort_key(), F.monotonically_increasing_id().alias("row"), "doc_id"
    )
    candidates, _ = _split_by_filter(rows, id_filter)
    hashed = stored(candidates.select("carried", _full_hash(), sort_key.alias("place")))
    groups = hashed.groupBy("full_hash").agg(
        F.min("place").alias("first"), F.count("*").alias("group_size")
    )
    carry_cols = [F.col("carried")[name].alias(name) for name in carry]
    verified = lookup(hashed, groups, ["full_hash"], "inner").select(
        "place.doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place.row") == F.col("first.row")).alias("kept"),
        *carry_cols,
    )
    _, unique_rows = _split_by_filter(sketches, id_filter)
    return verified.union(
        unique_rows.select("doc_id", "doc_id", F.lit(1), F.lit(True), *carry_cols)
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, unchanged. Only candidates are shuffled."""
    rows = docs.select(doc_id(), text_or_empty(), row_as_struct())
    id_filter = _build_candidate_filter(
        stored(rows.select("doc_id", *_build_sketch_columns(prefix_chars)))
    )
    candidates, unique_rows = _split_by_filter(rows, id_filter)
    deduped = candidates.groupBy(_full_hash()).agg(
        F.min_by("whole_row", doc_id_sort_key()).alias("first")
    )
    return unique_rows.select("whole_row.*").union(deduped.select("first.*"))


def _build_sketch_columns(prefix_chars: int) -> list[Column]:
    text = normalise_whitespace(F.col("text"))
    prefix_hash = F.xxhash64(F.substring(text, 1, prefix_chars))
    return [F.octet_length(text).alias("length"), prefix_hash.alias("prefix_hash")]


def _full_hash() -> Column:
    return F.unhex(F.sha2(normalise_whitespace(F.col("text")), 256)).alias("full_hash")


def _filter_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return lookup(
        rows, rows.groupBy(*keys).count().filter("count > 1"), keys, "left_semi"
    )


def _build_candidate_filter(sketches: DataFrame) -> DataFrame:
    """Build a bitmap filter of the ids of rows whose length and prefix hash match another row's."""
    same_length = stored(
        _filter_duplicate_keys(
            sketches.select("doc_id", "length", "prefix_hash"), ["length"]
        )
    )
    candidates = _filter_duplicate_keys(same_length, ["length", "prefix_hash"])
    slot, mask = _get_filter_slot_and_mask()
    return stored(
        candidates.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("bits"))
    )


def _get_filter_slot_and_mask() -> tuple[Column, Column]:
    slot = F.pmod(F.shiftright(F.xxhash64("doc_id"), 6), F.lit(_FILTER_SLOTS))
    return slot, F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")


def _split_by_filter(
    rows: DataFrame, id_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose ids match the filter and those whose ids don't."""
    slot, mask = _get_filter_slot_and_mask()
    joined = rows.withColumn("slot", slot).join(F.broadcast(id_filter), "slot", "left")
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set), joined.filter(~is_set)
