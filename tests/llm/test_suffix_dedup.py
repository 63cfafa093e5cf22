"""Test induced suffix sorting against a naive sort, and deduplication against sliding-window counts."""

import os
import re
from collections import Counter
from itertools import count, islice

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starloom.llm.stretches import TaskSizes
from starloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from starloom.llm.suffix_dedup import drop_repeated_text, remove_repeated_bytes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents,
    make_repetitive_corpus,
)


def fibonacci_word(steps):
    previous, current = b"b", b"a"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None)
@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from(b"\0ab\xff"), max_size=200).map(bytes)
)
@example(fibonacci_word(14))
@example(b"a" * 700)
def test_suffix_array_and_lcp_match_brute_force(text):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, lcp = compute_permuted_lcp(symbols, suffix_array)
    assert (
        predecessors[suffix_array].tolist() == [len(text), *suffix_array][: len(text)]
    )
    pairs = ([text[pos:], text[prev_pos:]] for pos, prev_pos in enumerate(predecessors))
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def brute_force(rows, window_size):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        raw[pos : pos + window_size]
        for _, raw in encoded
        for pos in range(len(raw) - window_size + 1)
    )
    for doc_id, raw in encoded:
        removal_mask = bytearray(len(raw))
        for pos in range(len(raw) - window_size + 1):
            if counts[raw[pos : pos + window_size]] > 1:
                removal_mask[pos : pos + window_size] = b"x" * window_size
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)
        )
        yield doc_id, len(raw), spans, bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    ("min_bytes", "sizes"),
    [
        (200, TaskSizes()),
        (
            90,
            TaskSizes(shard_bytes=20_000, bucket_bytes=10_000, stretches_per_anchor=3),
        ),
        (9, TaskSizes(copies_per_stretch=1)),
    ],
)
def test_removes_all_occurrences_of_repeated_windows(spark, min_bytes, sizes):
    unrelated_text = " ".join(map(str, range(100)))
    rows = [
        *make_repetitive_corpus(seed=min_bytes),
        (None, unrelated_text[::-1]),
        *[(7000, unrelated_text)] * 2,
    ]
    result_rows = remove_repeated_bytes(
        make_documents(spark, rows), min_bytes, sizes
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result_rows
    )
    assert to_multiset(actual) == to_multiset(brute_force(rows, min_bytes))


def test_detects_self_overlapping_repeats_at_any_length(spark):
    # Each text uses a disjoint alphabet, so it can only match itself.
    letters = map(chr, count(0x100))
    cases = [(period, length) for period in (1, 2, 3) for length in range(18, 70)]
    texts = [
        ("".join(islice(letters, period)) * length)[:length] for period, length in cases
    ]
    actual = remove_repeated_bytes(
        make_documents(spark, enumerate(texts)), min_bytes=40
    ).collect()
    expected = {
        doc_id: deduped_bytes
        for doc_id, *_, deduped_bytes in brute_force(enumerate(texts), 40)
    }
    assert {row.doc_id: row.kept for row in actual} == expected


def test_matches_do_not_cross_document_boundaries(spark):
    result_df = remove_repeated_bytes(
        make_documents(spark, enumerate(["abcde", "fghij", "abcdefghij"])), 6
    )
    assert all(row.spans == [] for row in result_df.collect())


def test_removes_whole_utf8_characters_and_preserves_columns(spark):
    # The matches begin in the last byte of é or ĩ, and end in the first byte of ä or ö.
    rows = [
        (1, "one é shared ä end"),
        (2, "two ĩ shared ö stop"),
        (3, None),
        (None, "alone"),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_repeated_text(docs_df, min_bytes=8)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "one  end"), (2, "two  stop"), (3, None), (None, "alone")]
    assert to_multiset(deduped_df.collect()) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
