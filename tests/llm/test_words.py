"""Tests for word splitting and array helpers against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import hash_ngrams, merge_spans, mask_outside_spans
from starloom.llm.stretches import winnow
from starloom.llm.words import split_words

TEXTS = st.lists(st.none() | st.text("ab é語\0\t\n\x0b\x1f ", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    vocabulary, indices = words.vocabulary()
    assert vocabulary.take(indices).to_pylist() == flat_words
    assert words.joined().to_pylist() == [" ".join(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    first_indices, merged_lengths = merge_spans(np.zeros(len(spans)), starts, lengths)
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert (
        set(
            np.flatnonzero(
                ~mask_outside_spans(40, starts[first_indices], merged_lengths)
            )
        )
        == covered
    )
    assert len(first_indices) == sum(pos - 1 not in covered for pos in covered)


def test_ngram_hashes_do_not_collide_on_small_alphabet():
    symbols = np.random.default_rng(0).integers(0, 3, 20_000)
    hashes = split_words(pa.array(["a b c"])).hashes()[symbols]
    for size in range(1, 9):
        ngrams = {
            tuple(symbols[pos : pos + size]) for pos in range(len(symbols) - size + 1)
        }
        assert len(set(hash_ngrams(hashes, size).tolist())) == len(ngrams)


def test_winnow_covers_each_window_once_and_equal_windows_share_an_anchor():
    symbols = np.random.default_rng(1).integers(0, 2, 70_000).astype(np.uint8)
    offsets = np.array([0, 0, 5, 17, 40_000, 40_011, 70_000])
    positions, anchors = [], {}
    for row, start, length, anchor, anchor_offset in zip(
        *winnow(symbols, offsets, window=12, gram=4)
    ):
        for step in range(length - 11):
            positions.append((row, start + step))
            window = symbols[offsets[row] + start + step :][:12].tobytes()
            assert anchors.setdefault(window, (anchor, anchor_offset - step)) == (
                anchor,
                anchor_offset - step,
            )
    assert positions == [
        (row, pos) for row, n in enumerate(np.diff(offsets)) for pos in range(n - 11)
    ]
