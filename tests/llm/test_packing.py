"""Test best-fit packing and its bounds against brute force, and sequences against source documents."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.bin_packing import best_fit_decreasing, compute_lower_bound
from starloom.llm.packing import assemble_sequences, encode_and_split, pack
from tests.llm.corpora import to_multiset, make_documents, make_repetitive_corpus
from tests.support.frames import make_df


def optimal_bin_count(sizes, capacity):
    def count_next_fit_bins(ordered_sizes):
        bins, remaining = 0, 0
        for size in ordered_sizes:
            bins, remaining = (
                (bins, remaining - size)
                if size <= remaining
                else (bins + 1, capacity - size)
            )
        return bins

    return min(map(count_next_fit_bins, set(permutations(sizes))))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 11), max_size=7), st.sampled_from([11, 12, 20]))
def test_lower_bound_is_between_volume_bound_and_optimum(sizes, capacity):
    bound = compute_lower_bound(np.array(sizes, np.int64), capacity)
    assert sum(sizes) / capacity <= bound <= optimal_bin_count(sizes, capacity)


@pytest.mark.parametrize(
    ("sizes", "bins"), [([51] * 9, 9), ([34] * 10, 5), ([70] * 4 + [31] * 3, 5)]
)
def test_lower_bound_accounts_for_unusable_capacity(sizes, bins):
    assert compute_lower_bound(np.array(sizes), 100) == bins


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    partitions = defaultdict(set)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
        partitions[row.partition].add(row.sequence_id)
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert offsets == [row.offset for row in rows] and total_length <= capacity
    for row in packed_rows:
        assert (
            row.partition_bound
            <= row.partition_sequences
            == len(partitions[row.partition])
        )
    return sequences


def test_sequences_contain_each_token_exactly_once(spark, encoder, plain_ids):
    rows = [
        *make_repetitive_corpus(seed=6),
        (None, "a " * 255),
        (7000, "a " * 256),
        (7000, "a " * 256),
    ]
    packed_df = pack(
        encode_and_split(make_documents(spark, rows), encoder, 256),
        256,
        pieces_per_partition=400,
    )
    packed_rows = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = plain_ids(text)
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            tokens = np.array(ids[start : start + 256], "<u4")
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(tokens),
                    zlib.crc32(tokens),
                    *tokens.tolist(),
                )
            )
    assert to_multiset((*row[:5], *row.ids) for row in packed_rows) == to_multiset(
        expected
    )

    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    sequences = collect_sequences(packed_rows, 256)
    assert assembled == {
        seq_id: [token for row in pieces for token in row.ids]
        for seq_id, pieces in sequences.items()
    }


def test_exchanges_reduce_sequence_count_and_leave_optimal_partitions_unchanged(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(20, 60), "clash", i) for i in range(900)]
    pieces_df = make_df(spark, "length int, offset string, key int", rows)
    baseline, exchanged = (
        pack(pieces_df, 100, 30, exchanges).collect() for exchanges in (0, 2)
    )
    assert len(collect_sequences(exchanged, 100)) < len(
        collect_sequences(baseline, 100)
    )
    assert sorted(row.key for row in exchanged) == list(range(900))
    optimal_rows = {
        row for row in baseline if row.partition_sequences == row.partition_bound
    }
    assert optimal_rows and optimal_rows <= set(exchanged)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_df(spark, "length int", [(5,), (length,)]), 100)
