"""Test seed-and-extend deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from starloom.llm.seed_extend import remove_repeated_passages
from starloom.llm.stretches import TaskSizes
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    generate_words,
    make_repetitive_corpus,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def brute_force(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for pos in range(len(words) - window_size + 1):
            window = tuple(words[pos : pos + window_size])
            if window in seen:
                removed.update(range(pos, pos + window_size))
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text


@pytest.mark.parametrize(
    ("min_words", "seed_words", "sizes"),
    [
        (20, 6, TaskSizes()),
        (
            20,
            6,
            TaskSizes(shard_bytes=20_000, bucket_bytes=10_000, stretches_per_anchor=3),
        ),
        (4, 4, TaskSizes(copies_per_stretch=1)),
        (7, 1, TaskSizes()),
    ],
)
def test_removes_later_occurrences_and_reports_earlier_source(
    spark, min_words, seed_words, sizes
):
    rows = make_repetitive_corpus(seed=min_words)
    actual = remove_repeated_passages(
        make_documents(spark, rows), min_words, seed_words, sizes
    ).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        brute_force(rows, min_words)
    )

    words_by_id = {doc_id: split_words(text) for doc_id, text in rows}
    for row in actual:
        for start, length, source_id, source_start in row.repeats:
            assert length >= min_words and (source_id, source_start) < (
                row.doc_id,
                start,
            )
            assert (
                words_by_id[row.doc_id][start:][:length]
                == words_by_id[source_id][source_start:][:length]
            )


def test_reports_one_maximal_repeat_and_ignores_short_matches(spark):
    source = generate_words(random.Random(0), 300)
    texts = [
        source,
        ["before", *source[40:250], "after"],
        ["only", *source[:19], "nineteen"],
    ]
    actual = remove_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {row.doc_id: row.repeats for row in actual} == {
        0: [],
        1: [(1, 210, 0, 40)],
        2: [],
    }


def test_self_overlapping_text_keeps_first_period(spark):
    cases = [
        (period, length) for period in (1, 2, 7, 15, 21) for length in range(19, 45)
    ]
    rows = [
        (doc_id, " ".join(f"{doc_id}:{pos % period}" for pos in range(length)))
        for doc_id, (period, length) in enumerate(cases)
    ]
    actual = remove_repeated_passages(make_documents(spark, rows)).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(brute_force(rows, 20))


def test_keeps_text_of_one_duplicate_row_and_sorts_null_ids_last(spark):
    text = " ".join(generate_words(random.Random(0), 30))
    result_df = remove_repeated_passages(
        make_documents(spark, [(None, text), (7, text), (7, text)])
    )
    assert to_multiset(
        result_df.select("doc_id", "n_removed").collect()
    ) == to_multiset([(7, 0), (7, 30), (None, 30)])


def test_keeps_text_of_one_duplicate_row_across_shards(spark):
    text = " ".join(generate_words(random.Random(0), 30))
    docs_df = make_documents(spark, [(7, text)] * 300)
    result_df = remove_repeated_passages(docs_df, sizes=TaskSizes(shard_bytes=10_000))
    assert to_multiset(result_df.select("doc_id", "n_removed").collect()) == {
        (7, 0): 1,
        (7, 30): 299,
    }
