"""Test progressive exact deduplication against a reference that groups by full text."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from starloom.llm import exact_dedup
from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents,
    make_repetitive_corpus,
)

ROWS = [
    *make_repetitive_corpus(seed=1),
    (6000, "same start " * 20 + "a"),
    (6001, "same start " * 20 + "b"),
    (6002, " padded"),
    (6003, "padded"),
    (6004, "\n\t padded"),
    *[(6005, "a repeated row")] * 3,
    (None, "a  repeated row"),
    (None, "nameless"),
    (6003, "another text under one id"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append((doc_id, text))
    return list(groups.values())


def test_maps_each_row_to_lowest_id_in_duplicate_group(spark, as_if_large):
    expected = (
        (doc_id, group[0][0], len(group), rank == 0)
        for group in brute_force(ROWS)
        for rank, (doc_id, _) in enumerate(group)
    )
    assert to_multiset(
        find_exact_duplicates(make_documents(spark, ROWS)).collect()
    ) == to_multiset(expected)


def test_keeps_first_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.collect()) == to_multiset(
        (*group[0], *CONFLICTING_COLUMNS) for group in brute_force(ROWS)
    )


def test_skips_full_hash_when_length_or_prefix_is_unique(spark, monkeypatch):
    guarded_text = F.expr("if(contains(text, 'alone'), raise_error('hashed'), text)")
    monkeypatch.setattr(
        exact_dedup, "_full_hash", lambda: guarded_text.alias("full_hash")
    )
    rows = [
        (1, "alone in length"),
        (2, "a alone"),
        (3, "b alone"),
        (4, "a twin"),
        (5, "a twin"),
    ]
    actual = (
        find_exact_duplicates(make_documents(spark, rows))
        .select("doc_id", "keep_id")
        .collect()
    )
    assert dict(actual) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
