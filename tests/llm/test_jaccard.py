"""Test the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from starloom.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_similar_documents,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents,
    apply_random_edits,
    generate_words,
    make_repetitive_corpus,
)


def brute_force(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[pos : pos + shingle_size]) for pos in starts}
    degrees = dict.fromkeys(shingles, 0)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, len(shingles[node]), min(components[node]), degrees[node])
        for node in shingles
    ]


def make_clusters_and_chains(seed):
    rng = random.Random(seed)
    cluster_words = generate_words(rng, 120)
    chain_words = generate_words(rng, 300)
    texts = [
        apply_random_edits(rng, cluster_words, rng.randrange(4)) for _ in range(90)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 5)]
    return list(zip(rng.sample(range(6000, 7000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(shingle_words=4, percent=85),
        JaccardJoin(shard_bytes=20_000, sets_per_block=16),
        JaccardJoin(shingle_words=1, percent=40, orders=8),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = make_repetitive_corpus(seed=join.percent) + make_clusters_and_chains(
        seed=join.percent
    )
    actual = find_similar_documents(make_documents(spark, rows), join).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force(rows, join.shingle_words, join.percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [words[:20], words[:17], words[20:40], words[20:36]]
    docs_df = make_documents(spark, enumerate(map(" ".join, texts)))
    result_df = find_similar_documents(
        docs_df, JaccardJoin(shingle_words=1, percent=85)
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_keeps_one_document_per_component_with_duplicate_and_null_ids(
    spark, as_if_large
):
    text, other_text = (
        " ".join(generate_words(random.Random(seed), 80)) for seed in (1, 2)
    )
    expected = [
        (3, text),
        (9, other_text),
        (5, "own"),
        (None, "none"),
        (1, ""),
        (1, ""),
        (2, None),
    ]
    duplicates = [
        (9, other_text),
        (9, other_text),
        (None, "none"),
        *[(5, f"{text} more")] * 2,
    ]
    docs_df = make_documents(
        spark, [*expected, *duplicates, (None, text.replace("Q", "q"))]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.collect()) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
