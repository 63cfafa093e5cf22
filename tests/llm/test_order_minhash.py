"""Test Order MinHash fingerprints against a Python reference and check their sensitivity to edits."""

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm.order_minhash import CHARACTER_PATTERN, OrderMinHash, with_fingerprint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_words,
)
from tests.support.frames import get_executed_plan, make_df


def chained_hash(*parts):
    """Compute Spark's xxhash64 of multiple values as an unsigned integer."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_fingerprint(symbols, minhash):
    kmer_counts, hashes = Counter(), []
    for pos in range(max(len(symbols) - minhash.k + 1, 1)):
        kmer = (
            chained_hash(
                *(symbol.encode() for symbol in symbols[pos : pos + minhash.k])
            )
            >> 30
            << 30
        )
        hashes.append(
            chained_hash(struct.pack("<Q", kmer), struct.pack("<i", kmer_counts[kmer]))
            >> 30
        )
        kmer_counts[kmer] += 1
    fingerprint = ""
    for tuple_index in range(minhash.tuples):
        origin = (tuple_index << 34) // minhash.tuples + (1 << 33)
        order = sorted(
            range(len(hashes)), key=lambda pos: (hashes[pos] - origin) % (1 << 34)
        )
        min_positions = sorted((order * minhash.tuple_size)[: minhash.tuple_size])
        members = (struct.pack("<Q", hashes[pos] << 30) for pos in min_positions)
        fingerprint += f"{chained_hash(*members) >> 32:08x}"
    return fingerprint


@pytest.mark.parametrize(
    ("method", "split"),
    [
        (OrderMinHash(), str.split),
        (OrderMinHash(k=4, tuple_size=3, tuples=7, symbols=CHARACTER_PATTERN), list),
    ],
)
def test_fingerprints_match_reference_implementation(spark, method, split):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, n, vocab_size))
        for n in (1, 2, 3, 90, 3000)
        for vocab_size in (2, 400)
    ]
    texts = [None, "", " \n", *(text.replace("語", "😀") for text in texts)]
    actual = with_fingerprint(
        make_documents(spark, enumerate(texts)), method=method
    ).collect()
    assert {row.doc_id: row.fingerprint for row in actual} == {
        doc_id: reference_fingerprint(split(text or ""), method)
        for doc_id, text in enumerate(texts)
    }


def compute_similarities(spark, pairs):
    minhash = OrderMinHash(tuples=256)
    pairs_df = make_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            minhash.likeness(F.col("one"), F.col("other"))
        ).collect()
    ]


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    words = generate_words(rng, 1000)
    variants = [
        apply_random_edits(rng, words, edits) for edits in (0, 20, 100, 400)
    ] + [generate_words(rng, 1000)]
    scores = compute_similarities(
        spark, [(" ".join(words), " ".join(variant)) for variant in variants]
    )
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > 0.02 > scores[4]


def test_similarity_is_sensitive_to_kmer_order_and_frequency(spark):
    first_half, second_half = (
        " ".join(generate_words(random.Random(seed), 500)) for seed in (2, 3)
    )
    pairs = [
        (f"{first_half} {second_half}", f"{second_half} {first_half}"),
        ("a b " * 50, "a b " * 20_000),
    ]
    swapped_score, repeated_score = compute_similarities(spark, pairs)
    assert 0.35 < swapped_score < 0.65 and repeated_score < 0.05


def test_fingerprint_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2]
    result_df = with_fingerprint(
        make_df(spark, "doc_id long, text string, fingerprint string", rows)
    )
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    plan = get_executed_plan(
        with_fingerprint(spark.range(9).select(F.hex("id").alias("text")))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
