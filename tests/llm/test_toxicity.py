"""Tests for maximal segment search and for the toxicity model on unseen documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.lexicon import NUM_FOLDS, TermCounts
from starloom.llm.segments import ExtremeValues, find_maximal_segments
from starloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_words,
)
from tests.support.frames import make_df

# Synthetic stem: words that start with it represent insults in these tests.
INSULT = "grobnik"
NEAR_DUPLICATE_PHRASE = "words that only the near copies of one toxic text have"
REPEATED_ROW_PHRASE = "phrases found solely within some much repeated labelled row"


def find_spans_recursively(scores, low, high):
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    scored_spans = (
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    )
    total, _, start, end = max(scored_spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = find_spans_recursively(scores, low, start)
    right = find_spans_recursively(scores, end, high)
    return [*left, (start, end, total), *right]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_spans_recursively(
        scores, 0, len(scores)
    )


def test_surprise_increases_with_score_and_passage_count_and_decreases_with_length():
    null_model = ExtremeValues(rate=1e-4, decay=1)
    baseline = null_model.surprise(np.array([6.0]), 500)
    assert (
        null_model.surprise(np.array([]), 500)
        == 0
        < null_model.surprise(np.array([6.0]), 50_000)
        < baseline
    )
    assert (
        baseline
        < null_model.surprise(np.array([7.0]), 500)
        < null_model.surprise(np.array([7.0, 5.0]), 500)
    )


def test_word_with_multiple_stems_is_counted_once():
    terms = ["abcdefghijk "[:length] for length in range(3, 13)]
    counts = np.tile([0, 10_000], (len(terms), NUM_FOLDS, 1))
    log_odds = (
        TermCounts(terms, counts, np.full((NUM_FOLDS, 2), 10**6)).lexicon().log_odds
    )
    assert log_odds == pytest.approx([np.log(10_000 * NUM_FOLDS + 1)] * len(terms))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(None, INSULT), *enumerate(EDGE_CASE_TEXTS, 1000)]
    labels = [(None, 1), (1000, 0), (1, None)]
    for doc_id in range(400):
        words = generate_words(rng, rng.randrange(20, 200), vocabulary=300)
        for _ in range(3 * (doc_id % 6 == 0)):
            suffix = rng.choice(["", "s", "ed", "ish", "ly"])
            words.insert(rng.randrange(len(words)), INSULT + suffix)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    for doc_id in range(2000, 2040):
        rows.append(
            (
                doc_id,
                f"{NEAR_DUPLICATE_PHRASE} {' '.join(words * 2)} {INSULT} {INSULT} copy{doc_id}",
            )
        )
        labels.append((doc_id, 1))
    rows += [(3000, f"{REPEATED_ROW_PHRASE} {INSULT} {INSULT}s")] * 40
    labels.append((3000, 1))
    labels_df = make_df(spark, "doc_id long, toxic int", labels + labels[-9:])
    return train_toxicity(make_documents(spark, rows + rows[-5:]), labels_df)


def test_detects_all_passages_with_unseen_word_forms_in_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(1), 20_000, vocabulary=300))
    toxic_text = f"{INSULT.upper()}ERS, you «{INSULT}ing» {INSULT}!"
    docs = make_documents(
        spark, [(1, f"{filler} {toxic_text} {filler} {toxic_text}"), (2, filler)]
    )
    toxic, clean = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [passage[:2] for passage in toxic.passages] == [
        (20_000, 20_004),
        (40_004, 40_008),
    ]
    assert clean.score < 0.1 < 0.5 < toxic.score and clean.passages == []


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, NEAR_DUPLICATE_PHRASE),
        (49, REPEATED_ROW_PHRASE),
        (50, "w15"),
        (50, "w15"),
    ]
    docs = make_documents(
        spark,
        [*clean_rows, (None, f"{INSULT} {INSULT}s"), (50, f"a {INSULT}ly {INSULT}")],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.collect()) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_model_trained_without_toxic_examples_flags_nothing(spark):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    clean_only_model = train_toxicity(
        docs, docs.select("doc_id", F.lit(0).alias("toxic"))
    )
    assert all(
        0 <= row.score < 0.5 for row in score_toxicity(docs, clean_only_model).collect()
    )


def test_held_out_recall_and_precision_meet_threshold(spark, large):
    scored_df = jobs.toxicity_scores(spark, large).filter("held_out")
    labelled_df = scored_df.join(jobs.read_table(spark, large, "labels"), "doc_id")
    confusion = to_multiset(labelled_df.select("toxic", "predicted").collect())
    assert confusion[1, 1] >= 0.93 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.93 * (confusion[1, 1] + confusion[0, 1])
