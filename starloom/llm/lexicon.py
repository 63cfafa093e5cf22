"""Per-word toxicity log-odds, learned from labelled documents.

A term is a prefix of a lowercased word, or a whole word with a trailing space, so inflected forms
share counts in any language. A term's counts are smoothed by a Dirichlet prior centred on the
other words with the same stem, or on the corpus (Monroe, Colaresi and Quinn, 2008). A word gets
the score of its longest matching term, or 0 if none matches.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import ArrowColumn, is_run_start, offsets_to_row_indices
from starloom.llm.frames import Columns, Materialiser, map_batches
from starloom.llm.words import split_words

Count = TypeVar("Count", Column, float)

NUM_FOLDS = 4

_TERM_LENGTHS = range(3, 13)
_PRIOR_WEIGHT = 2.0
# A term is a toxicity marker if its likelihood-ratio statistic and log-odds reach these thresholds.
_MIN_G_STATISTIC = 20.0
_MIN_LOG_ODDS = 1.5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–— "


@dataclass(frozen=True)
class Lexicon:
    """Terms and their log-odds."""

    terms: pa.Array
    log_odds: np.ndarray

    def score(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of every word in `texts`, and each text's word offsets."""
        vocab, indices, offsets = _dictionary_encode_words(texts)
        scores = np.zeros(len(vocab))
        for length in _TERM_LENGTHS:
            term_indices = pc.index_in(
                pc.utf8_slice_codeunits(vocab, 0, length), self.terms
            )
            is_match = term_indices.is_valid().to_numpy(zero_copy_only=False)
            scores[is_match] = self.log_odds[term_indices.drop_null().to_numpy()]
        return scores[indices], offsets


@dataclass(frozen=True)
class TermCounts:
    """Per-term and total word counts by fold and label. A word counts once per document."""

    terms: list[str]
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, without_fold: int | None = None) -> Lexicon:
        """Build a lexicon of markers and the terms that extend them, optionally omitting a fold."""
        folds = [fold for fold in range(NUM_FOLDS) if fold != without_fold]
        base_rate = _estimate_toxic_rate(self.totals[folds])
        selected: dict[str, _TermStats] = {}
        counts = self.counts[:, folds].sum(axis=1).tolist()
        for term, (clean, toxic) in sorted(zip(self.terms, counts)):
            stems = (
                selected[term[:n]]
                for n in reversed(range(len(term)))
                if term[:n] in selected
            )
            if stem := next(stems, None):
                siblings = _TermStats(
                    stem.clean - clean, stem.toxic - toxic, stem.prior
                )
                selected[term] = _TermStats(clean, toxic, siblings.share)
            elif (
                _compute_g_statistic(clean, toxic, base_rate, np.log)
                >= _MIN_G_STATISTIC
            ):
                if (stats := _TermStats(clean, toxic, base_rate)).log_odds(
                    base_rate
                ) >= _MIN_LOG_ODDS:
                    selected[term] = stats
        log_odds = np.array(
            [term_stats.log_odds(base_rate) for term_stats in selected.values()]
        )
        return Lexicon(
            pa.array(list(selected), pa.string()),
            log_odds * (log_odds >= _MIN_LOG_ODDS),
        )


class _TermStats(NamedTuple):
    """A term's clean and toxic counts, and its prior toxic rate."""

    clean: int
    toxic: int
    prior: float

    @property
    def share(self) -> float:
        return (self.toxic + _PRIOR_WEIGHT * self.prior) / (
            self.clean + self.toxic + _PRIOR_WEIGHT
        )

    def log_odds(self, base_rate: float) -> float:
        return math.log(self.share / (1 - self.share) * (1 - base_rate) / base_rate)


def count_terms(
    labelled: DataFrame, max_terms: int, materialise: Materialiser
) -> TermCounts:
    """Count terms in `text` by `fold` and `toxic`, and collect the `max_terms` most informative.

    These are the candidate markers and their one-character extensions.
    """
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    schema = ", ".join(["word string", *(f"{name} int" for name in _COUNT_COLUMNS)])
    words = materialise(
        map_batches(labelled, _count_words, schema).groupBy("word").agg(*sums)
    )
    totals = np.array([total or 0 for total in words.agg(*sums).first()]).reshape(
        NUM_FOLDS, 2
    )
    base_rate = _estimate_toxic_rate(totals)

    min_length = F.lit(_TERM_LENGTHS[0])
    max_length = F.lit(_TERM_LENGTHS[-1])
    lengths = F.sequence(
        min_length, F.greatest(min_length, F.least(F.length("word"), max_length))
    )
    terms = materialise(
        words.withColumn("length", F.explode(lengths))
        .groupBy(F.left("word", "length").alias("term"))
        .agg(*sums)
    )
    clean, toxic = (
        sum(F.col(name) for name in _COUNT_COLUMNS[label::2]) for label in (0, 1)
    )
    g_statistic = _compute_g_statistic(clean, toxic, base_rate, F.log).alias("weight")
    candidates = materialise(
        terms.filter(
            toxic * (1 - base_rate)
            > clean * base_rate * float(np.exp(_MIN_LOG_ODDS - 0.5))
        )
        .select(F.col("term").alias("stem"), g_statistic)
        .filter(F.col("weight") >= _MIN_G_STATISTIC / 2)
        .orderBy(F.desc("weight"), "stem")
        .limit(max_terms)
    )
    stems = F.array("term", F.left("term", F.length("term") - 1))
    top_terms = (
        terms.withColumn("stem", F.explode(stems))
        .join(F.broadcast(candidates), "stem")
        .orderBy(F.desc("weight"), "term")
        .limit(max_terms)
        .select("term", *_COUNT_COLUMNS)
        .collect()
    )
    counts = {term: term_counts for term, *term_counts in top_terms}
    return TermCounts(
        list(counts), np.array(list(counts.values())).reshape(-1, NUM_FOLDS, 2), totals
    )


def _estimate_toxic_rate(totals: np.ndarray) -> float:
    return float((totals[:, 1].sum() + 1) / (totals.sum() + 2))


def _compute_g_statistic(
    clean: Count, toxic: Count, base_rate: float, log: Callable[[Count], Count]
) -> Count:
    """Compute the G statistic against a toxic rate of `base_rate`, for columns or scalars."""
    total, epsilon = clean + toxic, 1e-9
    return 2 * (
        toxic * log((toxic + epsilon) / (total * base_rate + epsilon))
        + clean * log((clean + epsilon) / (total * (1 - base_rate) + epsilon))
    )


def _dictionary_encode_words(
    texts: ArrowColumn,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of space-terminated words, each word's index in it, and the offsets."""
    words = split_words(texts, _IS_LETTER.take)
    vocab, indices = words.vocabulary()
    normalised = pc.utf8_trim(pc.utf8_lower(vocab), _UNICODE_PUNCTUATION)
    encoded = pc.binary_join_element_wise(normalised, "", " ").dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[indices], words.offsets


def _count_words(batch: pa.RecordBatch) -> Columns:
    vocab, indices, offsets = _dictionary_encode_words(batch["text"])
    doc_word_keys = np.sort(offsets_to_row_indices(offsets) << 32 | indices)
    doc_idx, word_idx = np.divmod(doc_word_keys[is_run_start(doc_word_keys)], 1 << 32)
    col_idx = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[doc_idx]
    counts = np.bincount(
        col_idx * len(vocab) + word_idx, minlength=len(_COUNT_COLUMNS) * len(vocab)
    )
    return {
        "word": vocab,
        **dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), len(vocab)))),
    }
