"""Find toxic passages as maximal-scoring segments, and score documents by their significance.

Each word is scored by its log-odds of coming from toxic text, minus a small penalty, so a passage
only extends while toxic terms keep appearing. One linear scan finds all maximal passages. An
extreme value distribution fitted to clean documents gives their surprisal for a text of that
length, and logistic regression converts the surprisal to a probability. Both are fitted on
out-of-fold scores, from lexicons trained without the documents being scored.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    ArrowColumn,
    iter_rows,
    offsets_to_row_indices,
    get_values_and_offsets,
)
from starloom.llm.frames import (
    Columns,
    doc_id,
    map_batches,
    row_as_struct,
    text_or_empty,
    working_tables,
)
from starloom.llm.lexicon import NUM_FOLDS, Lexicon, TermCounts, count_terms
from starloom.llm.segments import ExtremeValues, Segment, find_maximal_segments
from starloom.llm.words import compute_shingle_sets
from starloom.operators.grain import keep_first

_WORD_PENALTY = 0.02
_SHINGLE_WORDS = 5
_E_VALUE_THRESHOLD = 0.05
_SCORES_SCHEMA = (
    "doc_id long, score double, n_words long,"
    " passages array<struct<start: int, end: int, log_odds: double, e_value: double>>"
)
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of clean passage scores, and logistic coefficients."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    def probability(self, passages: list[Segment], n_words: int) -> float:
        """Return the probability that a text with these passages is toxic."""
        surprisal = self.chance.surprise(
            np.array([passage.score for passage in passages]), n_words
        )
        return float(_sigmoid(self.intercept + self.slope * np.log1p(surprisal)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_labelled` documents are sampled by id hash, and at most `max_terms` terms are kept.
    These limits bound all broadcast and collected data. Exact and near duplicates are reduced to
    one example, since every rare word in a heavily duplicated toxic text would otherwise look
    toxic. Null ids and labels are ignored, an id with both labels counts as toxic, and an id with
    several rows uses the text that sorts first. Without toxic examples, the model rejects nothing.
    """
    sampled_labels = (
        labels.select(doc_id(), F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    texts = docs.select(doc_id(), text_or_empty())
    with working_tables(docs.sparkSession) as materialise:
        deduped_labels = materialise(
            _deduplicate_examples(
                texts.join(F.broadcast(materialise(sampled_labels)), "doc_id")
            )
        )
        examples = texts.join(F.broadcast(deduped_labels), "doc_id")
        # Counting reads only ids, so texts are shuffled only if there are duplicate ids.
        if examples.count() > deduped_labels.count():
            examples = materialise(keep_first(examples, ["doc_id"], ["text"]))
        examples = examples.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
        )
        return _fit_calibrated_model(
            count_terms(examples, max_terms, materialise), examples
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_words` and the significant `passages` of every row.

    Each passage has a word range, total log-odds and an E-value: the expected number of passages
    scoring that high in a clean text of the same length. The score depends only on the text. A null
    or empty text gets the same score as any text without passages.
    """
    return map_batches(
        docs.select(doc_id(), text_or_empty()), partial(_score, model), _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and without a shuffle."""
    rows = docs.select(text_or_empty(), row_as_struct())

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        scores = np.array(
            list(map(model.probability, *_find_passages(model.lexicon, batch["text"])))
        )
        return {"whole_row": batch["whole_row"].filter(scores < threshold)}

    clean_docs = map_batches(rows, filter_batch, StructType([rows.schema["whole_row"]]))
    return clean_docs.select("whole_row.*")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate each class by min and then max shingle hash, returning `doc_id` and `toxic`."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = list(
            iter_rows(*compute_shingle_sets(batch["text"], _SHINGLE_WORDS))
        )
        return _with_label_columns(
            batch,
            least=[shingles[:1].tobytes() for shingles in shingle_sets],
            greatest=[shingles[-1:].tobytes() for shingles in shingle_sets],
        )

    signatures = map_batches(
        examples,
        compute_signatures,
        "doc_id long, toxic int, least binary, greatest binary",
    )
    for hash_column in ("least", "greatest"):
        signatures = keep_first(signatures, [hash_column, "toxic"], ["doc_id"])
    return signatures.select("doc_id", "toxic").distinct()


def _fit_calibrated_model(counts: TermCounts, examples: DataFrame) -> ToxicityModel:
    lexicons = [counts.lexicon(without_fold=fold) for fold in range(NUM_FOLDS)]
    schema = "doc_id long, toxic int, n_words long, scores array<double>"
    out_of_fold = map_batches(examples, partial(_score_out_of_fold, lexicons), schema)
    out_of_fold = out_of_fold.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    labels = out_of_fold["toxic"].to_numpy()
    n_words = out_of_fold["n_words"].to_numpy()
    scores, offsets = get_values_and_offsets(out_of_fold["scores"])
    null_model = ExtremeValues.fit(
        scores[labels[offsets_to_row_indices(offsets)] == 0],
        int(n_words[labels == 0].sum()),
    )
    surprisals = np.array(
        list(map(null_model.surprise, iter_rows(scores, offsets), n_words))
    )
    return ToxicityModel(
        counts.lexicon(),
        null_model,
        *_fit_logistic_regression(np.log1p(surprisals), labels),
    )


def _with_label_columns(batch: pa.RecordBatch, **extra_columns: object) -> Columns:
    return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **extra_columns}


def _find_passages(
    lexicon: Lexicon, texts: ArrowColumn
) -> tuple[list[list[Segment]], list[int]]:
    """Return each text's maximal-scoring passages and word count."""
    log_odds, offsets = lexicon.score(texts)
    doc_passages = [
        find_maximal_segments(scores)
        for scores in iter_rows(log_odds - _WORD_PENALTY, offsets)
    ]
    return doc_passages, np.diff(offsets).tolist()


def _score_out_of_fold(lexicons: list[Lexicon], batch: pa.RecordBatch) -> Columns:
    batch = batch.sort_by("fold")
    scores, n_words = [], []
    for fold, lexicon in enumerate(lexicons):
        doc_passages, lengths = _find_passages(
            lexicon, batch["text"].filter(batch["fold"].to_numpy() == fold)
        )
        scores += [[passage.score for passage in passages] for passages in doc_passages]
        n_words += lengths
    return _with_label_columns(batch, n_words=n_words, scores=scores)


def _score(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    doc_passages, n_words = _find_passages(model.lexicon, batch["text"])

    def filter_significant(passages: list[Segment], length: int) -> list[tuple]:
        log_e_value = partial(model.chance.log_expected, positions=length)
        with_e_values = (
            (*segment, np.exp(log_e_value(segment.score))) for segment in passages
        )
        return [
            passage for passage in with_e_values if passage[-1] <= _E_VALUE_THRESHOLD
        ]

    return {
        "doc_id": batch["doc_id"],
        "score": list(map(model.probability, doc_passages, n_words)),
        "n_words": n_words,
        "passages": list(map(filter_significant, doc_passages, n_words)),
    }


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2


def _fit_logistic_regression(
    feature: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, with a small L2 penalty.

    One synthetic clean example with no passages stops an untrained model from rejecting anything.
    """
    design_matrix = np.column_stack([np.ones(len(feature) + 1), np.append(feature, 0)])
    labels = np.append(labels, 0)
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])
