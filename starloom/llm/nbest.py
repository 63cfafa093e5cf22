"""N-best SentencePiece encoding of whole documents, and decoding.

No piece spans two words, so a document's lattice is a chain of word lattices and the forward pass
runs once per distinct word in a batch. The top n paths can differ from the best path only in the
n - 1 words with the smallest margin between their best and second-best scores, so the backward
search is restricted to those words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    build_list_column,
    lengths_to_offsets,
    get_values_and_offsets,
)
from starloom.llm.frames import (
    Columns,
    doc_id,
    map_batches,
    row_as_struct,
    text_or_empty,
)
from starloom.llm.piece_lattice import (
    UNREACHABLE_SCORE,
    find_best_paths,
    find_n_best_paths,
)
from starloom.llm.piece_model import SCORE_SCALE, PieceModel

_SEGMENTATIONS_SCHEMA = "doc_id long, rank int, score double, ids array<int>"


def encode_n_best(
    docs: DataFrame, model: PieceModel, n: int, verify: bool = False
) -> DataFrame:
    """Return up to `n` best segmentations of each document, one per row.

    The output columns are `doc_id`, `rank` (zero-based), `score` (log-probability) and `ids`.
    `verify` adds `round_trip`, which is true if the ids decode back to the text.

    Tie-breaking depends only on the text. Null or empty text yields one segmentation with no ids.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    if n < 1:
        raise ValueError("n must be positive.")
    texts_df = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    schema = (
        f"{_SEGMENTATIONS_SCHEMA}, round_trip boolean"
        if verify
        else _SEGMENTATIONS_SCHEMA
    )
    return map_batches(texts_df, partial(_encode_batch, model, n, verify), schema)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing one.

    Null or empty ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id fails the job.
    """
    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    packed_df = df.select(ids, row_as_struct())

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "whole_row": batch["whole_row"],
            "bytes": model.decode(*get_values_and_offsets(batch["ids"])),
        }

    schema = StructType([packed_df.schema["whole_row"]]).add("bytes", "binary")
    text = F.make_valid_utf8(F.col("bytes").cast("string"))
    decoded_df = map_batches(packed_df, decode_batch, schema, sized_by="ids")
    return decoded_df.select(
        F.col("whole_row").withField("text", text).alias("row")
    ).select("row.*")


def _encode_batch(
    model: PieceModel, n: int, verify: bool, batch: pa.RecordBatch
) -> Columns:
    row_indices, ranks, scores, sequences = zip(
        *_iter_segmentations(model, n, batch["text"])
    )
    ids = np.concatenate(sequences)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    columns = {
        "doc_id": batch["doc_id"].take(list(row_indices)),
        "rank": ranks,
        "score": np.array(scores) / SCORE_SCALE,
        "ids": build_list_column(ids, offsets),
    }
    if verify:
        texts = batch["text"].cast(pa.binary()).take(list(row_indices))
        columns["round_trip"] = pc.equal(model.decode(ids, offsets), texts)
    return columns


def _iter_segmentations(
    model: PieceModel, n: int, texts: pa.Array
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield the row index, rank, score and ids of each segmentation."""
    words, offsets = model.split(texts)
    encoded_words = words.dictionary_encode()
    indices = encoded_words.indices.to_numpy()
    best_paths = find_best_paths(model, encoded_words.dictionary)
    best_ids, id_offsets = get_values_and_offsets(best_paths.ids.take(indices))
    best_scores = best_paths.best[indices]
    margins = (best_paths.best - best_paths.second)[indices]

    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        candidates = start + np.sort(
            np.argsort(margins[start:end], kind="stable")[: n - 1]
        )
        search_indices = candidates[
            margins[candidates] < -UNREACHABLE_SCORE // 2
        ].tolist()
        fixed_score = int(
            best_scores[start:end].sum() - best_scores[search_indices].sum()
        )
        fixed_ranges = zip(
            [start, *(i + 1 for i in search_indices)], [*search_indices, end]
        )
        fixed_ids = [
            best_ids[id_offsets[low] : id_offsets[high]] for low, high in fixed_ranges
        ]
        paths = find_n_best_paths(model, [words[i].as_py() for i in search_indices], n)
        for rank, path in enumerate(paths):
            parts = [
                part for pair in zip(fixed_ids, path.ids) for part in pair
            ] + fixed_ids[-1:]
            yield row, rank, fixed_score + path.score, np.concatenate(
                parts, dtype=np.int32
            )
