"""Test n-best search against an exact reference, and decoding against SentencePiece."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.jobs import PIECE_VOCABULARY
from starloom.llm.nbest import decode_pieces, encode_n_best
from starloom.llm.piece_lattice import (
    UNREACHABLE_SCORE,
    find_best_paths,
    find_n_best_paths,
)
from starloom.llm.piece_model import SCORE_SCALE, PieceModel
from starloom.llm.tokens import get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_repetitive_corpus,
)
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_vocabulary_path(PIECE_VOCABULARY))


def best_scores(model, text, n):
    """Compute the n best scores by keeping the top n at each character, without word splitting."""
    text = f" {text}" if text else ""
    scores = [[0]]
    for end, character in enumerate(text, start=1):
        char_bytes = character.encode()
        edges = (
            []
            if char_bytes in model.ids
            else [(end - 1, [model.byte_ids[byte] for byte in char_bytes])]
        )
        for start in range(max(end - 16, 0), end):
            if (piece := text[start:end].encode()) in model.ids:
                edges.append((start, [model.ids[piece]]))
        edge_scores = [
            (start, sum(model.scores[piece] for piece in ids)) for start, ids in edges
        ]
        candidates = (
            score + edge_score
            for start, edge_score in edge_scores
            for score in scores[start]
        )
        scores.append(sorted(candidates, reverse=True)[:n])
    return scores[-1]


@pytest.mark.parametrize("n", [1, 7])
def test_n_best_encodings_match_reference_scores_and_round_trip(spark, model, n):
    texts = [text for _, text in make_repetitive_corpus(seed=1)[::12]] + EDGE_CASE_TEXTS
    texts += [
        "the the the the",
        "the information " * 300,
        "a" * 3000,
        " " * 70 + "indented",
    ]
    actual = encode_n_best(
        make_documents(spark, enumerate(texts)), model, n, verify=True
    ).collect()
    processor = SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_VOCABULARY))
    for doc_id, text in enumerate(texts):
        doc_rows = sorted(row for row in actual if row.doc_id == doc_id)
        assert [row.score * SCORE_SCALE for row in doc_rows] == best_scores(
            model, text, n
        )
        assert (
            len({tuple(row.ids) for row in doc_rows})
            == len(doc_rows)
            == doc_rows[-1].rank + 1
        )
        for row in doc_rows:
            assert (
                sum(model.scores[piece] for piece in row.ids) == row.score * SCORE_SCALE
            )
            assert row.round_trip and processor.decode(row.ids) == (text or "")


def make_unigram_model_file(pieces):
    """Serialize a unigram model with synthetic scores in the SentencePiece format."""
    normal_type, unknown_type, byte_type = 1, 2, 6
    unigram_with_byte_fallback = b"\x12\x05\x18\x01\x98\x02\x01"
    keep_extra_spaces = b"\x1a\x02\x20\x00"

    def serialize_piece(piece, score, piece_type):
        encoded = piece.encode()
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(0)
    entries = [
        serialize_piece("<unk>", 0, unknown_type),
        *(serialize_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
        *(
            serialize_piece(piece, rng.uniform(-12, -4), normal_type)
            for piece in pieces
        ),
    ]
    return b"".join([*entries, unigram_with_byte_fallback, keep_extra_spaces])


def test_unigram_n_best_matches_sentencepiece(spark, model, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model_file(piece.decode().replace(" ", "▁") for piece in model.ids)
    )
    texts = [
        "a",
        "unbelievable",
        "Warehouses  hold\nfacts by month.",
        "año 😀 größer 日本語 text ",
    ]
    actual = encode_n_best(
        make_documents(spark, enumerate(texts)), PieceModel.load(str(path)), 8
    )
    actual = sorted(actual.collect())
    processor = SentencePieceProcessor(model_file=str(path))
    for doc_id, text in enumerate(texts):
        encodings = [row.ids for row in actual if row.doc_id == doc_id]
        assert encodings == processor.nbest_encode_as_ids(text, 8)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aeinrsté", min_size=1, max_size=60), max_size=5))
def test_vectorized_best_paths_match_n_best_search(model, words):
    encoded = [word.encode() for word in words]
    actual = find_best_paths(model, pa.array(encoded, pa.binary()))
    for word, ids, best, second_best in zip(
        encoded, actual.ids.to_pylist(), actual.best, actual.second
    ):
        scores = [path.score for path in find_n_best_paths(model, [word], 2)]
        assert [
            score for score in (best, second_best) if score > UNREACHABLE_SCORE // 2
        ] == scores
        assert b"".join(model.surfaces[piece] for piece in ids) == word
        assert np.take(model.scores, ids).sum() == best


def test_encodes_duplicate_rows_and_null_ids(spark, model):
    docs_df = make_documents(spark, [(1, "again"), (1, "again"), (None, "again")])
    actual = encode_n_best(docs_df, model, 2).select("doc_id", "rank").collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, rank) for doc_id in (1, 1, None) for rank in (0, 1)
    )


def test_decodes_sentencepiece_ids_to_original_text(spark, model):
    processor = SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_VOCABULARY))
    texts = [text.replace("▁", "") for text in EDGE_CASE_TEXTS if text is not None]
    rows = [([1, *processor.encode(text), 2], text, "old") for text in texts]
    rows += [(None, "", "old"), ([None, model.byte_ids[0xC3]], "�", None)]
    decoded_df = decode_pieces(
        make_df(spark, "ids array<int>, bytes string, text string", rows), model
    )
    assert [row.text for row in decoded_df.collect()] == [row[1] for row in rows]
