"""SentencePiece vocabulary and scores, with word splitting and decoding."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import (
    ArrowColumn,
    build_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
)

# Scores are fixed-point integers with this many units per nat, so sums and ties are exact.
SCORE_SCALE = 1 << 20
NO_PIECE_ID = -1

_SPACE = ord(" ")


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and scores of a SentencePiece model.

    `surfaces` and `scores` are indexed by piece id. `ids` maps normal pieces to their ids, and
    `byte_ids` holds the id for each byte value.

    Text is prefixed with a space but is not otherwise normalised. Out-of-vocabulary characters use
    byte fallback, so encoding is lossless.
    """

    surfaces: list[bytes]
    scores: list[int]
    ids: dict[bytes, int]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file, which must have byte fallback enabled.

        Unigram scores are already log-probabilities. BPE merge ranks are converted to
        log-probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        surfaces, ids, byte_ids = [], {}, {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace("▁", " ").encode())
                ids[surfaces[-1]] = piece_id
        if len(byte_ids) < 256:
            raise ValueError(f"{path} lacks byte fallback.")

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        if np.all(scores == np.round(scores)):
            ranks = np.full(len(scores), len(scores))
            normal_ids = np.array(list(ids.values()))
            ranks[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = (
                np.arange(len(ids)) + 1
            )
            scores = -np.log(ranks * np.sum(1 / ranks))
        scaled_scores = np.round(scores * SCORE_SCALE).astype(np.int64).tolist()
        return cls(
            surfaces,
            scaled_scores,
            ids,
            [ids.get(b, byte_ids[b]) for b in sorted(byte_ids)],
        )

    @cached_property
    def endings(self) -> dict[bytes, int]:
        """Map every piece suffix to its id, or to `NO_PIECE_ID` if it is not itself a piece."""
        return {
            piece[start:]: NO_PIECE_ID
            for piece in self.ids
            for start in range(len(piece))
        } | self.ids

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """A trie of reversed pieces, as a transition table and the piece id of each node.

        The table is indexed by `256 * node + byte`, and 0 means there is no transition.
        """
        nodes = {suffix: node for node, suffix in enumerate([b"", *self.endings])}
        transitions = np.zeros(256 * len(nodes), np.int32)
        transitions[
            [256 * nodes[suffix[1:]] + suffix[0] for suffix in self.endings]
        ] = np.arange(1, len(nodes))
        return transitions, np.array([NO_PIECE_ID, *self.endings.values()], np.int32)

    def split(self, texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, breaking between bytes that are never adjacent in any piece.

        Each byte of an out-of-vocabulary character becomes its own word. Returns the flattened
        words and each text's offsets into them. Null or empty text has no words.
        """
        content, offsets = get_bytes_and_offsets(texts)
        has_text = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][has_text], _SPACE)
        offsets = offsets + lengths_to_offsets(has_text)

        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        char_offsets = np.append(np.flatnonzero(content >> 6 != 0b10), len(content))
        code_points = np.frombuffer(
            content.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        oov_indices = np.flatnonzero(~self._is_piece.take(code_points))
        fallback_offsets = expand_ranges(
            char_offsets[oov_indices],
            char_offsets[oov_indices + 1] - char_offsets[oov_indices] + 1,
        )
        is_boundary[offsets] = is_boundary[fallback_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return build_binary_column(content, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to UTF-8 bytes, dropping the prefix space and any control ids."""
        content, byte_offsets = get_bytes_and_offsets(self._surface_column.take(ids))
        byte_offsets = byte_offsets[offsets]
        has_prefix_space = (np.diff(byte_offsets) > 0) & (
            np.append(content, np.uint8(0))[byte_offsets[:-1]] == _SPACE
        )
        return build_binary_column(
            np.delete(content, byte_offsets[:-1][has_prefix_space]),
            byte_offsets - lengths_to_offsets(has_prefix_space),
        )

    @cached_property
    def _surface_column(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        mask = np.ones(1 << 16, bool)
        mask[
            [left << 8 | right for piece in self.ids for left, right in pairwise(piece)]
        ] = False
        return mask

    @cached_property
    def _is_piece(self) -> np.ndarray:
        in_vocab = np.zeros(0x110000, bool)
        in_vocab[
            [ord(text) for text in map(bytes.decode, self.ids) if len(text) == 1]
        ] = True
        return in_vocab
