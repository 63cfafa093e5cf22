"""Vectorised word tokenisation, with words stored as spans of a UTF-8 byte buffer."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import (
    ArrowColumn,
    build_binary_column,
    get_bytes_and_offsets,
    iter_rows,
    hash_ngrams,
    mix_hashes,
    lengths_to_offsets,
    is_run_start,
    mask_outside_spans,
)

_SPACE = ord(" ")
_LONG_WORD_BYTES = 32


def is_not_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content != _SPACE) & ((content < ord("\t")) | (content > ord("\r")))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word `i` covers `lengths[i]` bytes of `content`, starting at `starts[i]`. `offsets` holds the
    text boundaries as word indices.
    """

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def subset(self, mask: np.ndarray) -> "Words":
        """Return the words selected by a boolean mask."""
        offsets = lengths_to_offsets(mask)[self.offsets]
        return Words(self.content, self.starts[mask], self.lengths[mask], offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = build_binary_column(
            self._letters(), lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        return encoded.dictionary.view(pa.string()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        hashes = self.lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        pending = np.arange(len(hashes))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            excess_bits = 8 * np.maximum(offset + 8 - self.lengths[pending], 0).astype(
                np.uint64
            )
            block = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix_hashes(hashes[pending] ^ block)
            pending = pending[self.lengths[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[word_index] :][: self.lengths[word_index]]
            )
        return hashes

    def respaced(self) -> "Words":
        """Return a copy with single spaces between words and no leading or trailing spaces."""
        gaps = np.ones(len(self.starts) + 1, np.int64)
        gaps[self.offsets] = 0
        bounds = lengths_to_offsets(self.lengths + gaps[:-1])
        starts = bounds[1:] - self.lengths
        content = np.full(bounds[-1], _SPACE, np.uint8)
        content[~mask_outside_spans(len(content), starts, self.lengths)] = (
            self._letters()
        )
        return Words(content, starts, self.lengths, self.offsets)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        normalised = self.respaced()
        offsets = np.append(normalised.starts, len(normalised.content))[self.offsets]
        return build_binary_column(normalised.content, offsets).view(pa.string())

    def _letters(self) -> np.ndarray:
        boundaries = np.zeros(len(self.content) + 1, bool)
        boundaries[self.starts] = True
        boundaries[self.starts + self.lengths] ^= True
        return self.content[np.logical_xor.accumulate(boundaries)[:-1]]


def split_words(
    texts: ArrowColumn, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> Words:
    """Split texts into words: maximal runs of bytes that satisfy `is_word_byte`."""
    content, offsets = get_bytes_and_offsets(texts)
    word_mask = is_word_byte(content)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return Words(content, starts, lengths, np.searchsorted(starts, offsets))


def compute_shingle_sets(
    texts: ArrowColumn, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngram_hashes = hash_ngrams(hashes, shingle_size)
    shingle_sets = [np.empty(0, np.uint64)]
    for start, row_hashes in zip(
        words.offsets.tolist(), iter_rows(hashes, words.offsets)
    ):
        if len(row_hashes) < shingle_size:
            shingle_sets.append(hash_ngrams(row_hashes, len(row_hashes)))
        else:
            sorted_hashes = np.sort(
                ngram_hashes[start : start + len(row_hashes) - shingle_size + 1]
            )
            shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return np.concatenate(shingle_sets), np.cumsum(
        [len(shingles) for shingles in shingle_sets]
    )
