"""Encode text as token ids using a `tokenizers` file, with a per-worker cache of encoded words."""

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    ArrowColumn,
    iter_rows,
    build_list_column,
    get_values_and_offsets,
)
from starloom.llm.words import split_words

CACHED_WORDS = 800_000

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
_SEPARATOR = "^"
_PROBE_TEXT = " It's 12 o'clock,\tdon't\n\nwait  ... ́é ΟΔΟΣ 日本語 "


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes whole texts without special tokens, and appends `end_id` to each.

    Create it once on the driver and reuse it across tasks. `by_word` encodes and caches individual
    words, which gives the same ids several times faster. It requires a tokenizer that discards
    whitespace, and raises a ValueError for any other.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_ids = chain.from_iterable(
            _encode_text(tokenizer, word) for word in _PROBE_TEXT.split()
        )
        if by_word and list(word_ids) != _encode_text(tokenizer, _PROBE_TEXT):
            raise ValueError(
                f"{path} encodes white space, so it can't be used by word."
            )
        self.end_id = end_id
        self._by_word = by_word
        # Workers reuse broadcast values across tasks, so the word cache persists between tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: ArrowColumn) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        tokenizer, cache = self._shared.value
        if self._by_word:
            words = split_words(texts)
            distinct_words, indices = words.vocabulary()
            ids, word_offsets = get_values_and_offsets(
                _encode_words_cached(tokenizer, cache, distinct_words).take(indices)
            )
            offsets = word_offsets[words.offsets]
        else:
            id_lists = [
                _encode_text(tokenizer, text or "") for text in texts.to_pylist()
            ]
            ids, offsets = get_values_and_offsets(pa.array(id_lists, _ID_LIST_TYPE))
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return build_list_column(terminated_ids, offsets + np.arange(len(offsets)))


def compute_id_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each row's ids, encoded as little-endian unsigned 32-bit integers."""
    return [zlib.crc32(row) for row in iter_rows(ids.astype("<u4"), offsets)]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words_cached(
    tokenizer: Tokenizer, cache: dict[str, pa.Array], words: pa.Array
) -> pa.ListArray:
    """Encode distinct words using the cache, whose two arrays take about 30 bytes per word."""
    cached_words = cache.get("words", words[:0])
    word_indices = pc.index_in(cached_words, words).fill_null(len(words)).to_numpy()
    cache_indices = np.full(len(words) + 1, -1)
    cache_indices[word_indices] = np.arange(len(cached_words))
    cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
    cache_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))

    new_words = words.take(cache_misses)
    word_list = new_words.to_numpy(zero_copy_only=False).tolist()
    batches = (
        word_list[i : i + _WORDS_PER_CALL]
        for i in range(0, len(new_words), _WORDS_PER_CALL)
    )
    cached_ids = cache.get("ids", pa.array([], _ID_LIST_TYPE))
    ids = pa.concat_arrays(
        [cached_ids, *(_encode_words(tokenizer, batch) for batch in batches)]
    )
    # Frequent words tend to be cached first, so evict the newest entries.
    cache_size = len(ids) if len(ids) <= CACHED_WORDS else CACHED_WORDS * 3 // 4
    cache.update(
        words=pa.concat_arrays([cached_words, new_words])[:cache_size],
        ids=ids[:cache_size],
    )
    return ids.take(cache_indices[:-1])


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return each word's token ids. One batched call costs half as much as a call per word."""
    ids = np.array(
        _encode_text(tokenizer, f" {_SEPARATOR} ".join(["", *words, ""])), np.int32
    )
    separator_ids = _encode_text(tokenizer, _SEPARATOR)
    boundaries = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(boundaries) != len(words) + 1:
        return pa.array(
            [_encode_text(tokenizer, word) for word in words], _ID_LIST_TYPE
        )
    return build_list_column(
        np.delete(ids, boundaries), boundaries - np.arange(len(boundaries))
    )
