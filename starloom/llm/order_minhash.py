"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), as Spark expressions.

Each k-mer is tagged with its occurrence number so that repeats stay distinct. For each of several
permutations, the smallest k-mers are selected, sorted by position in the text, and hashed as a
tuple. Two texts match on a tuple only if they contain its k-mers in the same order, so the
fraction of matching tuples decreases with edit distance, even when content is only reordered.

The permutations are rotations of a single hash, each starting at a different point on the 64-bit
hash ring. Each is uniformly random, and all of them share one sort. No shuffle or Python UDF is
needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches words, or single characters in scripts written without spaces (Thai, kana and Chinese).
WORD_PATTERN = r"[^\s฀-๿぀-鿿]+|\S"
CHARACTER_PATTERN = r"(?s)."

_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_TUPLE_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Computes and compares Order MinHash fingerprints.

    A k-mer is `k` consecutive matches of the regex `symbols`. A fingerprint contains `tuples`
    hashes, each covering `tuple_size` k-mers.
    """

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be positive.")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of `text` as a hex string with eight digits per tuple.

        A text with fewer than `k` tokens is treated as a single k-mer, so null, empty and blank
        texts share the same fingerprint. K-mers are reused if there are too few to fill a tuple.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbols), 0
        )
        by_kmer = F.sort_array(_evaluate_once(tokens, self._kmers))
        by_occurrence = F.sort_array(_evaluate_once(by_kmer, _hash_kmer_occurrences))
        return F.array_join(_evaluate_once(by_occurrence, self._tuple_hashes), "")

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching tuples in two fingerprints, or null if either is null."""
        starts = range(1, self.tuples * _TUPLE_DIGITS, _TUPLE_DIGITS)
        left, right = left.cast("binary"), right.cast("binary")
        matches = F.filter(
            F.lit(list(starts)),
            lambda pos: F.substring(left, pos, _TUPLE_DIGITS)
            == F.substring(right, pos, _TUPLE_DIGITS),
        )
        return F.when(
            left.isNotNull() & right.isNotNull(), F.size(matches) / self.tuples
        )

    def _kmers(self, tokens: Column) -> Column:
        """Encode each k-mer as a long, with its hash in the high bits and position in the low bits."""
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0))),
            lambda pos: _placed(
                F.xxhash64(*(F.get(tokens, pos + i) for i in range(self.k))), pos
            ),
        )

    def _tuple_hashes(self, sorted_kmers: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = (
                F.get(sorted_kmers, (start + i) % F.size(sorted_kmers))
                for i in range(self.tuple_size)
            )
            in_text_order = F.sort_array(F.transform(F.array(*min_kmers), _unpack_kmer))
            digits = F.hex(F.shiftrightunsigned(F.xxhash64(in_text_order["hash"]), 32))
            return F.lower(F.lpad(digits, _TUPLE_DIGITS, "0"))

        origins = [
            (rotation << 64) // self.tuples - (1 << 63)
            for rotation in range(self.tuples)
        ]
        return F.transform(
            F.array(
                *(F.lit(origin & ~_POSITION_MASK).cast("long") for origin in origins)
            ),
            lambda origin: _evaluate_once(
                count_below(sorted_kmers, origin), hash_tuple
            ),
        )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of `text_col`.

    The fingerprint depends only on the text, so null ids and duplicate rows are allowed.
    """
    return docs.withColumn(output_col, method.fingerprint(F.col(text_col)))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array, using binary search."""

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.aggregate(bits, F.lit(0), advance)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _placed(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_kmer(kmer: Column) -> Column:
    return F.struct(
        kmer.bitwiseAND(_POSITION_MASK).alias("position"),
        kmer.bitwiseAND(~_POSITION_MASK).alias("hash"),
    )


def _hash_kmer_occurrences(by_kmer: Column) -> Column:
    """Rehash each k-mer together with its zero-based occurrence number."""

    def hash_occurrence(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(~_POSITION_MASK)
        is_repeat = F.get(by_kmer, index - 1) >= kmer_hash
        occurrence = F.when(
            is_repeat, index - count_below(by_kmer, kmer_hash)
        ).otherwise(0)
        return _placed(
            F.xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )

    return F.transform(by_kmer, hash_occurrence)
