"""Small test corpora. All text is synthetic, either handwritten or randomly generated."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Two\tWords ",
    "no break em\u0085next \x1f unit \x00 nul",
    "é ́e É İ ΟΔΟΣ ß 😀😀 日本語のテキスト ▁ marks",
    "it's ^ ^^ a^b 12,5% <|endoftext|> <s> <0x41>",
]

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "shard row start length score slot bits place first whole_row kept text_hash id_rank a.b c`d"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[Document], add_conflicts: bool = True
) -> DataFrame:
    """Build a multi-partition document DataFrame, optionally with conflicting column names."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if add_conflicts)
    )


def make_skewed_documents(
    spark: SparkSession, num_rows: int, copy_id: str
) -> DataFrame:
    """Build a corpus where a third of the rows share one text and use the ID expression `copy_id`."""
    return spark.range(num_rows, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, {copy_id}, id) AS doc_id",
        "if(id % 3 = 0, repeat('copy ', 13), sha2(hex(id), 256)) AS text",
    )


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words, some with uppercase or multibyte characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [f"{'wÉx語Q'[word_id % 5]}{word_id}" for word_id in word_ids]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return edited


def make_repetitive_corpus(seed: int) -> list[Document]:
    """Build exact and near duplicates, shared passages, periodic texts and edge cases with random IDs."""
    rng = random.Random(seed)
    originals = [generate_words(rng, rng.randrange(1, 160)) for _ in range(25)]
    passage = generate_words(rng, 60)
    line = generate_words(rng, 9)
    texts = [
        *originals,
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
            for _ in range(60)
        ),
        *(
            generate_words(rng, 25)
            + passage[trim : 60 - trim // 2]
            + generate_words(rng, trim)
            for trim in range(30)
        ),
        *(
            generate_words(rng, 22, vocabulary=2)
            + line
            + generate_words(rng, 22, vocabulary=2)
            for _ in range(30)
        ),
        passage + generate_words(rng, 5) + passage,
        ["la"] * 400,
        ["one", "two", "three"] * 70,
        ["z" * 700],
        generate_words(rng, 12_000) + passage,
    ]
    whitespace_variants = [
        "".join(rng.choice("         \n") + word for word in words)
        for words in texts[:30]
    ]
    all_texts = [
        *whitespace_variants,
        *(" ".join(words) for words in texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample(range(-50, 5000), len(all_texts) - 1)
    return list(zip([*ids, 1 << 60], all_texts, strict=True))


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))
