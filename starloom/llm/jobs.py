"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents.parquet`, plus `labels.parquet` for toxicity. Each job reports on
every document, with digests in place of the texts or token ids that the operator returns.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import get_values_and_offsets
from starloom.llm.exact_dedup import find_exact_duplicates, normalise_whitespace
from starloom.llm.frames import Columns, map_batches, text_or_empty
from starloom.llm.jaccard import JaccardJoin, find_similar_documents
from starloom.llm.nbest import encode_n_best
from starloom.llm.packing import encode_and_split, pack
from starloom.llm.piece_model import PieceModel
from starloom.llm.seed_extend import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_bytes
from starloom.llm.token_store import TokenStore
from starloom.llm.tokens import TokenEncoder, compute_id_checksums, get_vocabulary_path
from starloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from starloom.runtime import get_scratch_dir

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
NUM_SEGMENTATIONS = 4


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_word_encoder(
    spark: SparkSession, vocabularies: str | None = None
) -> TokenEncoder:
    """Load the tokenizer used for token storage and sequence packing."""
    return TokenEncoder(
        spark,
        get_vocabulary_path(WORD_VOCABULARY, vocabularies),
        EOS_TOKEN_ID,
        by_word=True,
    )


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled `docs`, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def n_best_pieces(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Compute each document's four best SentencePiece segmentations, verified by decoding."""
    model = PieceModel.load(get_vocabulary_path(PIECE_VOCABULARY, vocabularies))
    encoded = encode_n_best(
        read_table(spark, folder), model, NUM_SEGMENTATIONS, verify=True
    )
    return encoded.withColumn("n_pieces", F.size("ids"))


def parquet_tokens(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Store the corpus as token ids, and read back each document's offset, length and checksum."""

    def add_checksums(batch: pa.RecordBatch) -> Columns:
        columns = {name: batch[name] for name in batch.schema.names}
        return columns | {
            "ids_crc32": compute_id_checksums(*get_values_and_offsets(batch["ids"]))
        }

    store = TokenStore(spark, get_scratch_dir(spark, "tokens"))
    store.write(read_table(spark, folder), load_word_encoder(spark, vocabularies))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.read(), add_checksums, schema, sized_by="ids")


def seed_extend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing later occurrences of repeated 20-word sequences."""
    return remove_repeated_passages(read_table(spark, folder), min_words=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def best_fit_packing(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    docs = read_table(spark, folder)
    encoder = load_word_encoder(spark, vocabularies)
    return pack(
        encode_and_split(docs, encoder, SEQUENCE_LENGTH, with_ids=False),
        SEQUENCE_LENGTH,
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's exact duplicate group. The digest is for reporting, not grouping."""
    digest = F.sha2(normalise_whitespace(text_or_empty()), 256)
    return find_exact_duplicates(
        read_table(spark, folder), carry={"text_sha256": digest}
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic passages and holdout flag."""
    docs = read_table(spark, folder)
    return score_toxicity(docs, fit_toxicity_model(spark, docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing all occurrences of repeated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, folder), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's component and link count at 85% similarity on four-word shingles."""
    return find_similar_documents(
        read_table(spark, folder), JaccardJoin(shingle_words=4, percent=85)
    )
