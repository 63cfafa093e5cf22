"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory. All but the last preserve
the input columns. See the individual operators for how they handle null and empty texts, null IDs,
duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.frames import stored, working_tables
from starloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from starloom.llm.packing import assemble_sequences, encode_and_split, pack
from starloom.llm.suffix_dedup import drop_repeated_text
from starloom.llm.toxicity import drop_toxic
from starloom.runtime import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, jobs.fit_toxicity_model(spark, docs, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical after whitespace normalisation."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, JaccardJoin(shingle_words=5, percent=80))


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and update `n_chars` if present."""
    deduped_df = drop_repeated_text(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs, assigned sequence and offset."""
    chunks_df = encode_and_split(
        docs, jobs.load_word_encoder(spark), jobs.SEQUENCE_LENGTH
    )
    return pack(chunks_df, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", dedup_exact),
    ("jaccard_join", dedup_near),
    ("suffix_array_dedup", dedup_substrings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output in the shared directory."""
    docs = jobs.read_table(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialise:
        for stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
