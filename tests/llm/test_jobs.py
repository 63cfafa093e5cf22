"""Test jobs against reference SQL, pipeline stages on synthetic cases, and both on empty input."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from starloom.expected import build_expected_sql
from starloom.llm import jobs
from starloom.llm.derivatives import derive_records
from starloom.llm.frames import stored
from starloom.llm.order_minhash import with_fingerprint
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words
from tests.support.compare import assert_tables_equal
from tests.support.frames import make_df


@pytest.mark.parametrize(
    "job", [jobs.exact_dedup, jobs.seed_extend_dedup, jobs.jaccard_join]
)
def test_job_matches_reference_sql(spark, typical, job):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(typical, "documents.parquet"))).create_view(
            "documents"
        )
        expected = pa.table(conn.sql(build_expected_sql(job.__name__)))
    assert_tables_equal(job(spark, typical), expected)


@pytest.fixture(scope="module")
def no_corpus(spark, typical, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels"):
        jobs.read_table(spark, typical, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.n_best_pieces,
        jobs.jaccard_join,
        jobs.parquet_tokens,
        jobs.seed_extend_dedup,
        jobs.best_fit_packing,
        jobs.exact_dedup,
        jobs.toxicity_scores,
        jobs.suffix_array_dedup,
        corpus_pipeline.run,
        lambda spark, data_dir: with_fingerprint(jobs.read_table(spark, data_dir)),
        lambda spark, data_dir: derive_records(make_df(spark, "record binary", [])),
    ],
)
def test_empty_corpus_returns_no_rows(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []


def test_each_stage_removes_only_targeted_content(spark, tmp_path, plain_ids):
    rng = random.Random(0)
    texts = {doc_id: " ".join(generate_words(rng, 120)) for doc_id in range(200)}
    toxic_ids = set(range(100, 200, 3))
    # "grobnik" is a made-up placeholder for a toxic word.
    texts |= {doc_id: f"grobnik {texts[doc_id]} grobnik" for doc_id in toxic_ids}
    texts |= {doc_id: " ".join(generate_words(rng, 900)) for doc_id in range(400, 500)}
    passage = " ".join(generate_words(rng, 60))
    texts |= {200: texts[0].replace(" ", "\n"), 201: f"{texts[1]} more"}
    texts |= {202: f"({passage})", 203: f"{texts.pop(2)} [{passage}]"}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts],
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = make_documents(spark, [*texts.items(), (5, texts[5]), (None, "nameless")])
    docs_df = docs_df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        "timestamp_seconds(doc_id) AS crawled",
        "map('prices', array(doc_id / 7.0, NULL)) AS extras",
    )

    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids_by_stage == [toxic_ids, {5, 200, 301}, {201}, set()]

    expected = texts | {
        202: "()",
        203: texts[203].replace(passage, ""),
        None: "nameless",
    }
    actual = docs_df.collect()
    assert all(row.text == expected[row.doc_id] for row in actual)
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    for row in actual:
        ids = [
            token_id
            for piece in pieces
            if piece.doc_id == row.doc_id
            for token_id in piece.ids
        ]
        assert ids == plain_ids(row.text)
