"""Tests for token encoding against the tokenizers library, and for Parquet token storage."""

from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import tokens
from starloom.llm.token_store import ParquetLayout, TokenStore
from starloom.llm.tokens import TokenEncoder, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_skewed_documents,
    make_documents,
    make_repetitive_corpus,
)
from tests.support import fixtures
from tests.support.frames import get_executed_plan

ROWS = make_repetitive_corpus(seed=4)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aZ'^ \n\x0b́Σ1s."))
)
def test_word_level_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_full_cache_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    for _, text in ROWS:
        assert encoder.encode(pa.array([text], pa.string())).to_pylist() == [
            plain_ids(text)
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(spark, path, end_id=0, by_word=True)
    tokenizer = Tokenizer.from_file(path)
    expected = [[*tokenizer.encode(text or "").ids, 0] for text in EDGE_CASE_TEXTS]
    assert (
        TokenEncoder(spark, path, end_id=0)
        .encode(pa.array(EDGE_CASE_TEXTS))
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("encoding", "page_encoding"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_write_applies_parquet_layout_and_round_trips_ids_in_order(
    spark, as_if_large, tmp_path, encoder, plain_ids, encoding, page_encoding
):
    rows = [*sorted([*ROWS, (7000, "twice"), (7000, "twice")]), (None, "last")]
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(
        make_documents(spark, rows),
        encoder,
        ParquetLayout(encoding, 16 << 10, page_rows=8),
    )

    token_ids = [plain_ids(text) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert list(map(tuple, store.read().orderBy("start").collect())) == expected

    footers = [
        pq.read_metadata(file)
        for file in Path(store.folder, "documents").glob("*.parquet")
    ]
    chunks = [
        footer.row_group(i).column(4)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert len(chunks) > len(footers) > 1
    assert all(chunk.has_column_index and chunk.has_offset_index for chunk in chunks)
    assert any(page_encoding in name for chunk in chunks for name in chunk.encodings)


def test_heavily_duplicated_row_is_split_across_files(
    spark, as_if_large, tmp_path, encoder
):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    with fixtures.settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        store.write(make_skewed_documents(spark, 1200, copy_id="0"), encoder)

    files = Path(store.folder, "documents").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 200
    starts, lengths = zip(*sorted(store.read().select("start", "n_tokens").collect()))
    assert len(starts) == 1200 and starts == tuple(accumulate(lengths[:-1], initial=0))


def test_reads_support_token_ranges_filter_pushdown_and_column_pruning(
    spark, as_if_large, tmp_path, encoder, plain_ids
):
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(
        make_documents(spark, ROWS), encoder, ParquetLayout(row_group_bytes=8 << 10)
    )
    stream = [token_id for _, text in sorted(ROWS) for token_id in plain_ids(text)]
    for start, end in [
        (0, 1),
        (77, 77),
        (1500, len(stream) - 900),
        (len(stream) - 5, 1 << 40),
    ]:
        rows = store.read_tokens(start, end).orderBy("start").collect()
        assert [token_id for row in rows for token_id in row.ids] == stream[start:end]

    plan = get_executed_plan(store.read().filter("doc_id = 12").select("n_tokens"))
    assert "EqualTo(doc_id,12)" in plan and "ids:" not in plan
