"""Tests for batch size limits, shard balancing and intermediate table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.frames import BATCH_BYTES, map_batches, stored, working_tables
from starloom.llm.shards import Shards
from tests.llm.corpora import make_skewed_documents


def test_large_partition_is_split_into_bounded_batches(spark):
    docs_df = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes = map_batches(
        docs_df, lambda batch: {"rows": [len(batch)]}, "rows long"
    ).collect()
    assert sum(row.rows for row in sizes) == 300
    assert max(row.rows for row in sizes) == BATCH_BYTES // 100_000 + 1

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    assert (
        max(
            row.rows
            for row in docs_df.mapInArrow(count_batch_rows, "rows long").collect()
        )
        < 50
    )


@pytest.mark.parametrize("copy_id", ["id", "0", "NULL"])
def test_skewed_corpus_is_balanced_across_shards(spark, copy_id):
    shards = Shards.of(
        make_skewed_documents(spark, 30_000, copy_id), shard_bytes=100_000
    )
    sizes = [row["count"] for row in shards.rows.groupBy("shard").count().collect()]
    assert len(sizes) == shards.count > 30 and max(sizes) < 1.5 * min(sizes)


def test_cleanup_removes_working_tables_and_keeps_stored_results(spark):
    with working_tables(spark) as materialize:
        intermediate_df = materialize(spark.range(5))
        result_df = stored(intermediate_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 5
