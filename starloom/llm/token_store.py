"""Parquet storage for a tokenised corpus, laid out for predicate pushdown and column pruning.

`documents` holds one row per document, sorted by id, with the token ids in a list column next to
narrow metadata columns. Row groups and pages are small and have page indexes, so filters on
`doc_id` or `offset` skip unrelated data and metadata queries read no token pages. `parts` holds
one row per output partition with its starting token offset. It is written last, so its presence
marks the store as complete.
"""

from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.frames import doc_id, map_batches, text_or_empty
from starloom.llm.tokens import TokenEncoder

_DOCUMENTS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTITIONS_SCHEMA = "part int, n_tokens long, longest long, start long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding, compression, row group and page settings.

    Dictionary encoding suits the skewed token distribution of natural text. Delta encoding has no
    dictionary overhead, which helps when row groups are small.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        writer_versions = {"dictionary": "v1", "delta": "v2"}
        return {
            "compression": self.compression,
            "parquet.writer.version": writer_versions[self.encoding],
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenised corpus stored in a folder accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: TokenEncoder,
        layout: ParquetLayout = ParquetLayout(),
    ) -> None:
        """Tokenise and write every row. The folder must not already contain a store.

        A null or empty text is stored as just the end token. Rows with duplicate ids are all
        written, ordered by text hash, and null ids sort last.
        """
        sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
        sorted_docs = (
            docs.select(doc_id(), text_or_empty())
            # Salt with the source partition id so heavily duplicated rows can span partitions.
            .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
            .repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text", F.spark_partition_id().alias("part"))
        )
        encoded = map_batches(
            sorted_docs, _PartitionEncoder(encoder), _DOCUMENTS_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(f"{self.folder}/documents")

        partition_stats = self._documents().groupBy("part")
        partition_stats = partition_stats.agg(
            F.sum("n_tokens").alias("n_tokens"), F.max("n_tokens").alias("longest")
        )
        running_total = F.sum("n_tokens").over(Window.orderBy("part"))
        partition_stats.withColumn(
            "start", running_total - F.col("n_tokens")
        ).write.parquet(f"{self.folder}/parts")

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        Filters on `doc_id` and column projections are pushed down to the Parquet scan.
        """
        return self._placed(self._documents())

    def read_tokens(self, start: int, end: int) -> DataFrame:
        """Return the tokens in the range [`start`, `end`), with the same columns as `read`.

        Documents at either boundary are trimmed. Only the pages that cover the range are read.
        """
        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        partition_info = F.struct("part", "start", "longest")
        first, last = (
            self._parts()
            .filter(overlaps)
            .agg(F.min(partition_info), F.max(partition_info))
            .first()
        )
        if first is None or start >= end:
            return self.read().limit(0)
        partition_id = F.col("part")
        offset = F.col("offset")
        candidate_docs = self._documents().filter(
            partition_id.between(first.part, last.part)
            & (
                (partition_id > first.part)
                | (offset > start - first.start - first.longest)
            )
            & ((partition_id < last.part) | (offset < end - last.start))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return (
            self._placed(candidate_docs)
            .filter(overlaps)
            .select(
                "doc_id",
                slice_start.alias("start"),
                slice_length.alias("n_tokens"),
                ids.alias("ids"),
            )
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTITIONS_SCHEMA).parquet(
            f"{self.folder}/parts"
        )

    def _placed(self, documents: DataFrame) -> DataFrame:
        # Small enough to broadcast: one row per shuffle partition of the write.
        partition_starts = F.broadcast(self._parts().select("part", "start"))
        start = (F.col("start") + F.col("offset")).alias("start")
        return documents.join(partition_starts, "part").select(
            "doc_id", start, "n_tokens", "ids"
        )


class _PartitionEncoder:
    """Encodes the batches of one partition in order. Each task gets a fresh copy."""

    def __init__(self, encoder: TokenEncoder):
        self._encoder = encoder
        self._written = 0

    def __call__(self, batch: pa.RecordBatch) -> dict[str, object]:
        ids = self._encoder.encode(batch["text"])
        offsets = self._written + lengths_to_offsets(ids.value_lengths().to_numpy())
        self._written = offsets[-1]
        return {
            "doc_id": batch["doc_id"],
            "part": batch["part"],
            "offset": offsets[:-1],
            "n_tokens": ids.value_lengths(),
            "ids": ids,
        }
