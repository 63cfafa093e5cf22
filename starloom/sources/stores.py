"""Table storage interface for load jobs, with Parquet and Spark catalog implementations."""

import json
import logging
import secrets
import time
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.runtime import (
    checkpoint,
    get_file_system,
    run_concurrently,
    get_scratch_dir,
)

logger = logging.getLogger(__name__)

IfExists = Literal["replace", "append", "fail"]

_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
_JOURNAL = "_journal"
_INTENT = "_intent.json"


class TableExistsError(RuntimeError):
    """Raised when a write requires a new table but the table already exists."""


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class PartitioningError(ValueError):
    """Raised when a table is not partitioned as expected."""


class TableStore(ABC):
    """Base class for reading and writing tables by name. Names are stored in lowercase."""

    spark: SparkSession

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def _save(
        self, table: str, rows: DataFrame, mode: str, partition_by: str | None
    ) -> None:
        """Write rows using the given Spark save mode."""

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        return None

    def read_partitions(
        self, table: str, partition: str, values: Collection[int]
    ) -> DataFrame:
        """Read the rows whose partition value is in `values`."""
        return self.read(table).filter(F.col(partition).isin(*values))

    def rewrite(self, table: str, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table with rows that may be derived from it."""
        self.write(table, checkpoint(rows))

    def recover(self, table: str) -> None:
        """Complete an interrupted overwrite. Call this before a read-modify-write operation."""

    def write(
        self,
        table: str,
        rows: DataFrame,
        if_exists: IfExists = "replace",
        partition_by: str | None = None,
    ) -> None:
        """Write rows. If the table exists, replace it (including its schema), append, or fail.

        A new table is partitioned by the integer column `partition_by`, such as a month. Appends
        preserve the existing partitioning.
        """
        if if_exists not in _SAVE_MODES:
            raise ValueError(
                f"if_exists must be one of {list(_SAVE_MODES)}, not {if_exists!r}"
            )
        if if_exists != "replace":
            self.recover(table)
        if if_exists == "fail" and self.exists(table):
            raise TableExistsError(f"The table {table} already exists")
        if if_exists == "append" and self.exists(table):
            partition_by = self.partition_column(table)
        start_time = time.monotonic()
        self._save(table, rows, _SAVE_MODES[if_exists], partition_by)
        logger.info(
            "Wrote %s (%s) in %.1f s", table, if_exists, time.monotonic() - start_time
        )

    def clear(self, table: str) -> None:
        """Truncate the table if it exists."""
        if self.exists(table):
            columns = (
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.read(table).schema
            )
            self.write(table, self.spark.range(0).select(*columns))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently, leaving all others untouched."""
        run_concurrently(
            self.spark,
            {name: partial(self.write, name, tables[name]) for name in tables},
        )

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables, or raise MissingTableError listing all that are missing."""
        read_tasks = {name: partial(self.read, name) for name in tables}
        missing = [name for name in read_tasks if not self.exists(name)]
        if missing:
            raise MissingTableError(f"Not stored: {', '.join(missing)}")
        return run_concurrently(self.spark, read_tasks)


@dataclass(frozen=True)
class ParquetStore(TableStore):
    """Store with one Parquet directory per table under `root`, on any Spark-supported file system.

    Partition overwrites and rewrites derived from the table itself use a write-ahead journal. The
    rows are written to the journal, then an intent file is recorded, and only then is the table
    modified. A job killed at any point has either changed nothing or can be completed by `recover`.
    """

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the table's directory path."""
        return f"{self.root.rstrip('/')}/{table.lower()}"

    def exists(self, table: str) -> bool:
        return self._first_entry(table) is not None

    def partition_column(self, table: str) -> str | None:
        column, separator, _ = (self._first_entry(table) or "").partition("=")
        return column if separator else None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. Pass a known `schema` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def read_partitions(
        self, table: str, partition: str, values: Collection[int]
    ) -> DataFrame:
        """Read the given partitions without listing the files in any others."""
        self.require_partitioning(table, partition)
        fs, table_dir = get_file_system(self.spark, self.path(table))
        partition_dirs = (f"{partition}={value}" for value in values)
        # If none of the requested partitions exist, any other partition can supply the schema.
        existing = [
            name for name in partition_dirs if fs.exists(table_dir.suffix(f"/{name}"))
        ]
        paths = (
            f"{self.path(table)}/{name}"
            for name in existing or [self._first_entry(table)]
        )
        df = self.spark.read.option("basePath", self.path(table)).parquet(*paths)
        return df if existing else df.limit(0)

    def require_partitioning(self, table: str, partition: str | None) -> None:
        """Raise PartitioningError unless the table's partition column is `partition`.

        Pass None to require an unpartitioned table.
        """
        if self.partition_column(table) != partition:
            expected = f"by {partition}" if partition else "undivided"
            raise PartitioningError(f"The table {table} is not stored {expected}")

    def replace_partitions(
        self, table: str, rows: DataFrame, partition: str, emptied: Collection[int] = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others listed in `emptied`.

        Files in the remaining partitions are left untouched.
        """
        self._replace_through_journal(table, rows, partition, emptied)

    def rewrite(self, table: str, rows: DataFrame) -> None:
        self._replace_through_journal(table, rows, None, ())

    def recover(self, table: str) -> None:
        if intent := self._intent(table):
            self._apply_journal(table, self.read(f"{_JOURNAL}/{table}"), **intent)

    def _replace_through_journal(
        self,
        table: str,
        rows: DataFrame,
        partition: str | None,
        emptied: Collection[int],
    ) -> None:
        if self._intent(table):
            raise RuntimeError(
                f"A replacement in {table} was cut off; recover it first"
            )
        self.require_partitioning(table, partition)
        journal = f"{_JOURNAL}/{table}"
        _write_files(rows.write, self.path(journal), "overwrite")
        self._record_intent(table, {"partition": partition, "emptied": sorted(emptied)})
        self._apply_journal(table, self.read(journal, rows.schema), partition, emptied)

    def _apply_journal(
        self,
        table: str,
        rows: DataFrame,
        partition: str | None,
        emptied: Collection[int],
    ) -> None:
        if partition is None:
            _write_files(rows.write, self.path(table), "overwrite")
        else:
            self._swap_partitions(table, rows, partition)
            for value in set(emptied) - set(
                get_partition_values(rows, partition) if emptied else ()
            ):
                self._empty_partition(table, rows, partition, value)
        self._close_journal(table, rows)
        logger.info("Replaced rows of %s", table)

    def _swap_partitions(self, table: str, rows: DataFrame, partition: str) -> None:
        writer = _create_partitioned_writer(rows, partition).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(table), mode="overwrite")

    def _empty_partition(
        self, table: str, template_df: DataFrame, partition: str, value: int
    ) -> None:
        empty_df = template_df.drop(partition).limit(0)
        empty_df.write.parquet(
            f"{self.path(table)}/{partition}={value}", mode="overwrite"
        )

    def _close_journal(self, table: str, template_df: DataFrame) -> None:
        self._record_intent(table, {})
        _write_files(
            template_df.limit(0).write, self.path(f"{_JOURNAL}/{table}"), "overwrite"
        )

    def _intent(self, table: str) -> dict:
        fs, path = get_file_system(
            self.spark, self.path(f"{_JOURNAL}/{table}/{_INTENT}")
        )
        if not fs.exists(path):
            return {}
        with closing(fs.open(path)) as stream:
            content = bytes(stream.readAllBytes())
        # A partially written intent file means the job failed before modifying the table.
        return json.loads(content) if content.endswith(b"}") else {}

    def _record_intent(self, table: str, intent: dict) -> None:
        fs, path = get_file_system(
            self.spark, self.path(f"{_JOURNAL}/{table}/{_INTENT}")
        )
        with closing(fs.create(path, True)) as stream:
            stream.write(json.dumps(intent).encode())

    def _save(
        self, table: str, rows: DataFrame, mode: str, partition_by: str | None
    ) -> None:
        if mode == "overwrite" and self._intent(table):
            self._close_journal(table, rows)
        _write_files(
            _create_partitioned_writer(rows, partition_by), self.path(table), mode
        )
        if partition_by and not self.exists(table):
            # An empty partitioned write creates no data files, so add one to preserve the schema.
            self._empty_partition(table, rows, partition_by, 0)

    def _first_entry(self, table: str) -> str | None:
        """Return the name of a committed file or partition in the table directory, if any."""
        fs, table_dir = get_file_system(self.spark, self.path(table))
        statuses = fs.listStatus(table_dir) if fs.exists(table_dir) else ()
        names = (status.getPath().getName() for status in statuses)
        # An interrupted initial write leaves a directory containing only temporary files.
        return next((name for name in names if not name.startswith(("_", "."))), None)


@dataclass(frozen=True)
class CatalogStore(TableStore):
    """Store for managed tables in an existing database of the session catalog."""

    spark: SparkSession
    database: str

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def partition_column(self, table: str) -> str | None:
        columns = self.spark.catalog.listColumns(self._qualified(table))
        return next((column.name for column in columns if column.isPartition), None)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def _save(
        self, table: str, rows: DataFrame, mode: str, partition_by: str | None
    ) -> None:
        _create_partitioned_writer(rows, partition_by).saveAsTable(
            self._qualified(table), mode=mode
        )
        # Streaming queries write through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{table.lower()}"


Target = TableStore | str | None


def open_target(spark: SparkSession, target: Target = None) -> TableStore:
    """Return `target` if it is a store, or open a ParquetStore at that path.

    If `target` is None, create a new store in the shared scratch directory.
    """
    if isinstance(target, TableStore):
        return target
    return ParquetStore(spark, target or get_scratch_dir(spark, "tables"))


def open_parquet_target(spark: SparkSession, target: Target = None) -> ParquetStore:
    """Open a target like `open_target`, but require a ParquetStore.

    Used by jobs that overwrite individual partitions or create directories.
    """
    store = open_target(spark, target)
    if not isinstance(store, ParquetStore):
        raise TypeError(
            f"This job needs a folder as its target, not a {type(store).__name__}"
        )
    return store


def get_partition_values(rows: DataFrame, partition: Column | str) -> list[int]:
    """Collect the sorted, distinct partition values. There are few: one per month or key block."""
    return sorted(row[0] for row in rows.select(partition).distinct().collect())


def _write_files(writer: DataFrameWriter, path: str, mode: str) -> None:
    # A unique attempt ID prevents this write from committing files left behind by a killed job.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.option("partitionOverwriteMode", "static").parquet(path, mode=mode)


def _create_partitioned_writer(
    rows: DataFrame, partition_by: str | None
) -> DataFrameWriter:
    if partition_by is None:
        return rows.write
    # Rebalance so that small partitions get one file each and large ones are split across tasks.
    return rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
