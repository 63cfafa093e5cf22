"""JDBC table store with parallel reads and writes."""

import math
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from starloom.runtime import checkpoint
from starloom.sources.stores import TableStore

_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}

# Maximum number of write retries after a row count mismatch.
_REWRITES = 2
# Split a key range further if its row count exceeds this multiple of the per-reader target.
_SKEW_FACTOR = 1.5

# SQLSTATE codes for an unknown table or schema: PostgreSQL, MySQL, Db2 and Derby (two codes).
_UNKNOWN_TABLE_STATES = {"42P01", "42S02", "42704", "42X05", "42Y07"}


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int

    def cuts(self, num_splits: int) -> set[int]:
        """Return the inclusive upper bounds of `num_splits` equal subranges, except the last.

        A single-key range cannot be split.
        """
        span = self.high - self.low
        return {self.low + span * i // num_splits for i in range(1, num_splits)} - {
            self.high
        }


@dataclass(frozen=True)
class JdbcStore(TableStore):
    """Table store backed by one schema of a SQL database.

    `options` are Spark JDBC options, such as the user and password. Each read or write uses at most
    `connections` connections. Reads use fewer if each reader would get less than roughly
    `min_rows_per_reader` rows. `quote` is the database's identifier quote character.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "public"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    min_rows_per_reader: int = 50_000
    quote: str = '"'

    def in_schema(self, schema: str) -> "JdbcStore":
        """Return a store for another schema with the same connection settings."""
        return replace(self, schema=schema)

    def exists(self, table: str) -> bool:
        try:
            self._load(self._qualified(table))
        except Py4JJavaError as error:
            if _is_unknown_table_error(error):
                return False
            raise
        return True

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table using the column names and types from the database catalog.

        The read is range-partitioned on `partition_col`, which must be an integer column and
        defaults to the first one.
        """
        return self._load_in_ranges(self._qualified(table), partition_col)

    def query(self, sql: str, partition_col: str | None = None) -> DataFrame:
        """Return the result of a SQL query, partitioned in the same way as `read`."""
        return self._load_in_ranges(f"({sql}) answer", partition_col)

    def _save(
        self, table: str, rows: DataFrame, mode: str, partition_by: str | None
    ) -> None:
        """Write each row exactly once, even if executors are lost.

        Appends are written to a staging table, then copied with a single INSERT statement.
        """
        # Materializing first also preserves the existing table if computing the new rows fails.
        rows = checkpoint(rows.repartition(self.connections))
        if mode != "append" or not self.exists(table):
            self._fill(table, rows, mode)
            return
        staging_table = f"staging_{uuid.uuid4().hex}"
        target = self._qualified(table)
        source = self._qualified(staging_table)
        columns = ", ".join(map(self._quoted, rows.columns))
        try:
            self._fill(staging_table, rows, "errorifexists")
            self._execute(
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}"
            )
        finally:
            if self.exists(staging_table):
                self._execute(f"DROP TABLE {source}")

    def _fill(self, table: str, df: DataFrame, mode: str) -> None:
        """Write `df` to a table and verify the row count.

        Tasks commit independently, so a task whose executor is lost just after the commit is
        retried and duplicates its rows. On a count mismatch, the table is overwritten.
        """
        expected = df.count()
        for attempt_mode in [mode, *["overwrite"] * _REWRITES]:
            df.write.jdbc(
                self.url, self._qualified(table), attempt_mode, self._options()
            )
            if self._count(table) == expected:
                return
        raise RuntimeError(
            f"{self._qualified(table)} doesn't hold the {expected} rows it should"
        )

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _count(self, table: str) -> int:
        query = f"(SELECT COUNT(*) AS table_rows FROM {self._qualified(table)}) counted"
        return int(self._load(query).collect()[0][0])

    def _quoted(self, column: str) -> str:
        return f"{self.quote}{column}{self.quote}"

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table.lower()}"

    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read
        return reader.jdbc(
            self.url, relation, predicates=predicates, properties=self._options()
        )

    def _load_in_ranges(self, relation: str, partition_col: str | None) -> DataFrame:
        df = self._load(relation)
        integer_cols = (
            col.name for col in df.schema if isinstance(col.dataType, IntegralType)
        )
        partition_col = partition_col or next(integer_cols, None)
        if partition_col is None:
            return df
        key = self._quoted(partition_col)
        bounds = self._balanced_cuts(relation, key)
        if not bounds:
            return df
        predicates = [
            f"{key} <= {bounds[0]} OR {key} IS NULL",
            *(f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)),
            f"{key} > {bounds[-1]}",
        ]
        return self._load(relation, predicates).coalesce(self.connections)

    def _balanced_cuts(self, relation: str, key: str) -> list[int]:
        """Compute partition bounds, repeatedly splitting oversized ranges to handle key skew."""
        bounds: set[int] = set()
        while True:
            ranges = self._measure_ranges(relation, key, sorted(bounds))
            rows_per_connection = sum(r.rows for r in ranges) / self.connections
            target_rows = max(rows_per_connection, self.min_rows_per_reader)
            oversized = (r for r in ranges if r.rows > _SKEW_FACTOR * target_rows)
            new_bounds = {
                b for r in oversized for b in r.cuts(math.ceil(r.rows / target_rows))
            }
            if not new_bounds:
                return sorted(bounds)
            bounds |= new_bounds

    def _measure_ranges(
        self, relation: str, key: str, bounds: Sequence[int]
    ) -> list[_KeyRange]:
        """Query the database for the min key, max key and row count of each non-empty range."""
        branches = " ".join(
            f"WHEN {key} <= {bound} THEN {i}" for i, bound in enumerate(bounds)
        )
        range_id = f"CASE {branches} ELSE {len(bounds)} END" if bounds else "0"
        keys_sql = f"SELECT {key} AS split_key, {range_id} AS part FROM {relation} WHERE {key} IS NOT NULL"
        aggs = "MIN(split_key) AS low_key, MAX(split_key) AS high_key, COUNT(*) AS key_rows"
        stats_df = self._load(
            f"(SELECT {aggs} FROM ({keys_sql}) keyed GROUP BY part) measured"
        )
        return [_KeyRange(*map(int, row)) for row in stats_df.collect()]


def _is_unknown_table_error(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    while cause is not None and "getSQLState" not in dir(cause):
        cause = cause.getCause()
    return cause is not None and cause.getSQLState() in _UNKNOWN_TABLE_STATES
