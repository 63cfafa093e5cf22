"""Recoverable multi-table appends using staging tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starloom.operators.layouts import TableSchema
from starloom.runtime import run_concurrently
from starloom.sources.merging import append_new
from starloom.sources.stores import TableStore


@dataclass(frozen=True)
class StagedAppend:
    """Multi-table append that stages keyed rows in `<table>_incoming` until all targets are loaded.

    `phases` groups the tables in dependency order, referenced tables first. The `marker` table is
    a commit marker: it gets a row once staging completes and is cleared after all appends finish.
    """

    store: TableStore
    marker: str
    phases: Sequence[Sequence[TableSchema]]

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows with new primary keys, given a mapping of table names to DataFrames."""
        self.store.replace_all(
            {_get_staging_table_name(name): df for name, df in tables.items()}
        )
        self.store.write(self.marker, self.store.spark.range(1, numPartitions=1))
        self.finish()

    def finish(self) -> None:
        """Complete any fully staged append, including an interrupted one, then clear staging."""
        store = self.store
        if store.exists(self.marker) and not store.read(self.marker).isEmpty():
            for phase in self.phases:
                run_concurrently(
                    store.spark,
                    {schema.name: partial(self._move, schema) for schema in phase},
                )
        self.abandon()

    def abandon(self) -> None:
        """Clear the commit marker and all staging tables."""
        self.store.clear(self.marker)
        staging_tables = (
            _get_staging_table_name(schema.name)
            for phase in self.phases
            for schema in phase
        )
        run_concurrently(
            self.store.spark,
            {name: partial(self.store.clear, name) for name in staging_tables},
        )

    def _move(self, schema: TableSchema) -> None:
        append_new(
            self.store,
            schema.name,
            self.store.read(_get_staging_table_name(schema.name)),
            schema.key,
        )


def _get_staging_table_name(table: str) -> str:
    return f"{table}_incoming"
