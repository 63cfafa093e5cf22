"""Crash-safe upserts that keep a small versioned table current in any table store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.operators.grain import keep_last
from starloom.operators.joins import union_all
from starloom.runtime import checkpoint
from starloom.sources.stores import TableStore


@dataclass(frozen=True)
class VersionedTable:
    """Table that keeps only the row with the highest `version` for each `key`.

    Each update rewrites the whole table. During the rewrite, `<name>_pending` holds a backup of
    all current rows, so every step can be safely interrupted and retried.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    version: str

    @property
    def pending(self) -> str:
        """The name of the backup table, which is empty between updates."""
        return f"{self.name}_pending"

    def update(self, df: DataFrame) -> None:
        """Upsert `df`, which must be unique by key. Stale versions are ignored."""
        existing_tables = self.store.read_all(
            filter(self.store.exists, (self.name, self.pending))
        )
        if not existing_tables:
            self.store.write(self.name, df)
            return
        versions_df = union_all([*existing_tables.values(), df])
        latest_df = checkpoint(keep_last(versions_df, self.key, [self.version]))
        self.store.write(self.pending, latest_df, "append")
        self.store.write(self.name, latest_df)
        self.store.write(self.pending, latest_df.limit(0))
