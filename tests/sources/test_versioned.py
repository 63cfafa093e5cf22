"""Tests for versioned tables under small, stale and interrupted updates."""

import shutil
from dataclasses import dataclass, field, replace

import pytest

from starloom.sources.stores import ParquetStore
from starloom.sources.versioned import VersionedTable
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

SCHEMA = "id int, version int, town string"
FIRST = [(row_id, 1, "a") for row_id in range(10)]


@dataclass(frozen=True)
class CrashAfterTruncateStore(ParquetStore):
    """A store that crashes on write number `fatal_write`, first deleting the table if overwriting."""

    fatal_write: int
    writes: list[str] = field(default_factory=list)

    def _save(self, table, df, mode, partition_by):
        self.writes.append(table)
        if len(self.writes) == self.fatal_write:
            if mode == "overwrite":
                shutil.rmtree(self.path(table))
            raise InterruptedError(table)
        super()._save(table, df, mode, partition_by)


@pytest.fixture
def table(spark, store):
    towns = VersionedTable(store, "towns", ["id"], "version")
    towns.update(make_df(spark, SCHEMA, FIRST))
    return towns


def test_small_updates_are_written_immediately(spark, store, table):
    table.update(make_df(spark, SCHEMA, [(0, 2, None), (1, 0, "stale")]))
    assert collect_sorted_rows(store.read("towns")) == [(0, 2, None), *FIRST[1:]]

    table.update(make_df(spark, SCHEMA, [(10, 1, "new")]))
    assert collect_sorted_rows(store.read("towns")) == [
        (0, 2, None),
        *FIRST[1:],
        (10, 1, "new"),
    ]
    assert store.read(table.pending).isEmpty()


@pytest.mark.parametrize("fatal_write", [1, 2, 3])
def test_interrupted_update_recovers_without_data_loss(
    spark, store, table, fatal_write
):
    updated_rows = [(row_id, 2, "b") for row_id in range(5)]
    updates_df = make_df(spark, SCHEMA, updated_rows)
    with pytest.raises(InterruptedError):
        replace(
            table, store=CrashAfterTruncateStore(spark, store.root, fatal_write)
        ).update(updates_df)
    table.update(updates_df)
    assert collect_sorted_rows(store.read("towns")) == updated_rows + FIRST[5:]
