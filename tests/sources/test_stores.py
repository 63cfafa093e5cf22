"""Tests for behavior shared by all store types, including idempotent inserts and upserts."""

import shutil
from pathlib import Path

import pytest

from starloom.sources.merging import append_new, append_with_serial_key, upsert
from starloom.sources.stores import (
    MissingTableError,
    PartitioningError,
    TableExistsError,
)
from tests.support.compare import assert_tables_equal, collect_sorted_rows
from tests.support.frames import list_data_files, make_df


@pytest.fixture(params=["store", "catalog", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def make_id_df(spark, *values):
    return make_df(spark, "id bigint", [(value,) for value in values])


def test_overwrite_replaces_rows_and_schema(spark, any_store):
    new_df = make_df(spark, "name string, n int", [("", 1), (None, 2), (" É𝐙 ", None)])
    any_store.write("Things", make_id_df(spark, 1, 2))
    any_store.write("THINGS", new_df)
    assert_tables_equal(any_store.read("things"), new_df)


def test_append_keeps_duplicates(spark, any_store):
    for _ in range(2):
        any_store.write("things", make_id_df(spark, 1, 1), "append")
    assert collect_sorted_rows(any_store.read("things")) == [(1,)] * 4


def test_fail_mode_raises_even_if_existing_table_is_empty(spark, any_store):
    any_store.write("things", make_id_df(spark), "fail")
    with pytest.raises(TableExistsError):
        any_store.write("things", make_id_df(spark, 1), "fail")
    assert any_store.read("things").isEmpty()


def test_read_all_reports_every_missing_table(spark, any_store):
    any_store.write("here", make_id_df(spark, 1))
    with pytest.raises(MissingTableError, match="gone, lost"):
        any_store.read_all(["gone", "here", "lost"])


def test_only_new_keys_are_appended(spark, any_store):
    for batch in ([5, 6], [], [1, 6, 9], [1, 6, 9]):
        append_new(any_store, "things", make_id_df(spark, *batch), "id")
    assert collect_sorted_rows(any_store.read("things")) == [(1,), (5,), (6,), (9,)]


def test_serial_keys_continue_from_the_stored_table(spark, any_store):
    for batch in ([], [8, 7], [7]):
        append_with_serial_key(
            any_store, "things", make_id_df(spark, *batch), "serial", ["id"]
        )
    assert collect_sorted_rows(any_store.read("things")) == [(1, 7), (2, 8), (3, 7)]


def test_append_to_empty_partitioned_table_preserves_partitioning(spark, any_store):
    schema = "id int, part int"
    any_store.write("things", make_df(spark, schema, []), partition_by="part")
    assert_tables_equal(any_store.read("things"), make_df(spark, schema, []))
    partition_column = any_store.partition_column("things")
    any_store.write("things", make_df(spark, schema, [(1, 7), (2, 0)]), "append")
    assert collect_sorted_rows(any_store.read("things")) == [(1, 7), (2, 0)]
    assert any_store.partition_column("things") == partition_column


def test_replace_partitions_rejects_unpartitioned_table(spark, store):
    df = make_df(spark, "id int, part int", [(1, 7)])
    store.write("things", df)
    with pytest.raises(PartitioningError, match="things is not stored by part"):
        store.replace_partitions("things", df, "part")


def test_rejects_unknown_write_mode(spark, store):
    with pytest.raises(ValueError, match="if_exists"):
        store.write("things", make_id_df(spark), "ignore")


def test_temporary_files_from_interrupted_write_are_never_committed(spark, store):
    store.write("other", make_id_df(spark, 666))
    orphaned_task_dir = Path(
        store.path("things"), "_temporary/0/task_202401010000_0001_m_000000"
    )
    shutil.copytree(store.path("other"), orphaned_task_dir)
    assert not store.exists("things")
    store.write("things", make_id_df(spark, 1), "append")
    assert collect_sorted_rows(store.read("things")) == [(1,)]


def test_upsert_rewrites_only_changed_partitions(spark, store):
    schema = "id int, value string, part int"
    initial_df = make_df(spark, schema, [(1, "a", 0), (None, "b", 0), (3, "c", 1)])
    upsert(store, "things", initial_df, ["id"], "part")
    files_before = list_data_files(store.path("things/part=1"))
    updates_df = make_df(spark, schema, [(None, "B", 0), (4, "d", 2)])
    for _ in range(2):
        upsert(store, "things", updates_df, ["id"], "part")
    assert collect_sorted_rows(store.read("things")) == [
        (1, "a", 0),
        (3, "c", 1),
        (4, "d", 2),
        (None, "B", 0),
    ]
    assert list_data_files(store.path("things/part=1")) == files_before
