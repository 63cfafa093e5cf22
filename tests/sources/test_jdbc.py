"""Tests for parallel JDBC reads and writes."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.sources.sales import open_sales_sources
from tests.support.compare import assert_tables_equal, collect_sorted_rows
from tests.support.frames import make_df


def test_orders_round_trip_by_table_name_and_by_query(spark, database, odd):
    orders_df = open_sales_sources(spark, odd)["salesorderheader"]
    database.in_schema("sales").write("orders", orders_df)
    assert_tables_equal(database.in_schema("sales").read("orders"), orders_df)
    assert_tables_equal(database.query("SELECT * FROM sales.orders"), orders_df)


def test_read_balances_skewed_keys_across_partitions(spark, database):
    keys = [-(2**63), *range(300), *range(10**12, 10**12 + 100), 2**63 - 1, None]
    database.write("things", make_df(spark, "id bigint", [(key,) for key in keys]))
    df = database.read("things")
    assert collect_sorted_rows(df) == [(key,) for key in keys]
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) <= database.connections
    assert max(partition_sizes) <= 2 * len(keys) / database.connections


def test_reads_full_table_without_integer_partition_column(spark, database):
    names_df = make_df(spark, "name string", [("a",), ("b",)])
    database.write("names", names_df)
    assert_tables_equal(database.read("names"), names_df)


@pytest.mark.parametrize(
    ("if_exists", "expected"), [("replace", [1, 2]), ("append", [0, 1, 2])]
)
def test_write_deduplicates_rows_from_retried_tasks(
    spark, database, monkeypatch, if_exists, expected
):
    database.write("things", spark.range(1))
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, options):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, options)
        original_jdbc(writer, url, table, "append", options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.write("things", spark.range(1, 3), if_exists)
    assert [row[0] for row in collect_sorted_rows(database.read("things"))] == expected
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_sorted_rows(tables_df) == [("THINGS",)]


def test_source_snapshot_ignores_later_changes(spark, database):
    source_db = database.in_schema("sales")
    schema = "businessentityid bigint, name string"
    source_db.write("store", make_df(spark, schema, [(1, "first")]))
    snapshot_df = open_sales_sources(spark, database).pinned()["store"]
    source_db.write("store", make_df(spark, schema, [(2, "second")]), "append")
    assert collect_sorted_rows(snapshot_df) == [(1, "first")]
    assert open_sales_sources(spark, database)["store"].count() == 2


def test_exists_raises_when_database_is_unreachable(database):
    with pytest.raises(Py4JJavaError):
        replace(database, url="jdbc:derby:memory:never_created").exists("things")


def test_repr_hides_connection_secrets(database):
    # The password is a dummy test value.
    assert "made-up" not in repr(replace(database, options={"password": "made-up"}))
