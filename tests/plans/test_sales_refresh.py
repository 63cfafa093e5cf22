"""Tests for the sales refresh: full loads, partial loads and failure recovery."""

from collections import ChainMap

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.operators.constraints import ConstraintError
from starloom.operators.layouts import SchemaError
from starloom.plans.releases import RELEASES, open_current_release, publish_release
from starloom.plans.sales_audit import verify_warehouse, warehouse_checksums
from starloom.plans.sales_refresh import full_refresh, load_dimensions, load_facts
from starloom.quality.key_health import refresh_key_drift
from starloom.sales.dimensions import dim_customer
from starloom.sources.sales import SALES_TABLES, open_sales_sources
from starloom.sources.stores import MissingTableError, ParquetStore
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.frames import list_data_files, make_df

STATEMENTS = {
    "dimdate": "dim_date",
    "dimcustomer": "dim_customer",
    "dimreseller": "dim_reseller",
    "dimemployee": "dim_employee",
    "dimproduct": "dim_product",
    "dimpromotion": "dim_promotion",
    "dimsalesterritory": "dim_territory",
    "fact_internet_sales": "fact_internet_sales",
    "fact_reseller_sales": "fact_reseller_sales",
}


class FailingStore(ParquetStore):
    """A store that simulates task failures while writing the reseller fact table."""

    def _save(self, table, df, mode, partition_by):
        if table == "fact_reseller_sales":
            df = df.filter(F.assert_true(F.col("orderqty") < 2).isNull())
        super()._save(table, df, mode, partition_by)


def assert_complete(store, extracts_dir):
    for table, statement_name in STATEMENTS.items():
        assert_matches_sql(store.read(table), statement_name, extracts_dir)


def test_refresh_replaces_all_nine_tables(spark, store, extracts):
    store.replace_all({table: spark.range(3) for table in (*STATEMENTS, "unrelated")})
    assert_matches_sql(full_refresh(spark, extracts, store), "full_refresh", extracts)
    assert_complete(store, extracts)
    assert store.read("unrelated").count() == 3
    verify_warehouse(store)


def test_refresh_supports_jdbc_source_and_target(spark, database, odd):
    sales = open_sales_sources(spark, odd)
    for table in SALES_TABLES:
        df = sales[table.name].drop(*table.optional)
        database.in_schema(table.schema_name).write(
            table.database_table or table.name, df
        )
    assert_matches_sql(full_refresh(spark, database, database), "full_refresh", odd)
    assert_complete(database, odd)


@pytest.mark.parametrize(
    ("table", "column"), [("salesorderdetail", "orderqty"), ("address", "city")]
)
def test_missing_source_column_fails_refresh_before_any_write(
    spark, store, odd, table, column
):
    sales = open_sales_sources(spark, odd)
    with pytest.raises(SchemaError, match=f"{table} lacks the column {column}"):
        full_refresh(spark, ChainMap({table: sales[table].drop(column)}, sales), store)
    assert not list_data_files(store.root)


@pytest.mark.parametrize(
    ("second_id", "reuses"), [("monday", True), ("tuesday", False), (None, False)]
)
def test_restart_completes_failed_refresh(spark, store, odd, second_id, reuses):
    with pytest.raises(SparkRuntimeException):
        full_refresh(spark, odd, FailingStore(spark, store.root), run_id="monday")
    files_before = [
        list_data_files(store.path(table))
        for table in ("dimproduct", "fact_internet_sales")
    ]
    assert all(files_before)

    full_refresh(spark, odd, store, run_id=second_id)
    assert_matches_sql(warehouse_checksums(store), "warehouse_checksums", odd)
    files_after = [
        list_data_files(store.path(table))
        for table in ("dimproduct", "fact_internet_sales")
    ]
    assert (files_after == files_before) is reuses


def test_dimension_load_leaves_facts_unchanged(spark, store, odd):
    store.write("fact_internet_sales", spark.range(3))
    assert_matches_sql(load_dimensions(spark, odd, store), "load_dimensions", odd)
    assert store.read("fact_internet_sales").count() == 3


def test_fact_only_load_requires_stored_dimensions(spark, store, odd):
    with pytest.raises(MissingTableError, match="dimcustomer"):
        load_facts(spark, odd, store)


def test_fact_only_load_keeps_lines_unmatched_in_stale_dimensions(spark, store, odd):
    sales = open_sales_sources(spark, odd)
    load_dimensions(
        spark, ChainMap({"product": sales["product"].filter("false")}, sales), store
    )
    dimension_files = list_data_files(store.root)

    full_refresh(spark, odd, store, with_dimensions=False, by_month=True)
    assert dimension_files.items() <= list_data_files(store.root).items()
    assert list_data_files(store.path("fact_internet_sales/order_month=202402"))
    assert store.read("fact_internet_sales").select(
        "product_key"
    ).distinct().collect() == [(None,)]


def test_key_drift_reports_reassigned_surrogate_keys(spark, store, empty):
    schema = "customerid bigint, personid bigint, storeid bigint, territoryid bigint"

    def make_sources(*customer_ids):
        customers_df = make_df(
            spark,
            schema,
            [(customer_id, None, None, None) for customer_id in customer_ids],
        )
        return ChainMap({"customer": customers_df}, open_sales_sources(spark, empty))

    store.write("dimcustomer", dim_customer(spark, make_sources(10, 30)))
    assert collect_sorted_rows(
        refresh_key_drift(spark, make_sources(10, 20, 30), store)
    ) == [
        (10, 1, 1, "same", 10),
        (20, None, 2, "added", None),
        (30, 2, 3, "moved", 20),
    ]


def test_release_is_published_only_after_verification(
    spark, store, odd, empty, monkeypatch
):
    with pytest.raises(MissingTableError, match="No release"):
        open_current_release(spark, store)
    assert_matches_sql(publish_release(spark, odd, store), "publish_release", odd)
    first_release = open_current_release(spark, store)
    files_before = list_data_files(first_release.root)

    def refresh_with_duplicate_keys(spark, source, release):
        release.replace_all(first_release.read_all(STATEMENTS))
        release.write("dimproduct", first_release.read("dimproduct"), "append")

    with monkeypatch.context() as patch, pytest.raises(
        ConstraintError, match="dimproduct"
    ):
        patch.setattr(
            "starloom.plans.releases.full_refresh", refresh_with_duplicate_keys
        )
        publish_release(spark, odd, store)
    assert open_current_release(spark, store) == first_release

    publish_release(spark, empty, store)
    assert_complete(open_current_release(spark, store), empty)
    assert list_data_files(first_release.root) == files_before
    assert collect_sorted_rows(
        store.read(RELEASES).groupBy("release_number").count()
    ) == [(1, 9), (2, 9)]


def test_verification_detects_orphaned_foreign_keys(spark, store, odd):
    full_refresh(spark, odd, store)
    store.write("dimproduct", spark.range(1, 2).toDF("product_key"))
    with pytest.raises(ConstraintError, match=r"fact_reseller_sales \(product_key\)"):
        verify_warehouse(store)
