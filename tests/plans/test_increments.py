"""Incremental loads are idempotent and produce the same result as a full rebuild."""

from collections import ChainMap
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.expected import build_expected_sql
from starloom.functions.dates import timestamp_ntz_literal
from starloom.plans import daily_summary
from starloom.plans.incremental_facts import extend_dimensions, load_increment
from starloom.plans.member_merge import MEMBERS, MemberDimension
from starloom.plans.sales_refresh import load_facts
from starloom.quality.reconciliation import EXCLUDED_LINES, line_accounting
from starloom.sales.dimensions import CUSTOMER, dim_customer
from starloom.sales.facts import FACTS, INTERNET_SALES
from starloom.sales.orders import ORDER_MONTH, with_headers
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import ParquetStore
from tests.support.compare import (
    assert_matches_sql,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.support.frames import list_data_files, make_df
from tests.support.stores import CrashDuringSwapStore, ReadTrackingStore

RECORD_SCHEMA = """id_registro bigint, numero_identificacion string, actualizado timestamp_ntz,
    nombre string, estado_civil string, tipo_usuario string, id_ips string"""


class CrashBeforeLogStore(ParquetStore):
    """A store that simulates a crash after the fact table append but before the load is logged."""

    def _save(self, table, df, mode, partition_by):
        if table.endswith("_loads"):
            raise InterruptedError(table)
        super()._save(table, df, mode, partition_by)


def filter_modified_before(sales, table, cutoff):
    return ChainMap(
        {
            table: sales[table].filter(
                F.col("modifieddate") < timestamp_ntz_literal(cutoff)
            )
        },
        sales,
    )


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.table)
def test_line_is_loaded_once_when_detail_and_header_are_available(
    spark, store, odd, fact
):
    extend_dimensions(spark, odd, store)
    cutoff = datetime(2024, 1, 1)
    load_increment(spark, odd, store, cutoff, fact)
    files_before = list_data_files(store.root)
    load_increment(spark, odd, store, cutoff, fact)
    assert list_data_files(store.root) == files_before

    with pytest.raises(InterruptedError):
        load_increment(spark, odd, CrashBeforeLogStore(spark, store.root), fact=fact)
    load_increment(spark, odd, store, fact=fact)
    stored_df = store.read(fact.table)
    assert_matches_sql(stored_df.drop("load_number", ORDER_MONTH), fact.table, odd)

    expected_loads_sql = """SELECT salesorderdetailid,
        1 + (year(greatest(l.modifieddate, h.modifieddate)) > 2023)::INT
        FROM salesorderdetail l JOIN salesorderheader h USING (salesorderid)"""
    actual_loads = collect_sorted_rows(
        stored_df.select("salesorderdetailid", "load_number")
    )
    assert set(actual_loads) <= set(
        collect_sorted_rows(run_sql(expected_loads_sql, odd))
    )


def assert_internet_fact_is_complete(store, extracts_dir):
    stored_df = store.read(INTERNET_SALES.table).select(*INTERNET_SALES.columns)
    assert_matches_sql(stored_df, INTERNET_SALES.table, extracts_dir)


@pytest.mark.parametrize("lagging", ["salesorderheader", "salesorderdetail"])
def test_no_line_is_lost_when_one_extract_lags_by_a_day(spark, store, typical, lagging):
    extend_dimensions(spark, typical, store, INTERNET_SALES.dimensions)
    sales = filter_modified_before(
        open_sales_sources(spark, typical), lagging, date(2024, 6, 4)
    )
    for table in ("salesorderheader", "salesorderdetail"):
        sales = filter_modified_before(sales, table, date(2024, 6, 5))
    for source in (sales, typical):
        load_increment(spark, source, store)
    assert_internet_fact_is_complete(store, typical)


def test_refresh_from_older_sources_resets_incremental_state(spark, store, odd):
    sales = open_sales_sources(spark, odd)
    extend_dimensions(spark, sales, store)
    load_increment(spark, sales, store)
    load_facts(
        spark,
        filter_modified_before(sales, "salesorderdetail", date(2024, 1, 1)),
        store,
    )
    load_increment(spark, sales, store)
    assert_internet_fact_is_complete(store, odd)


def test_small_batch_prunes_partitions_and_handles_changed_order_dates(
    spark, store, typical
):
    sales = open_sales_sources(spark, typical)
    extend_dimensions(spark, sales, store, INTERNET_SALES.dimensions)
    for cutoff in (datetime(2024, 1, 1), None):
        load_increment(spark, sales, store, cutoff)

    headers_df = sales["salesorderheader"]
    future_ts = timestamp_ntz_literal(date(2030, 1, 1))
    is_redated = F.to_date("orderdate").between(date(2022, 6, 10), date(2022, 6, 15))
    ts_columns = ("orderdate", "modifieddate")
    updates = {
        name: F.when(is_redated, future_ts).otherwise(F.col(name))
        for name in ts_columns
    }
    tracking_store = ReadTrackingStore(spark, store.root)
    load_increment(
        spark, with_headers(sales, headers_df.withColumns(updates)), tracking_store
    )
    partitions = tracking_store.partitions_read(INTERNET_SALES.table)
    assert f"{ORDER_MONTH}=202206" in partitions and len(partitions) <= 8
    assert_internet_fact_is_complete(store, typical)


def test_extending_dimension_preserves_surrogate_keys(spark, store, odd):
    sales = open_sales_sources(spark, odd)
    extend_dimensions(
        spark,
        filter_modified_before(sales, "customer", date(2024, 1, 1)),
        store,
        [CUSTOMER],
    )
    initial_rows = collect_sorted_rows(store.read(CUSTOMER.table))
    for _ in range(2):
        extend_dimensions(spark, sales, store, [CUSTOMER])

    stored_df = store.read(CUSTOMER.table)
    rows = collect_sorted_rows(stored_df)
    assert 0 < len(initial_rows) < len(rows)
    assert rows[: len(initial_rows)] == initial_rows
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert_tables_equal(
        stored_df.drop(CUSTOMER.key), dim_customer(spark, odd).drop(CUSTOMER.key)
    )
    assert_matches_sql(store.read("dimdate"), "dim_date", odd)


def test_reload_overwrites_only_months_with_late_arriving_lines(spark, store, typical):
    sales = open_sales_sources(spark, typical)
    cutoff = datetime(2024, 3, 10)
    daily_summary.load_summary(
        spark, filter_modified_before(sales, "salesorderdetail", cutoff), store
    )
    files_before = list_data_files(store.root)
    months = daily_summary.reload_months(spark, sales, store, since=cutoff)

    assert months[0] < 202403
    unchanged_files = {
        name
        for name in files_before
        if not any(f"={month}/" in name for month in months)
    }
    assert (
        {name for name, _ in files_before.items() & list_data_files(store.root).items()}
        == unchanged_files
        != set()
    )
    expected_sql = f"""SELECT orderdate::DATE AS order_day, channel, count(*) AS lines,
        sum(revenue) AS revenue, strftime(orderdate, '%Y%m')::INT IN {months} AS reloaded
        FROM ({build_expected_sql("sold_lines")}) GROUP BY ALL"""
    assert_tables_equal(
        daily_summary.read_summary(store), run_sql(expected_sql, typical)
    )


def test_member_merge_preserves_keys_and_ignores_stale_records(spark, store):
    # The member IDs and names are synthetic test data.
    def make_records(*rows):
        dated_rows = (
            (record_id, member_id, datetime(year, 1, 1), name)
            for record_id, member_id, year, name in rows
        )
        return make_df(spark, RECORD_SCHEMA, (row + (None,) * 3 for row in dated_rows))

    initial_df = make_records(
        (1, "m", 2021, "Em"), (2, "k", 2021, "Kay"), (3, "z", 2021, None)
    )
    members = MemberDimension(store, block_size=2)
    members.load(initial_df)
    members.merge(
        make_records(
            (4, "m", 2022, None), (5, "z", 2022, None), (6, "k", 2020, "stale")
        )
    )
    first_block_files = list_data_files(store.path(f"{MEMBERS.name}/key_block=0"))
    members.merge(
        make_records(
            (7, "b", 2022, "Bee"), (8, "a", 2022, "Ay"), (9, None, 2022, "nobody")
        )
    )
    assert (
        list_data_files(store.path(f"{MEMBERS.name}/key_block=0"))
        == first_block_files
        != {}
    )
    files_before = list_data_files(store.root)
    members.merge(initial_df)

    assert list_data_files(store.root) == files_before
    assert collect_sorted_rows(
        members.read().drop("estado_civil", "tipo_usuario", "id_ips")
    ) == [
        (1, "k", 2, "Kay", "unchanged"),
        (2, "m", 4, None, "updated"),
        (3, "z", 5, None, "unchanged"),
        (4, "a", 8, "Ay", "inserted"),
        (5, "b", 7, "Bee", "inserted"),
    ]


def test_merge_interrupted_between_partitions_preserves_keys(spark, store):
    # The member IDs are synthetic test data.
    def make_records(year, member_ids):
        rows = (
            (year, member_id, datetime(year, 1, 1), str(year), None, None, None)
            for member_id in member_ids
        )
        return make_df(spark, RECORD_SCHEMA, rows)

    members = MemberDimension(store, block_size=2)
    members.load(make_records(2021, "bcdef"))
    with pytest.raises(InterruptedError):
        MemberDimension(CrashDuringSwapStore(spark, store.root), block_size=2).merge(
            make_records(2022, "abd")
        )
    members.merge(make_records(2022, "abd"))
    assert collect_sorted_rows(
        members.read().select(MEMBERS.key, "numero_identificacion", "outcome")
    ) == [
        (1, "b", "updated"),
        (2, "c", "unchanged"),
        (3, "d", "updated"),
        (4, "e", "unchanged"),
        (5, "f", "unchanged"),
        (6, "a", "inserted"),
    ]


def test_excluded_lines_are_stored_with_reason(spark, store, odd):
    line_accounting(spark, odd, store)
    assert_matches_sql(store.read(EXCLUDED_LINES), "excluded_lines", odd)
