"""Tests that fact corrections match a full rebuild while rewriting only changed month partitions."""

from collections import ChainMap
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_ntz_literal, month_key
from starloom.plans.corrections import correct_facts
from starloom.plans.late_keys import backfill_late_keys
from starloom.plans.sales_refresh import full_refresh, load_dimensions, load_facts
from starloom.quality.freshness import stale_fact_lines
from starloom.sales.facts import FACT_TABLES
from starloom.sales.orders import ORDER_MONTH, with_headers
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import PartitioningError
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.frames import list_data_files
from tests.support.stores import CrashDuringSwapStore

FUTURE_TIMESTAMP = datetime(2030, 1, 1)


def test_corrected_orders_are_removed_from_old_month_and_channel(spark, store, odd):
    sales = open_sales_sources(spark, odd)
    headers_df = sales["salesorderheader"]
    is_target_month = month_key("orderdate") == 202402

    def override_headers(**overrides):
        columns = {
            name: F.when(is_target_month, overrides[name]).otherwise(F.col(name))
            for name in overrides
        }
        return with_headers(sales, headers_df.withColumns(columns))

    initial_sales = override_headers(
        orderdate=timestamp_ntz_literal(datetime(2019, 5, 5)),
        onlineorderflag=~F.col("onlineorderflag"),
        shipdate=None,
    )
    full_refresh(spark, initial_sales, store, by_month=True)
    files_before = list_data_files(store.root)
    assert all(
        list_data_files(store.path(f"{table}/{ORDER_MONTH}=201905"))
        for table in FACT_TABLES
    )

    stale_df = (
        stale_fact_lines(spark, sales, store).select("month", "change").distinct()
    )
    assert collect_sorted_rows(stale_df) == [(201905, "deleted"), (202402, "inserted")]

    corrected_sales = override_headers(
        modifieddate=timestamp_ntz_literal(FUTURE_TIMESTAMP)
    )
    assert correct_facts(spark, corrected_sales, store, since=FUTURE_TIMESTAMP) == [
        201905,
        202402,
    ]
    assert correct_facts(spark, corrected_sales, store, since=FUTURE_TIMESTAMP) == [
        202402
    ]
    assert correct_facts(spark, sales, store, since=FUTURE_TIMESTAMP) == []

    assert stale_fact_lines(spark, sales, store).isEmpty()
    for table in FACT_TABLES:
        assert_matches_sql(store.read(table).drop(ORDER_MONTH), table, odd)
    replaced_files = {
        name for name, _ in files_before.items() - list_data_files(store.root).items()
    }
    assert all(f"{ORDER_MONTH}=201905" in name for name in replaced_files)


def test_correction_rejects_unpartitioned_facts_without_writing(spark, store, odd):
    full_refresh(spark, odd, store)
    files_before = list_data_files(store.root)
    with pytest.raises(PartitioningError):
        correct_facts(spark, odd, store, since=datetime(2024, 1, 1))
    assert list_data_files(store.root) == files_before


def test_correction_interrupted_between_partition_swaps_loses_no_rows(
    spark, store, odd
):
    sales = open_sales_sources(spark, odd)
    since = datetime(2024, 1, 1)
    older_lines_df = sales["salesorderdetail"].filter(
        F.col("modifieddate") < timestamp_ntz_literal(since)
    )
    full_refresh(
        spark,
        ChainMap({"salesorderdetail": older_lines_df}, sales),
        store,
        by_month=True,
    )
    with pytest.raises(InterruptedError):
        correct_facts(spark, sales, CrashDuringSwapStore(spark, store.root), since)
    assert correct_facts(spark, sales, store, since=FUTURE_TIMESTAMP) == []
    for table in FACT_TABLES:
        assert_matches_sql(store.read(table).drop(ORDER_MONTH), table, odd)


def test_late_key_backfill_rewrites_only_affected_partitions(spark, store, typical):
    sales = open_sales_sources(spark, typical)
    partial_sources = {
        "customer": sales["customer"].filter("pmod(xxhash64(customerid), 200) > 0"),
        "product": sales["product"].filter("pmod(xxhash64(productid), 200) > 0"),
    }
    load_dimensions(spark, ChainMap(partial_sources, sales), store)
    load_facts(spark, sales, store, by_month=True)
    files_before = list_data_files(store.root)

    report_rows = backfill_late_keys(spark, sales, store).collect()
    backfilled_partitions, rewritten_partitions = (
        {
            f"{row.table_name}/{ORDER_MONTH}={row.orderdatekey // 100}"
            for row in report_rows
            if row[name]
        }
        for name in ("keys_filled", "rewritten")
    )
    replaced_files = files_before.items() - list_data_files(store.root).items()
    replaced_partitions = {name.rpartition("/")[0] for name, _ in replaced_files}
    assert (
        replaced_partitions == backfilled_partitions == rewritten_partitions
        and 0 < len(replaced_partitions) < 90
    )
    assert stale_fact_lines(spark, sales, store).isEmpty()
    assert backfill_late_keys(spark, sales, store).filter("rewritten").isEmpty()
