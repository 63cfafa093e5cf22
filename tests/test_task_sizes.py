"""Check that task and shuffle sizes stay bounded as tables grow. All test data is synthetic."""

import re
from collections import ChainMap
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins, skew
from starloom.operators.constraints import KeyConstraint, build_key_report
from starloom.plans.late_keys import backfill_late_keys
from starloom.plans.releases import open_current_release, publish_release
from starloom.plans.sales_refresh import full_refresh, load_dimensions, load_facts
from starloom.reports.products import product_sales_rollup
from starloom.reports.revenue import freight_allocation
from starloom.reports.staff import department_headcount
from starloom.sales.dimensions import build_dimensions
from starloom.sales.natural_star import fact_reseller_natural
from starloom.sources.sales import ORDER_HEADERS, ORDER_LINES, open_sales_sources
from starloom.sources.stores import ParquetStore
from starloom.streaming.facts import stream_reseller_fact
from starloom.streaming.feeds import Schedule, read_file_stream
from tests.support.compare import collect_sorted_rows
from tests.support.frames import get_executed_plan, make_df, plans_run

ORDERS = 1200
LINES = 4 * ORDERS


@pytest.fixture
def sales(spark, empty, as_if_large):
    """Build four-line orders, alternating internet and reseller, with every line duplicated."""
    empty_sources = open_sales_sources(spark, empty)

    def make_table(name, num_rows, **column_exprs):
        columns = (
            F.expr(column_exprs.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in empty_sources[name].schema
        )
        return {
            name: spark.range(num_rows, numPartitions=2)
            .select(*columns)
            .localCheckpoint()
        }

    headers = make_table(
        "salesorderheader",
        ORDERS,
        salesorderid="id",
        orderdate="'2024-03-01'",
        onlineorderflag="id % 2 = 0",
        customerid="id % 2",
        freight="4",
        taxamt="8",
    )
    lines = make_table(
        "salesorderdetail",
        2 * LINES,
        salesorderdetailid="id DIV 2",
        salesorderid="id DIV 8",
        productid="id DIV 2 % 4",
        specialofferid="1",
        orderqty="1",
        unitprice="5",
        unitpricediscount="0",
    )
    customers = make_table("customer", 2, customerid="id", storeid="nullif(id, 0)")
    products = make_table("product", 3, productid="id", productsubcategoryid="id DIV 2")
    subcategories = make_table(
        "subcategory", 2, productsubcategoryid="id", productcategoryid="7"
    )
    categories = make_table("category", 1, productcategoryid="7")
    return ChainMap(
        headers, lines, customers, products, subcategories, categories, empty_sources
    )


@pytest.fixture
def tasks(spark, monkeypatch):
    """Lower ROWS_PER_TASK and return the resulting partition count for the order lines."""
    rows_per_task = 2 * LINES // (spark.sparkContext.defaultParallelism + 12)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    return -(-2 * LINES // rows_per_task)


@pytest.fixture
def many_products(monkeypatch):
    """Treat any product table as too large to broadcast."""
    monkeypatch.setattr(joins, "FEW_KEYS", -1)


def assert_line_sorts_are_partitioned(plans, num_partitions):
    """Assert that lines are sorted in `num_partitions` partitions and hash joined to products."""
    (plan,) = (plan for plan in plans if "lag(salesorderdetailid" in plan)
    assert re.search(rf"hashpartitioning\(salesorderid#\w+, {num_partitions}\)", plan)
    assert re.search(r"ShuffledHashJoin.*\nLeft keys \[1\]: \[productid", plan)


def test_headcount_aggregates_changes_before_exploding_months(spark):
    assignments = [
        (1, 1, date(2020, 1, 9), date(2020, 3, 1)),
        (1, 1, date(2020, 3, 5), date(2020, 4, 1)),
        (2, 1, date(2020, 6, 1), date(2020, 6, 2)),
        (2, 1, date(2020, 6, 8), None),
        (None, None, date(2020, 7, 1), date(2020, 7, 1)),
    ]
    schema = (
        "businessentityid bigint, departmentid bigint, startdate date, enddate date"
    )
    headcount_df = department_headcount(
        spark, {"emp_history": make_df(spark, schema, assignments * 2)}
    )
    assert collect_sorted_rows(headcount_df) == [
        (1, 202001, 1, 1, 0),
        (1, 202002, 1, 0, 0),
        (1, 202003, 1, 1, 1),
        (1, 202004, 1, 0, 1),
        (1, 202006, 1, 1, 1),
        (1, 202007, 1, 0, 0),
        (None, 202007, 1, 1, 1),
    ]
    plan_after_explode = get_executed_plan(headcount_df).split("explode(sequence")[0]
    assert "Aggregate" not in plan_after_explode


def test_freight_allocation_bounds_partition_size(spark, sales, tasks):
    allocation_df = freight_allocation(spark, sales)
    partition_sizes = [
        row["count"]
        for row in allocation_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == LINES and max(partition_sizes) < 2 * LINES / tasks
    assert collect_sorted_rows(
        allocation_df.select("freight_share", "tax_share").distinct()
    ) == [(1, 2)]


def test_rollup_counts_distinct_orders_without_expanding_lines(
    spark, sales, tasks, many_products
):
    with plans_run(spark) as plans:
        actual = collect_sorted_rows(
            product_sales_rollup(spark, sales).drop("units", "revenue")
        )
    lines_per_order = [
        ("all", None, None, None, 4),
        ("category", 7, None, None, 3),
        ("category", None, None, None, 1),
        ("product", 7, 0, 0, 1),
        ("product", 7, 0, 1, 1),
        ("product", 7, 1, 2, 1),
        ("product", None, None, 3, 1),
        ("subcategory", 7, 0, None, 2),
        ("subcategory", 7, 1, None, 1),
        ("subcategory", None, None, None, 1),
    ]
    assert actual == [
        (*group, num_lines * ORDERS, ORDERS) for *group, num_lines in lines_per_order
    ]
    assert not re.search(r"Expand.*\nInput .*salesorderid", "".join(plans))
    assert_line_sorts_are_partitioned(plans, tasks)


def test_stream_deduplication_reuses_header_join_shuffle(spark, sales, store, tmp_path):
    streams = []
    for table in (ORDER_HEADERS, ORDER_LINES):
        sales[table.name].write.parquet(str(tmp_path / table.name))
        streams.append(read_file_stream(spark, table, str(tmp_path / table.name)))
    dimensions = build_dimensions(spark, sales)
    schedule = Schedule(str(tmp_path / "progress"))
    with plans_run(spark) as plans:
        stream_reseller_fact(
            *streams, sales, dimensions, store, schedule
        ).awaitTermination()
    assert store.read("fact_reseller_sales").count() == LINES / 2
    assert not re.search(r"hashpartitioning\([^)]*salesorderdetailid", "".join(plans))


def test_natural_key_fact_partitions_by_order_and_hash_joins_products(
    spark, sales, tasks, many_products
):
    fact_df = fact_reseller_natural(spark, sales)
    plan = get_executed_plan(fact_df)
    assert re.search(rf"hashpartitioning\(salesorderid#\w+, {tasks}\)", plan)
    assert re.search(r"ShuffledHashJoin\S* \[productid", plan)
    assert len(fact_df.collect()) == LINES


def test_load_facts_bounds_partition_size(spark, sales, store, tasks, many_products):
    load_dimensions(spark, sales, store)
    with plans_run(spark) as plans:
        keys_df = load_facts(spark, sales, store)
    assert_line_sorts_are_partitioned(plans, tasks)
    counts_by_key = dict(keys_df.groupBy("product_key").count().collect())
    assert counts_by_key == dict.fromkeys([1, 2, 3, None], ORDERS)


def test_full_refresh_sorts_lines_only_in_bounded_partitions(
    spark, sales, store, tasks, many_products
):
    with plans_run(spark) as plans:
        full_refresh(spark, sales, store)
    (sort_plan,) = (
        plan for plan in plans if re.search(r"\) Sort\b.*\nInput .*unitprice", plan)
    )
    assert_line_sorts_are_partitioned([sort_plan], tasks)
    assert store.read("fact_internet_sales").count() == LINES / 2


def test_publish_release_bounds_partition_size(
    spark, sales, store, tasks, many_products
):
    with plans_run(spark) as plans:
        publish_release(spark, sales, store)
    assert_line_sorts_are_partitioned(plans, tasks)
    assert (
        open_current_release(spark, store).read("fact_reseller_sales").count()
        == LINES / 2
    )


def test_key_validation_bounds_partition_size(sales, tasks):
    report_df = build_key_report(
        sales, [KeyConstraint("salesorderdetail", ["salesorderdetailid"])]
    )
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*part_0#\w+, (\d+)\)", get_executed_plan(report_df)
    )
    assert set(partition_counts) == {str(tasks)}
    counts_df = report_df.select(
        "row_count", "null_rows", "repeated_keys", "surplus_rows"
    )
    assert collect_sorted_rows(counts_df) == [(2 * LINES, 0, LINES, LINES)]


def test_skewed_null_keys_are_aggregated_before_shuffle(sales, tasks):
    report_df = build_key_report(
        sales, [KeyConstraint("salesorderdetail", ["carriertrackingnumber"])]
    )
    assert "REPARTITION_BY_NUM" not in get_executed_plan(report_df)
    assert collect_sorted_rows(report_df.select("row_count", "null_rows")) == [
        (2 * LINES, 2 * LINES)
    ]


def test_restart_builds_missing_fact_in_bounded_partitions(
    spark, sales, store, tasks, many_products
):
    class FailingStore(ParquetStore):
        def _save(self, table, df, mode, partition_by):
            if table == "fact_reseller_sales":
                raise InterruptedError(table)
            super()._save(table, df, mode, partition_by)

    with pytest.raises(InterruptedError):
        full_refresh(spark, sales, FailingStore(spark, store.root), run_id="nightly")
    with plans_run(spark) as plans:
        full_refresh(spark, sales, store, run_id="nightly")
    assert_line_sorts_are_partitioned(plans, tasks)
    assert store.read("fact_reseller_sales").count() == LINES / 2


def test_late_key_backfill_updates_facts_built_in_bounded_partitions(
    spark, sales, store, tasks, many_products
):
    initial_sources = sales.new_child(
        {"product": sales["product"].filter("productid < 2")}
    )
    load_dimensions(spark, initial_sources, store)
    with plans_run(spark) as plans:
        load_facts(spark, sales, store, by_month=True)
    assert_line_sorts_are_partitioned(plans, tasks)
    backfilled_df = backfill_late_keys(spark, sales, store).filter("keys_filled > 0")
    assert collect_sorted_rows(backfilled_df.groupBy("product_key").count()) == [
        (3, ORDERS)
    ]


def test_late_key_backfill_does_not_sort_stored_lines(
    spark, sales, store, many_products
):
    initial_sources = sales.new_child(
        {"product": sales["product"].filter("productid < 2")}
    )
    load_dimensions(spark, initial_sources, store)
    load_facts(spark, sales, store, by_month=True)
    with plans_run(spark) as plans:
        lines_df = backfill_late_keys(spark, sales, store)
        backfill_counts = collect_sorted_rows(lines_df.groupBy("keys_filled").count())
    assert backfill_counts == [(0, 3 * ORDERS), (1, ORDERS)]
    plan_text = "".join(plans)
    assert not re.search(r"\) Sort\b.*\nInput .*(found|keys_filled)#", plan_text)
    semi_join_pattern = r"\) (\w+Join).*\nLeft keys \[1\]: \[salesorderdetailid.*\n.*\nJoin type: LeftSemi"
    assert set(re.findall(semi_join_pattern, plan_text)) == {"ShuffledHashJoin"}
