"""Tests for the jobs' physical plans: column pruning, predicate pushdown and skew handling."""

import re
from collections import ChainMap

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import join_bridge, lookup_skewed
from starloom.operators.keys import lookup_key
from starloom.plans.care_refresh import care_refresh
from starloom.plans.sales_refresh import full_refresh
from starloom.quality.reconciliation import line_accounting
from starloom.reports.products import top_products
from starloom.sales.dimensions import customer_rows
from starloom.sales.facts import fact_internet_sales
from starloom.sources.sales import open_sales_sources
from tests.support.fixtures import LARGE_DATA_SETTINGS, settings
from tests.support.frames import get_executed_plan, plans_run

# Scale AQE's skew thresholds down to kilobytes, without relying on the library's session defaults.
SKEW_SENSITIVE_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def sensitive_to_skew(spark):
    with settings(spark, SKEW_SENSITIVE_SETTINGS):
        yield


def test_lookup_key_uses_skew_join_for_hot_key(spark, sensitive_to_skew):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    facts = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("code"), F.xxhash64("id")
    )
    dimension = spark.range(2000).selectExpr("id AS key", "id % 1000 AS code")
    assert "skew=true" in get_executed_plan(
        lookup_key(facts, dimension, "key", ["code"])
    )


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_lookup_skewed_keeps_partitions_balanced_for_known_hot_key(
    spark, as_if_large, how
):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    facts = spark.range(60_000, numPartitions=8).select(skewed_key.alias("code"))
    key_counts = facts.groupBy("code").count().filter("code != 7")
    joined = lookup_skewed(facts, key_counts, ["code"], "count", how)
    row_counts = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 60_000 - 40 and max(row_counts) < 60_000 / 8


def test_null_person_ids_do_not_skew_customer_joins(spark, typical, as_if_large):
    sales = open_sales_sources(spark, typical)
    person_id = F.when(F.col("customerid") % 3 > 0, F.col("personid"))
    accounts = sales["customer"].withColumn("personid", person_id).repartition(8)
    result = customer_rows(ChainMap({"customer": accounts}, sales))
    row_counts = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(row_counts) < sum(row_counts) / 6


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (full_refresh, "unitprice"),
        (line_accounting, "unitprice"),
        (care_refresh, "actualizado"),
    ],
)
def test_job_scans_its_largest_table_once(spark, typical, store, job, column):
    with plans_run(spark) as plans:
        job(spark, typical, store).collect()
    scan_regex = rf"Location: .*{re.escape(typical)}.*\n(?:PushedFilters.*\n)?ReadSchema: .*{column}"
    compute_plans = [
        plan
        for plan in plans
        if "InMemoryTableScan" not in plan or "InsertInto" in plan
    ]
    assert len([plan for plan in compute_plans if re.search(scan_regex, plan)]) == 1


def test_join_bridge_uses_skew_join_for_hot_key(spark, sensitive_to_skew):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    bridge = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("code"), F.xxhash64("id")
    )
    entities = spark.range(2000).toDF("code")
    assert "skew=true" not in get_executed_plan(entities.join(bridge, "code", "left"))
    assert "skew=true" in get_executed_plan(join_bridge(entities, bridge, ["code"]))


def test_unskewed_lines_share_one_shuffle_for_deduplication_and_header_join(
    spark, typical, as_if_large
):
    final_plan = get_executed_plan(fact_internet_sales(spark, typical)).split(
        "== Initial Plan"
    )[0]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((salesorder\w+)", final_plan)
    assert shuffle_keys == ["salesorderid", "salesorderid"]


def test_fact_uses_skew_joins_for_hot_order_and_product_keys(
    spark, typical, sensitive_to_skew
):
    sales = open_sales_sources(spark, typical)
    hot_key = sales["salesorderheader"].filter("onlineorderflag").first().salesorderid
    is_hot_row = F.col("salesorderdetailid") % 3 == 0
    lines = sales["salesorderdetail"].withColumns(
        {
            name: F.when(is_hot_row, hot_key).otherwise(F.col(name))
            for name in ("salesorderid", "productid")
        }
    )
    plan = get_executed_plan(
        fact_internet_sales(spark, ChainMap({"salesorderdetail": lines}, sales))
    )
    assert {"salesorderid", "productid"} <= set(
        re.findall(r"skew=true\) \[(\w+)", plan)
    )


def test_fact_pushes_down_filters_and_prunes_columns(spark, typical):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(fact_internet_sales(spark, typical))
    assert "EqualTo(onlineorderflag,true)" in plan
    assert not re.search("ordernote|carriertrackingnumber|modifieddate", plan)


def test_top_products_applies_window_group_limit_before_shuffle(spark, typical):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(top_products(spark, typical))
    )
