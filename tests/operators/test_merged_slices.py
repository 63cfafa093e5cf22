"""Tests for running aggregates when Spark coalesces several slices into one partition."""

from collections import ChainMap

import pytest
from pyspark.sql import functions as F

from starloom.operators.ordered import with_preceding_sum
from starloom.reports.customers import customer_abc, customer_rfm
from starloom.sources.sales import open_sales_sources
from tests.support.fixtures import settings


@pytest.fixture(autouse=True)
def many_small_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        yield


@pytest.mark.parametrize("size", [130_000, 160_000, 200_000, 260_000])
def test_running_totals_carry_across_coalesced_slices(spark, size):
    df = spark.range(size, numPartitions=4).selectExpr("1 AS g", "xxhash64(id) AS v")
    result_df = with_preceding_sum(df, ["g"], ["v"], {"k": F.lit(1)})
    assert result_df.agg(F.count_distinct("k"), F.max("k")).first() == (size, size - 1)


def make_single_order_sources(spark, source_dir, num_customers):
    """Build sales sources in which each customer has one single-line online order."""
    sales = open_sales_sources(spark, source_dir)
    order_id = F.col("salesorderid")
    amount = (F.pmod(F.xxhash64(order_id), F.lit(10**9)) / 10_000).cast("decimal(19,4)")
    overrides_by_table = {
        "salesorderheader": {
            "customerid": order_id,
            "onlineorderflag": F.lit(True),
            "totaldue": amount,
        },
        "salesorderdetail": {"salesorderdetailid": order_id, "unitprice": amount},
    }
    generated_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_customers)))
    tables = {
        name: sales[name]
        .limit(1)
        .withColumn("salesorderid", generated_ids)
        .withColumns(overrides)
        for name, overrides in overrides_by_table.items()
    }
    return ChainMap(tables, sales)


@pytest.mark.parametrize("customers", [110_000, 160_000, 220_000])
def test_customer_ranks_are_dense_and_rfm_scores_are_valid_at_scale(
    spark, typical, customers
):
    sales = make_single_order_sources(spark, typical, customers)
    rank_aggs = F.count_distinct("place"), F.min("place"), F.max("place")
    assert customer_abc(spark, sales).agg(*rank_aggs).first() == (
        customers,
        1,
        customers,
    )
    rfm_df = customer_rfm(spark, sales)
    in_range = [
        F.col(name).between(1, 5) for name in rfm_df.columns if name.endswith("_score")
    ]
    assert rfm_df.agg(*map(F.count_if, in_range)).first() == (customers,) * 3
