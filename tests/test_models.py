"""Tests that models beat simple baselines on held-out data, avoid leakage and handle edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.expected import build_expected_sql
from starloom.functions.dates import timestamp_ntz_literal
from starloom.models.demand import demand_forecast
from starloom.models.recommendations import product_recommendations
from starloom.models.segments import customer_segments
from starloom.models.waits import wait_time_model
from starloom.models.withdrawal import withdrawal_risk
from starloom.sales.orders import with_headers
from starloom.sources.care import open_care_sources
from starloom.sources.sales import open_sales_sources
from tests.support.compare import assert_matches_sql, assert_tables_equal, run_sql

PURCHASES = """SELECT DISTINCT customerid, productid, orderdate < '2024-07-01' AS early
    FROM salesorderdetail JOIN salesorderheader USING (salesorderid) WHERE onlineorderflag"""
REQUESTS = f"({build_expected_sql('timed_requests')})"


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_finite(values, low=0.0, high=np.inf):
    assert np.isfinite(values).all()
    assert values.between(low, high).all()


def test_every_customer_is_assigned_a_segment(spark, extracts):
    result = customer_segments(spark, extracts)
    assert_matches_sql(result.drop("segment"), "customer_activity", extracts)
    assert_finite(to_pandas(result).segment, high=4)


def test_segments_explain_most_of_the_variance(spark, large):
    result = to_pandas(customer_segments(spark, large))
    log_features = np.log1p(
        result[["recency_days", "orders", "spend"]].astype(float).clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    assert result.segment.nunique() == 5
    assert np.square(residuals.values).sum() <= 0.45 * np.square(scaled.values).sum()


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, extracts):
    train = run_sql(PURCHASES, extracts).to_pandas().query("early")
    history = train.groupby("customerid").productid.apply(set)
    known_products = set(train.productid)
    result = to_pandas(product_recommendations(spark, extracts)).sort_values("place")
    assert set(result.customerid) <= set(history.index)
    assert_finite(result.score)
    for customer, purchased in history.items():
        recommended = result[result.customerid == customer]
        candidates = known_products - purchased
        assert list(recommended.place) == list(range(1, min(10, len(candidates)) + 1))
        assert recommended.productid.is_unique
        assert set(recommended.productid) <= candidates
        assert recommended.score.is_monotonic_decreasing


def test_recommendations_beat_popularity_baseline(spark, large):
    purchases = run_sql(PURCHASES, large).to_pandas()
    train = purchases[purchases.early]
    held_out = purchases[~purchases.early]
    popular = (
        train.groupby("productid")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = pd.DataFrame(
        {"customerid": customer, "productid": product}
        for customer, purchased in train.groupby("customerid")
        .productid.apply(set)
        .items()
        for product in [
            item for item in popular[: len(purchased) + 10] if item not in purchased
        ][:10]
    )
    hits = len(to_pandas(product_recommendations(spark, large)).merge(held_out))
    assert hits > 2 * len(baseline.merge(held_out))


def test_forecast_covers_every_known_territory_and_day(spark, extracts):
    result = demand_forecast(spark, extracts)
    expected_sql = """SELECT t.territoryid, d::DATE AS order_day, count(salesorderid) AS actual_orders
        FROM (SELECT DISTINCT territoryid FROM salesorderheader WHERE orderdate < '2024-10-01') t
        CROSS JOIN range(DATE '2024-10-01', DATE '2025-01-01', INTERVAL 1 DAY) days(d)
        LEFT JOIN salesorderheader h ON h.territoryid = t.territoryid AND orderdate::DATE = d
        WHERE t.territoryid IS NOT NULL GROUP BY ALL"""
    assert_tables_equal(result.drop("forecast_orders"), run_sql(expected_sql, extracts))
    assert_finite(to_pandas(result).forecast_orders)


def test_forecast_beats_trailing_year_mean_baseline(spark, large):
    result = to_pandas(demand_forecast(spark, large))
    baseline_sql = """SELECT territoryid, count(*) / 365 AS daily FROM salesorderheader
        WHERE DATE '2024-10-01' - orderdate::DATE BETWEEN 1 AND 365 GROUP BY ALL"""
    result = result.merge(run_sql(baseline_sql, large).to_pandas().dropna())
    squared_error = np.square(result.actual_orders - result.forecast_orders).sum()
    assert squared_error < 0.8 * np.square(result.actual_orders - result.daily).sum()


def test_forecast_is_robust_to_an_outlier_order_date(spark, typical):
    sales = open_sales_sources(spark, typical)
    headers = sales["salesorderheader"]
    outlier = (
        headers.dropna()
        .limit(1)
        .withColumn("orderdate", timestamp_ntz_literal(date(1970, 1, 1)))
    )
    baseline_total, total_with_outlier = (
        to_pandas(demand_forecast(spark, with_headers(sales, df))).forecast_orders.sum()
        for df in (headers, headers.union(outlier))
    )
    assert total_with_outlier == pytest.approx(baseline_total, rel=0.05)


def test_forecast_has_no_future_data_leakage(spark, typical):
    sales = open_sales_sources(spark, typical)
    train_headers = sales["salesorderheader"].where("orderdate < '2024-10-01'")
    train_only = demand_forecast(spark, with_headers(sales, train_headers))
    assert_tables_equal(
        train_only.drop("actual_orders"),
        demand_forecast(spark, sales).drop("actual_orders"),
    )


def test_every_member_is_assigned_a_withdrawal_probability(spark, extracts):
    result = withdrawal_risk(spark, extracts)
    expected_sql = f"""SELECT numero_identificacion, fecha_retiro IS NOT NULL AS withdrawn,
        id_registro % 5 = 0 AS held_out FROM ({build_expected_sql("latest_records")})"""
    assert_tables_equal(result.drop("risk"), run_sql(expected_sql, extracts))
    assert_finite(to_pandas(result).risk, high=1)


@pytest.mark.parametrize(("withdrawal", "risk"), [(None, 0.0), ("2024-01-01", 1.0)])
def test_single_class_labels_yield_risk_of_zero_or_one(spark, odd, withdrawal, risk):
    records = open_care_sources(spark, odd)["afiliado"]
    sources = {
        "afiliado": records.withColumn("fecha_retiro", F.lit(withdrawal).cast("date"))
    }
    assert withdrawal_risk(spark, sources).select("risk").distinct().collect() == [
        (risk,)
    ]


def test_withdrawal_risk_meets_auc_threshold_on_held_out_members(spark, large):
    held_out = to_pandas(withdrawal_risk(spark, large)).query("held_out")
    positives = held_out.risk[held_out.withdrawn]
    negatives = held_out.risk[~held_out.withdrawn]
    assert np.greater.outer(positives.values, negatives.values).mean() >= 0.7


def test_every_held_out_request_with_a_valid_wait_has_a_prediction(spark, extracts):
    result = wait_time_model(spark, extracts)
    expected_sql = f"""SELECT codigo_servicio, valid_wait AS wait_seconds FROM {REQUESTS}
        WHERE valid_wait IS NOT NULL AND year(fecha_solicitud) >= 2024"""
    assert_tables_equal(
        result.drop("predicted_seconds"), run_sql(expected_sql, extracts)
    )
    assert_finite(to_pandas(result).predicted_seconds)


def test_wait_time_model_beats_mean_baseline(spark, large):
    result = to_pandas(wait_time_model(spark, large))
    mean_sql = f"SELECT avg(ln(1 + valid_wait)) FROM {REQUESTS} WHERE year(fecha_solicitud) < 2024"
    actual = np.log1p(result.wait_seconds)
    train_mean = run_sql(mean_sql, large)[0][0].as_py()
    mae = (actual - np.log1p(result.predicted_seconds)).abs().mean()
    assert mae <= 0.4 * (actual - train_mean).abs().mean()
