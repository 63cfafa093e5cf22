"""Check each job with an exact result against its reference SQL on typical, edge and empty data."""

import pytest

from starloom.care import dimensions as care_dimensions
from starloom.care import facts as care_facts
from starloom.care import history
from starloom.plans.member_intake import conform_member_records
from starloom.quality import integrity, key_health, profiles, reconciliation
from starloom.reports import (
    care,
    customers,
    enrolment,
    fulfilment,
    products,
    revenue,
    staff,
)
from starloom.sales import dimensions, facts, line_tables, natural_star, order_fact
from starloom.sources.sales import extract_tables
from tests.support.compare import assert_matches_sql, assert_tables_equal
from tests.support.frames import make_df

JOBS = [
    extract_tables,
    dimensions.dim_date,
    dimensions.dim_customer,
    dimensions.dim_reseller,
    dimensions.dim_employee,
    dimensions.dim_product,
    dimensions.dim_promotion,
    dimensions.dim_territory,
    facts.fact_internet_sales,
    facts.fact_reseller_sales,
    order_fact.fact_sales_orders,
    line_tables.dim_shipped_item,
    line_tables.first_line_per_product,
    natural_star.dim_date_by_role,
    natural_star.dim_currency,
    natural_star.dims_natural_key,
    natural_star.fact_internet_natural,
    natural_star.fact_reseller_natural,
    natural_star.customer_geography,
    care_dimensions.dim_calendar,
    care_dimensions.dim_provider,
    care_dimensions.dim_doctor,
    care_dimensions.dim_service,
    care_dimensions.dim_medicine,
    care_dimensions.dim_person,
    care_dimensions.dim_demographics,
    care_dimensions.dim_diagnosis,
    care_facts.service_transactions,
    care_facts.fact_attendance,
    care_facts.fact_withdrawal,
    care_facts.fact_delivery,
    history.demographics_history,
    history.demographics_as_of_request,
    conform_member_records,
    integrity.check_keys,
    integrity.check_references,
    key_health.unresolved_keys,
    profiles.source_profile,
    profiles.approx_hot_keys,
    profiles.line_arrival_delays,
    profiles.duplicate_addresses,
    reconciliation.line_accounting,
    reconciliation.order_total_check,
    reconciliation.promotion_terms_check,
    revenue.channel_sales_by_month,
    revenue.daily_sales_trend,
    revenue.territory_charges_cube,
    revenue.salesperson_ranking,
    revenue.sales_in_currencies,
    products.product_sales_rollup,
    products.top_products,
    products.promotion_sales,
    products.basket_pairs,
    customers.sales_by_customer_city,
    customers.customer_abc,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.customer_households,
    fulfilment.shipping_performance,
    fulfilment.open_order_backlog,
    staff.department_headcount,
    care.wait_times_by_provider,
    care.medicine_spend,
    care.prescription_fill_rates,
    care.withdrawal_rates,
    care.care_episodes,
    care.frequent_medicine_sets,
    enrolment.provider_enrolment,
    enrolment.uncovered_requests,
]

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, extracts, job):
    result = job(spark, extracts)
    assert_matches_sql(result, job.__name__, extracts)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in UNSCALABLE_STEPS if step in plan]


@pytest.mark.parametrize(
    ("columns", "rows"),
    [
        ("n int, x double", [(1, 0.5), (1, 0.5), (2, 0.0)]),
        ("n int, x double", [(1, 0.5), (2, None), (2, None)]),
        ("n int, x double", [(1, 0.5), (1, 0.5001), (2, None)]),
        ("n int, x double", [(1, 0.5), (2, None)]),
        ("n bigint, x double", [(1, 0.5), (1, 0.5), (2, None)]),
    ],
)
def test_assert_tables_equal_detects_row_and_schema_mismatches(spark, columns, rows):
    expected = make_df(spark, "n int, x double", [(2, None), (1, 0.5), (1, 0.5)])
    with pytest.raises(AssertionError):
        assert_tables_equal(make_df(spark, columns, rows), expected)
