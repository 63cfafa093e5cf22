"""Registry of reports, data quality checks and models that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.care import history
from starloom.models import demand, recommendations, segments, waits, withdrawal
from starloom.plans.member_intake import conform_member_records
from starloom.quality import freshness, integrity, key_health, profiles, reconciliation
from starloom.reports import (
    care,
    customers,
    enrolment,
    estimates,
    fulfilment,
    products,
    revenue,
    staff,
)
from starloom.sales import line_tables, natural_star, order_fact
from starloom.settings import Warehouse
from starloom.sources.sales import extract_tables

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        extract_tables,
        conform_member_records,
        freshness.stale_fact_lines,
        integrity.check_keys,
        integrity.check_references,
        key_health.unresolved_keys,
        key_health.refresh_key_drift,
        profiles.source_profile,
        profiles.approx_hot_keys,
        profiles.line_arrival_delays,
        profiles.duplicate_addresses,
        reconciliation.line_accounting,
        reconciliation.order_total_check,
        reconciliation.promotion_terms_check,
        line_tables.dim_shipped_item,
        line_tables.first_line_per_product,
        natural_star.customer_geography,
        natural_star.dim_currency,
        natural_star.dim_date_by_role,
        natural_star.dims_natural_key,
        natural_star.fact_internet_natural,
        natural_star.fact_reseller_natural,
        order_fact.fact_sales_orders,
        revenue.channel_sales_by_month,
        revenue.daily_sales_trend,
        revenue.territory_charges_cube,
        revenue.freight_allocation,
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
        history.demographics_history,
        history.demographics_as_of_request,
        care.wait_times_by_provider,
        care.medicine_spend,
        care.prescription_fill_rates,
        care.withdrawal_rates,
        care.care_episodes,
        care.frequent_medicine_sets,
        enrolment.provider_enrolment,
        enrolment.uncovered_requests,
        estimates.approx_distinct_customers,
        estimates.approx_wait_quantiles,
        segments.customer_segments,
        recommendations.product_recommendations,
        demand.demand_forecast,
        withdrawal.withdrawal_risk,
        waits.wait_time_model,
    )
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a report with its configured parameters, passing `target` if the report accepts it."""
    report = REPORTS[name]
    parameters = dict(warehouse.report_parameters.get(name, {}))
    if "target" in inspect.signature(report).parameters:
        parameters["target"] = warehouse.target
    return report(warehouse.spark, warehouse.source, **parameters)
