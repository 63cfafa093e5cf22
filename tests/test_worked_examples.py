"""Check reports on small synthetic datasets against hand-calculated results."""

from collections import ChainMap
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starloom.models.demand import demand_forecast
from starloom.quality.profiles import duplicate_addresses, line_arrival_delays
from starloom.reports.care import prescription_fill_rates
from starloom.reports.enrolment import provider_enrolment, uncovered_requests
from starloom.reports.staff import department_headcount
from starloom.sales.order_fact import fact_sales_orders
from starloom.sources.care import open_care_sources
from starloom.sources.sales import open_sales_sources
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


@pytest.fixture
def sources(spark, empty):
    """Return a source factory taking `table=[column_names, *rows]`. Omitted tables are empty."""
    empty_sources = ChainMap(
        dict(open_sales_sources(spark, empty)), dict(open_care_sources(spark, empty))
    )

    def make_table(schema: StructType, column_names: str, *rows):
        records = (dict(zip(column_names.split(), row, strict=True)) for row in rows)
        return make_df(
            spark, schema.toDDL(), (list(map(row.get, schema.names)) for row in records)
        )

    return lambda **overrides: empty_sources.new_child(
        {
            name: make_table(empty_sources[name].schema, *rows)
            for name, rows in overrides.items()
        }
    )


def day(month, day_of_month=1):
    return date(2024, month, day_of_month)


def make_timestamp(month, day_of_month=1):
    return datetime(2024, month, day_of_month)


def test_headcount_includes_departure_after_last_hire(spark, sources):
    assignments = [
        "businessentityid departmentid startdate enddate",
        (1, 7, day(1, 20), day(4, 2)),
        (2, 7, day(2), None),
    ]
    assert collect_sorted_rows(
        department_headcount(spark, sources(emp_history=assignments))
    ) == [
        (7, 202401, 1, 1, 0),
        (7, 202402, 2, 1, 0),
        (7, 202403, 2, 0, 0),
        (7, 202404, 2, 0, 1),
    ]


MEMBERS = [
    "id_registro numero_identificacion actualizado id_ips fecha_retiro",
    (1, "ann", make_timestamp(1, 10), "north", None),
    (2, "bob", make_timestamp(1, 12), "north", None),
    (3, "ann", make_timestamp(3, 5), "south", None),
    (4, "bob", make_timestamp(4, 9), "north", day(4, 9)),
]


def test_enrolment_has_no_missing_months(spark, sources):
    assert collect_sorted_rows(
        provider_enrolment(spark, sources(afiliado=MEMBERS))
    ) == [
        ("north", 202401, 2, 0, 2),
        ("north", 202402, 0, 0, 2),
        ("north", 202403, 0, 1, 1),
        ("north", 202404, 0, 1, 0),
        ("south", 202403, 1, 0, 1),
        ("south", 202404, 0, 0, 1),
    ]


def test_uncovered_requests_distinguishes_missing_coverage_from_placeholder_dates(
    spark, sources
):
    requests = [
        "codigo_servicio id_usuario fecha_solicitud servicio_pos",
        ("early", "ann", make_timestamp(1, 9), 5),
        ("first day", "ann", make_timestamp(1, 10), 5),
        ("last day", "bob", make_timestamp(4, 9), 5),
        ("late", "bob", make_timestamp(4, 10), 6),
        ("placeholder", "ann", datetime(1970, 1, 1), 5),
    ]
    care_sources = sources(
        afiliado=MEMBERS, atencion=requests, servicio=["id_servicio_pos costo", (5, 30)]
    )
    assert collect_sorted_rows(uncovered_requests(spark, care_sources)) == [
        ("early", "ann", day(1, 9), "no_record", 30),
        ("late", "bob", day(4, 10), "withdrawn", None),
        ("placeholder", "ann", date(1970, 1, 1), "undated", 30),
    ]


def test_fill_rates_deduplicate_requests_and_ignore_negative_delays(spark, sources):
    duplicate_request = ("a", make_timestamp(1, 10), [(8, day(1, 14)), (9, None)])
    requests = [
        "codigo_servicio fecha_atencion entregas",
        *(
            duplicate_request,
            duplicate_request,
            ("b", make_timestamp(2, 10), [(8, day(2, 1)), (8, None), (8, day(2, 12))]),
        ),
    ]
    assert collect_sorted_rows(
        prescription_fill_rates(spark, sources(atencion=requests))
    ) == [
        (2024, 8, 4, 3, 0.75, 3.0),
        (2024, 9, 1, 0, 0.0, None),
    ]


def test_duplicate_addresses_match_within_state_ignoring_case_and_whitespace(
    spark, sources
):
    addresses = [
        "addressid addressline1 city stateprovinceid",
        (4, "1 Elm  Road", "Ayr", 1),
        (2, " 1 ELM\u00a0road", "ayr ", 1),
        (3, "1 Elm Road", "Ayr", 2),
    ]
    assert collect_sorted_rows(
        duplicate_addresses(spark, sources(address=addresses))
    ) == [(2, 2, 2), (4, 2, 2)]


ORDERS = {
    "salesorderheader": [
        "salesorderid orderdate modifieddate onlineorderflag customerid freight",
        (1, make_timestamp(1, 30), make_timestamp(1, 31), True, 20, Decimal(5)),
        (2, make_timestamp(3, 1), make_timestamp(3, 1), False, 21, Decimal(7)),
        (3, make_timestamp(3, 2), make_timestamp(3, 2), True, 20, Decimal(9)),
    ],
    "salesorderdetail": [
        "salesorderdetailid salesorderid modifieddate orderqty unitprice unitpricediscount",
        (10, 1, make_timestamp(1, 30), 2, Decimal(10), Decimal(0)),
        *[(11, 1, make_timestamp(2, 4), 1, Decimal(8), Decimal("0.25"))] * 2,
        (12, 2, make_timestamp(3, 3), 4, Decimal(1), Decimal(0)),
    ],
    "customer": ["customerid storeid", (20, None), (21, 90)],
}


def test_arrival_delays_are_grouped_by_order_month(spark, sources):
    assert collect_sorted_rows(line_arrival_delays(spark, sources(**ORDERS))) == [
        (202401, 2, 1, 1, 5, 5),
        (202403, 1, 0, 0, 2, 2),
    ]


def test_order_fact_aggregates_lines_to_one_row_per_order(spark, sources):
    orders_df = fact_sales_orders(spark, sources(**ORDERS))
    columns = "salesorderid channel customer_key reseller_key lines units revenue freight".split()
    assert collect_sorted_rows(orders_df.select(columns)) == [
        (1, "internet", 1, None, 2, 3, 26, 5),
        (2, "reseller", None, 1, 1, 4, 4, 7),
    ]


@pytest.mark.parametrize(
    "days_back",
    [range(1, 2), range(1, 11), range(1, 200), [*range(1, 62), *range(93, 400)]],
    ids=["one day", "ten days", "half a year", "an empty July"],
)
def test_forecasts_constant_demand_regardless_of_history_length_or_gaps(
    spark, sources, days_back
):
    orders = [(make_timestamp(10) - timedelta(offset), 3) for offset in days_back] * 20
    forecast_df = demand_forecast(
        spark, sources(salesorderheader=["orderdate territoryid", *orders])
    )
    assert [row.forecast_orders for row in forecast_df.collect()] == pytest.approx(
        [20] * 92, rel=0.02
    )
