"""Tests for the sales star schema's business rules on a few orders. All names are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from starloom.sales.dimensions import dim_customer, dim_employee, dim_reseller
from starloom.sales.facts import fact_internet_sales, fact_reseller_sales
from starloom.sales.natural_star import fact_internet_natural, build_natural_dimensions
from tests.support.compare import collect_sorted_rows
from tests.support.odd_extracts import write_extracts

DAY = datetime(2024, 1, 6, 10)


def table(columns, *rows, **constants):
    return [dict(zip(columns.split(), row, strict=True), **constants) for row in rows]


@pytest.fixture(scope="module")
def shop(samples, tmp_path_factory):
    orders = table(
        "salesorderid onlineorderflag customerid territoryid",
        (1, True, 1, 1),
        (2, True, 3, 1),
        (3, False, 3, 1),
        (4, False, 2, None),
        (5, False, 2, 2),
        (6, False, 1, 1),
        (7, None, 2, 1),
        orderdate=DAY,
        duedate=DAY,
        freight=Decimal(30),
    )
    lines = [
        (10, 1, 5),
        (10, 1, 5),
        (11, 1, 6),
        *((order * 10, order, 5) for order in range(2, 9)),
    ]
    rows = {
        "salesorderheader": orders,
        "salesorderdetail": table(
            "salesorderdetailid salesorderid productid", *lines, specialofferid=2
        ),
        "salescustomer": table(
            "customerid personid storeid",
            (1, 100, None),
            (2, 101, 200),
            (3, None, 200),
            territoryid=1,
        ),
        "businessentity": [
            *table("businessentityid", (7,), (8,), (9,), source_table="employee"),
            *table(
                "departmentid",
                (1,),
                (2,),
                (1,),
                businessentityid=7,
                source_table="emp_history",
            ),
        ],
        "businessentityaddress": table("addressid", (1,), (2,), businessentityid=100),
        "address": table(
            "addressid addressline1", (1, "Pier 2"), (2, "Hill 1"), stateprovinceid=4
        ),
        "product": table("productid", (5,)),
        "specialofferproduct": table("specialofferid", (1,), (2,), productid=5),
        "saleslookup": [
            *table("territoryid", (1,), (2,), source_table="salesterritory"),
            *table("stateprovinceid territoryid", (4, 2), source_table="stateprovince"),
            *table(
                "businessentityid territoryid",
                (9, 1),
                (7, 1),
                (8, None),
                source_table="salesperson",
            ),
            *table(
                "specialofferid",
                (1,),
                (2,),
                enddate=DAY.replace(year=2020),
                source_table="specialoffer",
            ),
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("shop"), samples / "sf0.001", rows)


@pytest.fixture(scope="module")
def online(spark, shop):
    return {
        line.salesorderdetailid: line
        for line in fact_internet_sales(spark, shop).collect()
    }


@pytest.fixture(scope="module")
def offline(spark, shop):
    return {
        line.salesorderdetailid: line
        for line in fact_reseller_sales(spark, shop).collect()
    }


def test_facts_exclude_lines_missing_order_channel_or_store(online, offline):
    assert (set(online), set(offline)) == ({10, 11, 20}, {30, 40, 50})


def test_dim_customer_has_one_row_per_address_with_address_territory(
    spark, shop, online
):
    customers = dim_customer(spark, shop).select(
        "customer_key", "addressline1", "territoryid"
    )
    assert collect_sorted_rows(customers) == [(1, "Hill 1", 2), (2, "Pier 2", 2)]
    assert online[10].customer_key == 1


def test_unmatched_lookup_yields_null_key(online):
    assert online[20].customer_key is None
    assert (online[11].product_key, online[11].promotion_key) == (None, None)


def test_expired_offer_still_resolves_to_promotion_key(online):
    assert online[10].promotion_key == 2


def test_order_amounts_are_repeated_in_full_on_each_line(online):
    assert online[10].freight == online[11].freight == 30


def test_unshipped_order_has_null_ship_date_key(online):
    assert (online[10].orderdatekey, online[10].shipdatekey) == (20240106, None)


def test_reseller_sales_reference_first_account_of_store(spark, shop, offline):
    resellers = dim_reseller(spark, shop).select(
        "reseller_key", "customerid", "businessentityid"
    )
    assert collect_sorted_rows(resellers) == [(1, 2, 101), (2, 3, None)]
    assert offline[30].reseller_key == 1


def test_sales_reference_first_salesperson_by_null_safe_territory_match(
    spark, shop, offline
):
    employees = dict(
        dim_employee(spark, shop).select("employee_key", "employeekey").collect()
    )
    assert [employees.get(offline[line].employee_key) for line in (30, 40, 50)] == [
        7,
        8,
        None,
    ]
    assert offline[40].territory_key is None


def test_returning_to_department_adds_row_only_in_natural_key_dimension(spark, shop):
    assert dim_employee(spark, shop).filter("employeekey = 7").count() == 2
    assert (
        build_natural_dimensions(spark, shop)["dimemployee"]
        .filter("employeekey = 7")
        .count()
        == 3
    )


def test_natural_key_fact_fans_out_on_duplicates_addresses_and_offers(spark, shop):
    lines = fact_internet_natural(spark, shop).filter(
        "salesorderid = 1 AND productid = 5"
    )
    assert lines.count() == 2 * 2 * 2
