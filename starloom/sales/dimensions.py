"""The seven conformed dimensions shared by both sales fact tables.

A dimension's grain may be finer than the natural key used for fact lookups: there is one row per
customer address, per current or past employee department, and per store account. Facts always
reference the row with the lowest surrogate key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.calendars import build_date_dimension
from starloom.operators.grain import keep_first
from starloom.operators.joins import join_bridge
from starloom.operators.keys import lookup_key, with_surrogate_key
from starloom.runtime import run_concurrently
from starloom.sources.declared import Source, Tables
from starloom.sources.sales import open_sales_sources

DATE_TABLE = "dimdate"
DATE_ROLES = {"order": "orderdate", "due": "duedate", "ship": "shipdate"}


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built, assigned surrogate keys and looked up by facts."""

    table: str
    key: str
    natural_key: Sequence[str]
    sources: Sequence[str]
    rows: Callable[[Tables], DataFrame]
    order_by: Sequence[str] = ()

    def build(self, spark: SparkSession, source: Source) -> DataFrame:
        """Build the deduplicated dimension with dense, deterministic surrogate keys."""
        sales = open_sales_sources(spark, source)
        sales.check(self.sources)
        return with_surrogate_key(self.rows(sales), self.key, self.order_by)

    def first_rows(self, sales: Tables) -> DataFrame:
        """Return the row facts reference for each natural key, without assigning surrogate keys."""
        df = self.rows(sales)
        order_by = [
            name
            for name in (*self.order_by, *df.columns)
            if name not in self.natural_key
        ]
        return keep_first(df, self.natural_key, order_by)

    def add_key(self, facts: DataFrame, dimensions: Tables) -> DataFrame:
        """Add this dimension's surrogate key to `facts` by looking up the natural key."""
        return lookup_key(facts, dimensions[self.table], self.key, self.natural_key)


def with_addresses(customers: DataFrame, bridge: DataFrame, sales: Tables) -> DataFrame:
    """Return one row per customer and linked address, with the state and the person's name."""
    accounts = customers.select(
        "customerid", F.col("personid").alias("businessentityid")
    )
    has_person = F.isnotnull("businessentityid")
    # Spark only splits a skewed key when the join has its own shuffle, so the two joins on the
    # person ID are not consecutive. Accounts with a null person ID bypass all joins.
    return (
        join_bridge(accounts.filter(has_person), bridge, ["businessentityid"])
        .join(sales["address"], "addressid", "left")
        .join(sales["stateprovince"], "stateprovinceid", "left")
        .join(sales["person"], "businessentityid", "left")
        .unionByName(accounts.filter(~has_person), allowMissingColumns=True)
    )


def customer_rows(sales: Tables) -> DataFrame:
    """Return one row per non-store customer and address.

    The territory comes from the address, not the account.
    """
    individuals = sales["customer"].filter(F.isnull("storeid"))
    return with_addresses(
        individuals, sales["businessentityaddress"].distinct(), sales
    ).select(
        "customerid",
        "firstname",
        "lastname",
        "addressline1",
        "city",
        "stateprovinceid",
        "countryregioncode",
        "territoryid",
    )


def reseller_rows(sales: Tables) -> DataFrame:
    """Return store customers. `businessentityid` is the account's contact person, not the store."""
    stores = sales["store"].withColumnRenamed("businessentityid", "storeid")
    return (
        sales["customer"]
        .filter(F.isnotnull("storeid"))
        .join(stores, "storeid", "left")
        .select(
            "customerid", "storeid", "name", F.col("personid").alias("businessentityid")
        )
    )


def employee_rows(sales: Tables, every_stay: bool = False) -> DataFrame:
    """Return one row per employee and current or past department.

    If `every_stay` is set, repeat assignments to the same department are not deduplicated.
    """
    history = sales["emp_history"].select("businessentityid", "departmentid")
    return (
        sales["employee"]
        .join(sales["salesperson"], "businessentityid", "left")
        .join(sales["person"], "businessentityid", "left")
        .join(history if every_stay else history.distinct(), "businessentityid", "left")
        .join(sales["department"], "departmentid", "left")
        .select(
            F.col("businessentityid").alias("employeekey"),
            "jobtitle",
            "loginid",
            "departmentid",
            F.col("name").alias("departmentname"),
            "groupname",
            "territoryid",
            "firstname",
            "lastname",
        )
    )


def product_rows(sales: Tables) -> DataFrame:
    """Return products with their subcategory and category, if any."""
    subcategories = sales["subcategory"].withColumnRenamed(
        "name", "productsubcategoryname"
    )
    categories = sales["category"].withColumnRenamed("name", "productcategoryname")
    hierarchy = subcategories.join(categories, "productcategoryid", "left")
    return (
        sales["product"]
        .join(hierarchy, "productsubcategoryid", "left")
        .select(
            "productid",
            "name",
            "color",
            "size",
            "productsubcategoryid",
            "productsubcategoryname",
            "productcategoryid",
            "productcategoryname",
            "listprice",
        )
    )


def promotion_rows(sales: Tables) -> DataFrame:
    """Return one row per offer and eligible product. An offer without products keeps one row."""
    offer_products = (
        sales["specialofferproduct"].select("specialofferid", "productid").distinct()
    )
    return join_bridge(
        sales["specialoffer"], offer_products, ["specialofferid"]
    ).select(
        "specialofferid",
        "description",
        "discountpct",
        "startdate",
        "enddate",
        "productid",
        "category",
        "type",
        "minqty",
        "maxqty",
    )


def territory_rows(sales: Tables) -> DataFrame:
    """Return all sales territories, including those without orders."""
    return sales["salesterritory"].select(
        "territoryid", "name", "countryregioncode", "group"
    )


CUSTOMER = Dimension(
    "dimcustomer",
    "customer_key",
    natural_key=("customerid",),
    sources=("customer", "person", "businessentityaddress", "address", "stateprovince"),
    rows=customer_rows,
)
RESELLER = Dimension(
    "dimreseller",
    "reseller_key",
    natural_key=("storeid",),
    sources=("customer", "store"),
    rows=reseller_rows,
)
EMPLOYEE = Dimension(
    "dimemployee",
    "employee_key",
    natural_key=("employeekey",),
    sources=("employee", "emp_history", "department", "salesperson", "person"),
    rows=employee_rows,
)
PRODUCT = Dimension(
    "dimproduct",
    "product_key",
    natural_key=("productid",),
    sources=("product", "subcategory", "category"),
    rows=product_rows,
)
PROMOTION = Dimension(
    "dimpromotion",
    "promotion_key",
    natural_key=("specialofferid", "productid"),
    sources=("specialoffer", "specialofferproduct"),
    rows=promotion_rows,
    order_by=("specialofferid", "productid"),
)
TERRITORY = Dimension(
    "dimsalesterritory",
    "territory_key",
    natural_key=("territoryid",),
    sources=("salesterritory",),
    rows=territory_rows,
)

KEYED_DIMENSIONS = (CUSTOMER, RESELLER, EMPLOYEE, PRODUCT, PROMOTION, TERRITORY)
KEYED_TABLES = tuple(dimension.table for dimension in KEYED_DIMENSIONS)
DIMENSION_TABLES = (DATE_TABLE, *KEYED_TABLES)


def build_dimensions(
    spark: SparkSession,
    source: Source,
    dimensions: Sequence[Dimension] = KEYED_DIMENSIONS,
) -> dict[str, DataFrame]:
    """Build dimensions with surrogate keys concurrently and return them by table name."""
    sales = open_sales_sources(spark, source)
    build_steps = {dim.table: partial(dim.build, spark, sales) for dim in dimensions}
    return run_concurrently(spark, build_steps)


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension from distinct order, due and ship timestamps, in time order."""
    orders = open_sales_sources(spark, source)["salesorderheader"]
    return build_date_dimension(orders, list(DATE_ROLES.values())).orderBy("date")


def dim_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer dimension: internet customers with their names and addresses."""
    return CUSTOMER.build(spark, source)


def dim_reseller(spark: SparkSession, source: Source) -> DataFrame:
    """Build the reseller dimension: store customer accounts with the store name."""
    return RESELLER.build(spark, source)


def dim_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Build the employee dimension with department history. `employeekey` is the natural key."""
    return EMPLOYEE.build(spark, source)


def dim_product(spark: SparkSession, source: Source) -> DataFrame:
    """Build the product dimension by denormalizing products, subcategories and categories."""
    return PRODUCT.build(spark, source)


def dim_promotion(spark: SparkSession, source: Source) -> DataFrame:
    """Build the promotion dimension: current and expired special offers by eligible product."""
    return PROMOTION.build(spark, source)


def dim_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Build the territory dimension: sales territories with their country and group."""
    return TERRITORY.build(spark, source)
