"""Operational source table definitions for the sales warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.profiling import row_counts
from starloom.sources.declared import Source, Sources, SourceTable

_entity_table = partial(SourceTable, extract="businessentity", stacked=True)
_lookup_table = partial(SourceTable, extract="saleslookup", stacked=True)

ORDER_HEADERS = SourceTable(
    "sales",
    "salesorderheader",
    """salesorderid bigint, orderdate timestamp_ntz, duedate timestamp_ntz, shipdate timestamp_ntz,
    onlineorderflag boolean, customerid bigint, territoryid bigint, freight decimal(19,4),
    taxamt decimal(19,4), totaldue decimal(19,4), ordernote string, modifieddate timestamp_ntz""",
    optional=("ordernote", "modifieddate"),
)

ORDER_LINES = SourceTable(
    "sales",
    "salesorderdetail",
    """salesorderdetailid bigint, salesorderid bigint, productid bigint, specialofferid bigint,
    orderqty int, unitprice decimal(19,4), unitpricediscount decimal(19,4),
    carriertrackingnumber string, modifieddate timestamp_ntz""",
    optional=("carriertrackingnumber", "modifieddate"),
)

# Change log for order headers. Only read by the order changes stream.
ORDER_VERSIONS = SourceTable(
    "sales",
    "salesorderversion",
    """versionid bigint, salesorderid bigint, status string, orderdate timestamp_ntz,
    duedate timestamp_ntz, shipdate timestamp_ntz, onlineorderflag boolean, customerid bigint,
    territoryid bigint, freight decimal(19,4), taxamt decimal(19,4), totaldue decimal(19,4)""",
)

SALES_TABLES = (
    ORDER_HEADERS,
    ORDER_LINES,
    SourceTable(
        "sales",
        "customer",
        """customerid bigint, personid bigint, storeid bigint, territoryid bigint,
        accountnumber string, rowguid string, modifieddate timestamp_ntz""",
        optional=("accountnumber", "rowguid", "modifieddate"),
        extract="salescustomer",
    ),
    _entity_table("sales", "store", "businessentityid bigint, name string"),
    _lookup_table(
        "sales", "salesperson", "businessentityid bigint, territoryid bigint"
    ),
    _lookup_table(
        "sales",
        "specialoffer",
        """specialofferid bigint, description string, discountpct decimal(19,4), startdate date,
        enddate date, category string, type string, minqty int, maxqty int""",
    ),
    SourceTable(
        "sales",
        "specialofferproduct",
        "specialofferid bigint, productid bigint, modifieddate timestamp_ntz",
        optional=("modifieddate",),
    ),
    _lookup_table(
        "sales",
        "salesterritory",
        "territoryid bigint, name string, countryregioncode string, `group` string",
        extract_names={"groupname": "group"},
    ),
    _lookup_table(
        "sales",
        "currency",
        "currencycode string, name string, modifieddate timestamp_ntz",
    ),
    _lookup_table(
        "sales",
        "currencyrate",
        """currencyrateid bigint, currencyratedate timestamp_ntz, tocurrencycode string,
        averagerate decimal(19,4), modifieddate timestamp_ntz""",
    ),
    _entity_table(
        "person", "person", "businessentityid bigint, firstname string, lastname string"
    ),
    SourceTable(
        "person",
        "address",
        "addressid bigint, addressline1 string, city string, stateprovinceid bigint",
    ),
    SourceTable(
        "person", "businessentityaddress", "businessentityid bigint, addressid bigint"
    ),
    _lookup_table(
        "person",
        "stateprovince",
        "stateprovinceid bigint, countryregioncode string, territoryid bigint",
    ),
    _lookup_table("person", "countryregion", "countryregioncode string, name string"),
    SourceTable(
        "production",
        "product",
        """productid bigint, name string, color string, size string, productsubcategoryid bigint,
        listprice decimal(19,4), modifieddate timestamp_ntz""",
        optional=("modifieddate",),
    ),
    _lookup_table(
        "production",
        "subcategory",
        "productsubcategoryid bigint, name string, productcategoryid bigint",
        database_table="productsubcategory",
    ),
    _lookup_table(
        "production",
        "category",
        "productcategoryid bigint, name string",
        database_table="productcategory",
    ),
    _entity_table(
        "humanresources",
        "employee",
        "businessentityid bigint, jobtitle string, loginid string",
    ),
    _entity_table(
        "humanresources",
        "emp_history",
        "businessentityid bigint, departmentid bigint, startdate date, enddate date",
        optional=("startdate", "enddate"),
        database_table="employeedepartmenthistory",
    ),
    _lookup_table(
        "humanresources",
        "department",
        "departmentid bigint, name string, groupname string",
    ),
)


def open_sales_sources(spark: SparkSession, source: Source) -> Sources:
    """Open sales tables from an extract directory, a store, or DataFrames keyed by logical name."""
    return (
        source if isinstance(source, Sources) else Sources(spark, SALES_TABLES, source)
    )


def extract_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the schema of each sales source and return its row count, including duplicates."""
    sales = open_sales_sources(spark, source)
    sales.check(sales.keys())
    schema_names = F.create_map(
        *(
            F.lit(name)
            for table in SALES_TABLES
            for name in (table.name, table.schema_name)
        )
    )
    return row_counts(sales).select(
        schema_names[F.col("table_name")].alias("schema_name"), "*"
    )
