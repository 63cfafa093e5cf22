"""Tables derived only from order lines, regardless of order header or channel."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.grain import keep_first
from starloom.operators.keys import with_surrogate_key
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources


def dim_shipped_item(spark: SparkSession, source: Source) -> DataFrame:
    """Build a dimension with one row per tracking number, product and unit price.

    It is nearly as large as a fact table.
    """
    lines = open_sales_sources(spark, source)["salesorderdetail"]
    return with_surrogate_key(
        lines.select("carriertrackingnumber", "productid", "unitprice"), "row_key"
    )


def first_line_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest line per order and product, breaking ties by lowest line ID."""
    lines = open_sales_sources(spark, source)["salesorderdetail"]
    grain = ["salesorderid", "productid"]
    first_lines = keep_first(lines, grain, ["modifieddate", "salesorderdetailid"])
    return first_lines.select(*dict.fromkeys([*grain, *lines.columns]))
