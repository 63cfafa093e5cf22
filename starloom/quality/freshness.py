"""Freshness checks that compare the stored sales facts with their sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key_to_month_key
from starloom.operators.changes import detect_row_changes
from starloom.operators.joins import union_all
from starloom.sales.dimensions import KEYED_TABLES
from starloom.sales.facts import FACT_TABLES, FACTS, SalesFact
from starloom.sales.orders import LINE_ID, distinct_lines
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources
from starloom.sources.stores import Target, open_target


def stale_fact_lines(spark: SparkSession, source: Source, target: Target) -> DataFrame:
    """Count, per fact and order month, the lines that rebuilding the stored facts would change.

    'inserted' lines need an incremental load, 'updated' lines a correction of `changed_columns`,
    and 'deleted' lines a refresh. Nothing is written, and up-to-date facts produce no rows.
    """
    sales = open_sales_sources(spark, source)
    store = open_target(spark, target)
    stored_tables = store.read_all([*FACT_TABLES, *KEYED_TABLES])
    lines = distinct_lines(sales)

    def count_stale_lines(fact: SalesFact) -> DataFrame:
        return (
            detect_row_changes(
                stored_tables[fact.table],
                fact.keyed_lines(lines, sales, stored_tables),
                [LINE_ID],
            )
            .groupBy(
                date_key_to_month_key("orderdatekey").alias("month"),
                "change",
                "changed_columns",
            )
            .agg(F.count("*").alias("lines"))
            .select(F.lit(fact.table).alias("table_name"), "*")
        )

    return union_all(map(count_stale_lines, FACTS))
