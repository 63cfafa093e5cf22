"""Tests for declared sources: lossless casts and schema validation errors."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from starloom.operators.layouts import SchemaError
from starloom.sources.declared import SourceTable
from starloom.sources.sales import open_sales_sources
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

OFFERS = SourceTable(
    "sales", "offers", "id bigint, cut decimal(19,4), day date, note string", ["note"]
)


def test_casts_compatible_types_and_allows_missing_optional_columns(spark):
    schema = "day timestamp_ntz, extra int, cut decimal(38,18), id smallint"
    conformed_df = OFFERS.fit(
        make_df(spark, schema, [(datetime(2024, 1, 2), 0, Decimal("0.25"), None)])
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("cut", "decimal(19,4)"),
        ("day", "date"),
    ]
    assert collect_sorted_rows(conformed_df) == [
        (None, Decimal("0.25"), date(2024, 1, 2))
    ]


def test_lossy_cast_fails_the_job(spark):
    df = make_df(
        spark, "id int, cut decimal(9,5), day date", [(1, Decimal("0.00001"), None)]
    )
    with pytest.raises(SparkRuntimeException, match=r"offers\.cut"):
        OFFERS.fit(df).collect()


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ("id bigint, day date", "offers lacks the column cut"),
        (
            "id string, cut decimal(19,4), day date",
            r"offers\.id must be bigint, not string",
        ),
        ("id bigint, cut double, day date", r"offers\.cut must be decimal"),
    ],
)
def test_schema_error_names_missing_or_mistyped_column(spark, columns, problem):
    with pytest.raises(SchemaError, match=problem):
        OFFERS.fit(make_df(spark, columns, []))


def test_source_tables_are_opened_lazily(spark):
    sales = open_sales_sources(
        spark, {"store": make_df(spark, "name string, businessentityid int", [])}
    )
    assert sales["store"].columns == ["businessentityid", "name"]
