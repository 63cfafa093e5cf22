"""Tests for table schemas and constraint validation."""

from datetime import date

import pytest

from starloom.operators.constraints import (
    ConstraintError,
    ForeignKey,
    KeyConstraint,
    build_key_report,
    build_orphan_report,
)
from starloom.operators.layouts import (
    TableSchema,
    SchemaError,
    conform,
    enforce_layouts,
    screen,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

SHOPS = TableSchema("shops", "shop bigint, town string", required=("town",))
SALES = TableSchema("sales", "sale bigint, shop bigint", parents={"shop": "shops"})


def test_null_and_duplicate_keys_are_counted_separately(spark):
    df = make_df(
        spark, "a int, b string", [(1, "")] * 3 + [(1, " "), (1, None), (1, None)]
    )
    report_df = build_key_report(
        {"t": df},
        [KeyConstraint("t", ["a", "b"]), KeyConstraint("t", ["a"], unique=False)],
    )
    assert collect_sorted_rows(report_df) == [
        ("t", "not_null", "a", 6, 0, 0, 0, True),
        ("t", "primary_key", "a,b", 6, 2, 1, 2, False),
    ]


def test_null_foreign_key_is_not_reported_as_orphan(spark):
    tables = {
        "child": make_df(spark, "parent int", [(1,), (99,), (99,), (None,)]),
        "parent": make_df(spark, "id bigint", [(1,), (1,), (None,)]),
    }
    report_df = build_orphan_report(
        tables, [ForeignKey("child", "parent", "parent", "id")]
    )
    assert collect_sorted_rows(report_df) == [("child", "parent", "99", 2)]


def test_each_foreign_key_is_checked_against_its_referenced_table(spark):
    staff_df = make_df(
        spark, "id int, boss int, desk string", [(1, 1, "1"), (2, 1, "a"), (3, 7, "A")]
    )
    tables = {"staff": staff_df, "desks": make_df(spark, "id string", [("a",), ("7",)])}
    foreign_keys = [
        ForeignKey("staff", "boss", "staff", "id"),
        ForeignKey("staff", "desk", "desks", "id"),
    ]
    assert collect_sorted_rows(build_orphan_report(tables, foreign_keys)) == [
        ("staff", "boss", "7", 1),
        ("staff", "desk", "1", 1),
        ("staff", "desk", "A", 1),
    ]


@pytest.mark.parametrize(
    ("shops", "sales", "problem"),
    [
        ([(1, "a"), (1, "b")], [], r"primary_key on shops \(shop\)"),
        ([(1, None)], [], r"not_null on shops \(town\)"),
        (
            [(1, "a")],
            [(1, 1), (2, 7), (3, 7)],
            r"foreign_key on sales \(shop\) fails for 2 rows",
        ),
    ],
)
def test_error_message_names_violated_constraint(spark, shops, sales, problem):
    tables = {
        "shops": make_df(spark, SHOPS.columns, shops),
        "sales": make_df(spark, SALES.columns, sales),
    }
    with pytest.raises(ConstraintError, match=problem):
        enforce_layouts(tables, [SHOPS, SALES])


def test_conform_reorders_and_casts_columns_and_adds_load_date(spark):
    schema = TableSchema("t", "id bigint, saved date, n string")
    load_date = date(2030, 1, 2)
    conformed_df = conform(
        make_df(spark, "n int, extra int, id int", [(5, 0, 1)]), schema, load_date
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("saved", "date"), ("n", "string")]
    assert collect_sorted_rows(conformed_df) == [(1, load_date, "5")]


@pytest.mark.parametrize("fit", [conform, screen])
def test_missing_declared_column_raises_schema_error(spark, fit):
    with pytest.raises(SchemaError, match="shops lacks the column town"):
        fit(make_df(spark, "shop bigint", []), SHOPS)
