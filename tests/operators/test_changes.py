"""Tests for change detection between two table snapshots."""

from starloom.operators.changes import detect_row_changes
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

SCHEMA = "id int, town string, size int"


def test_classifies_changes_with_null_safe_comparison(spark):
    old_df = make_df(
        spark, SCHEMA, [(1, None, None), (2, "a", 1), (3, None, 1), (4, None, None)]
    )
    new_df = make_df(
        spark, SCHEMA, [(1, None, None), (2, None, 2), (3, "", 1), (5, None, None)]
    )
    assert collect_sorted_rows(detect_row_changes(old_df, new_df, ["id"])) == [
        (2, None, 2, "updated", "town,size"),
        (3, "", 1, "updated", "town"),
        (4, None, None, "deleted", None),
        (5, None, None, "inserted", None),
    ]


def test_deleted_row_keeps_old_values_and_extra_old_columns_are_ignored(spark):
    old_df = make_df(spark, f"{SCHEMA}, loaded int", [(1, "a", 1, 7), (2, "b", 2, 7)])
    new_df = make_df(spark, SCHEMA, [(2, "b", 2)])
    assert collect_sorted_rows(detect_row_changes(old_df, new_df, ["id"])) == [
        (1, "a", 1, "deleted", None)
    ]
