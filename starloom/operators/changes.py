"""Snapshot-based change data capture (CDC) for sources and targets without a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detect_row_changes(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots on the columns of `new_df`. Keys must be unique and non-null in both.

    Returns the changed rows with their new values, or their old values if they were deleted.
    `change` is 'inserted', 'deleted' or 'updated'. For updates, `changed_columns` is a
    comma-separated list of the columns that differ. Comparisons are null-safe.
    """
    value_cols = [name for name in new_df.columns if name not in key_cols]
    before, after = F.col("_before"), F.col("_after")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(before != after, "updated")
    )
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    )
    return (
        old_df.select(*key_cols, F.struct(*value_cols).alias("_before"))
        .join(
            new_df.select(*key_cols, F.struct(*value_cols).alias("_after")),
            list(key_cols),
            "full",
        )
        .select(
            *key_cols,
            *(F.coalesce(after, before)[name].alias(name) for name in value_cols),
            change_type.alias("change"),
            F.when(change_type == "updated", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
        .filter(F.isnotnull("change"))
    )
