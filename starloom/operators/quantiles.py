"""Exact quantiles for groups with too many distinct values for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.amounts import safe_divide
from starloom.operators.joins import lookup
from starloom.operators.ordered import with_preceding_sum


def summarize_distribution(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Summarize `value_col` per group: `rows`, non-null `values`, `mean` and the named percentiles.

    The p-th percentile is the smallest value greater than or equal to at least p% of the group's
    non-null values. A histogram is built first, and its counts are accumulated across tasks.
    """
    histogram = rows.groupBy(*group_by, value_col).agg(
        F.count("*").alias("_rows"), F.count(value_col).alias("_values")
    )
    ranked = with_preceding_sum(
        histogram, group_by, [value_col], {"_below": F.col("_values")}
    )
    group_sizes = ranked.groupBy(*group_by).agg(F.sum("_values").alias("_size"))
    scaled_cumulative_count = (F.col("_below") + F.col("_values")) * 100
    total = F.sum(F.col(value_col).cast("double") * F.col("_values"))
    return (
        lookup(ranked, group_sizes, group_by, null_safe=True)
        .groupBy(*group_by)
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum("_values").alias("values"),
            safe_divide(total, F.sum("_values")).alias("mean"),
            *(
                F.min(
                    F.when(
                        scaled_cumulative_count >= F.col("_size") * percent,
                        F.col(value_col),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
