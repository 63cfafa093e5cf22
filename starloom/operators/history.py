"""Operators on change records: SCD Type 2 versioning and as-of joins.

Neither requires a key's records to fit in one task, so a key may have any number of records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordered import with_preceding_value, with_preceding_sum


def build_scd2_versions(
    records: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a Type 2 slowly changing dimension from records that are unique by key and time.

    A record starts a version if it is the first for its key or changes any of `tracked_cols`. Adds
    `version`, `valid_from`, `valid_to` (the next version's start, or null) and `is_current`.
    """
    states = records.select(
        key,
        F.col(time_col).alias("valid_from"),
        F.struct(*tracked_cols).alias("_state"),
    )
    version_starts = (
        with_preceding_value(
            states, [key], ["valid_from"], {"_previous": F.col("_state")}
        )
        .filter(~F.col("_state").eqNullSafe(F.col("_previous")))
        .drop("_previous")
    )
    numbered = with_preceding_sum(
        version_starts, [key], ["valid_from"], {"_earlier": F.lit(1)}
    )
    version_ends = numbered.select(
        key, F.col("_earlier").alias("version"), F.col("valid_from").alias("valid_to")
    )
    return (
        numbered.withColumn("version", F.col("_earlier") + 1)
        .join(version_ends, [key, "version"], "left")
        .select(
            key,
            F.col("version").cast("int"),
            "_state.*",
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def join_as_of(
    events: DataFrame,
    records: DataFrame,
    keys: tuple[str, str],
    times: tuple[str, str],
    tie_break: str,
) -> DataFrame:
    """Join each event to the latest record with the same key at or before the event time.

    `keys` and `times` are (event column, record column) pairs; the other record columns are added.
    Ties on time are resolved by the highest `tie_break`. Events with no matching record, or with a
    null key or time, get nulls. Both inputs are unioned into one timeline, so an event is never
    paired with more than one record.
    """
    (event_key, record_key), (event_time, record_time) = keys, times
    value_cols = [
        name for name in records.columns if name not in (record_key, record_time)
    ]
    record_rows = records.dropna(subset=[record_key, record_time]).select(
        F.col(record_key).alias("_key"),
        F.col(record_time).alias("_time"),
        F.col(tie_break).alias("_tie"),
        F.struct(*value_cols).alias("_record"),
    )
    event_rows = events.select(
        F.col(event_key).alias("_key"),
        F.col(event_time).alias("_time"),
        F.struct(*events.columns).alias("_event"),
    )
    timeline = record_rows.unionByName(event_rows, allowMissingColumns=True)
    records_first = [
        F.asc_nulls_first("_time"),
        F.isnull("_record"),
        F.asc_nulls_first("_tie"),
    ]
    return (
        with_preceding_value(
            timeline, ["_key"], records_first, {"_in_force": F.col("_record")}
        )
        .filter(F.isnull("_record"))
        .select("_event.*", "_in_force.*")
    )
