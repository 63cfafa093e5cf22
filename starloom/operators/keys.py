"""Surrogate key generation and lookup by natural key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import JoinKeys, normalize_join_keys, lookup
from starloom.operators.ordered import number_rows


def with_surrogate_key(
    rows: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Build a dimension by deduplicating rows and prepending a surrogate `key` numbered 1..N.

    Keys are assigned in ascending order of `order_by` and then all other columns, nulls last, so
    they are deterministic. An existing `key` column is replaced.
    """
    return number_rows(rows.drop(key).distinct(), key, order_by)


def with_serial_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Number all rows, including duplicates, starting after the highest `key` in `existing`."""
    return number_rows(
        rows,
        key,
        order_by,
        first=1 if existing is None else get_next_key(existing, key),
    )


def get_next_key(existing: DataFrame, key: str) -> int:
    """Return the highest existing key plus one, or 1 if there is none."""
    return (existing.agg(F.max(key)).first()[0] or 0) + 1


def build_key_map(
    dimension: DataFrame,
    key: str,
    natural_key: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Map each natural key to its lowest surrogate key and that row's `carry` columns."""
    carry_aggs = (F.min_by(name, key).alias(name) for name in carry)
    return dimension.groupBy(*natural_key).agg(F.min(key).alias(key), *carry_aggs)


def lookup_key(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    on: JoinKeys,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the lowest matching surrogate key, or null, to each fact, preserving the row count."""
    return lookup(
        facts,
        build_key_map(dimension, key, list(normalize_join_keys(on).values()), carry),
        on,
    )
