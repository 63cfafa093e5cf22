"""Publish the sales warehouse as versioned releases, so that readers never see a partial refresh.

An in-place refresh temporarily exposes new dimension keys alongside old facts. A release is
instead built in its own directory, and is published only once it is complete and verified.
Earlier releases are left unchanged for active readers and for rollback.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.sales_audit import verify_warehouse, warehouse_checksums
from starloom.plans.sales_refresh import full_refresh
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.declared import Source
from starloom.sources.stores import (
    MissingTableError,
    ParquetStore,
    Target,
    open_parquet_target,
)

RELEASES = "releases"


def publish_release(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build, verify and publish the next release in the `target` directory.

    Returns the manifest appended to the `releases` table: each table's row count and key
    checksum. A failed run publishes nothing, and the next run reuses its release number.
    """
    root_store = open_parquet_target(spark, target)
    release_number = _get_latest_release_number(root_store) + 1
    release_store = _open_release(root_store, release_number)
    full_refresh(spark, source, release_store)
    audits = {
        "verified": partial(verify_warehouse, release_store),
        "checksums": lambda: checkpoint(warehouse_checksums(release_store)),
    }
    checksums = run_concurrently(spark, audits)["checksums"]
    # Write all nine rows to a single file so that they become visible atomically.
    manifest = checksums.select(
        F.lit(release_number).alias("release_number"), "*"
    ).coalesce(1)
    root_store.write(RELEASES, manifest, "append")
    return manifest


def open_current_release(spark: SparkSession, target: Target) -> ParquetStore:
    """Open the store of the latest published release."""
    root_store = open_parquet_target(spark, target)
    if not root_store.exists(RELEASES):
        raise MissingTableError(f"No release has been published in {root_store.root}")
    return _open_release(root_store, _get_latest_release_number(root_store))


def _get_latest_release_number(root_store: ParquetStore) -> int:
    if not root_store.exists(RELEASES):
        return 0
    return root_store.read(RELEASES).agg(F.max("release_number")).first()[0]


def _open_release(root_store: ParquetStore, release_number: int) -> ParquetStore:
    return ParquetStore(
        root_store.spark, root_store.path(f"release_{release_number:06}")
    )
