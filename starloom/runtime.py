"""Spark session configuration, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates several hundred classes, which streaming reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE compares these thresholds with runtime sizes, so they can exceed those used for estimates.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the member count, so store it on disk, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session configured with `settings`, using library defaults for unset options."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("starloom").config(map=options).getOrCreate()
    current_conf = spark.conf.getAll
    for name, value in SQL_DEFAULTS.items():
        if name not in current_conf:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is shared by all executors.

    On a cluster, `spark.checkpoint.dir` must be set. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def get_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def get_file_system(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a location accessible to Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new subdirectory of the shared directory and delete it on exit."""
    temp_dir = get_scratch_dir(spark, "temporary")
    fs, path = get_file_system(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes DataFrames as Parquet tables, which are deleted on exit.

    Unlike a checkpoint, a table supports pruning and has accurate size statistics. A checkpoint
    inherits its plan's size estimate, whose digit count grows exponentially in iterative joins.
    """
    with temporary_folder(spark) as temp_dir:

        def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
            table_path = f"{temp_dir}/{uuid.uuid4().hex}"
            rows.write.partitionBy(*partition_by).parquet(table_path)
            return spark.read.schema(rows.schema).parquet(table_path)

        yield materialize


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently so that small jobs don't leave the cluster idle.

    All steps run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
