"""Helpers for building test DataFrames and inspecting query plans and output files."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, including adaptive execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_plans_by_id() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        java_executions = status_store.executionsList()
        executions = (
            java_executions.apply(index) for index in range(java_executions.size())
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    plans, plans_before = [], get_plans_by_id()
    yield plans
    plans += [
        plan
        for execution_id, plan in get_plans_by_id().items()
        if execution_id not in plans_before
    ]


def list_data_files(directory: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `directory` to its modification time."""
    files = Path(directory).rglob("*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}
