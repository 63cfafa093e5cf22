"""DataFrame helpers: size-limited Arrow batches, scratch tables and collision-free columns."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import lengths_to_offsets, get_run_offsets
from starloom.runtime import get_scratch_dir, temporary_folder

Columns = Mapping[str, object]
Materialiser = Callable[[DataFrame], DataFrame]
Schema = StructType | str

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_table_builder(schema: Schema) -> Callable[[Columns], pa.Table]:
    """Return a function that builds a table from named Arrow arrays, NumPy arrays or lists."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_array(values: object, data_type: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
        return values.cast(data_type) if is_arrow else pa.array(values, data_type)

    def build_table(columns: Columns) -> pa.Table:
        return pa.table(
            [to_array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
        )

    return build_table


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches whose `sized_by` column holds at most `batch_bytes` plus one row.

    By default Spark sends much larger batches and holds several copies of them off-heap, so this
    also lowers the session's Arrow batch size limit, unless it has been set explicitly.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * batch_bytes)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = lengths_to_offsets(
                _get_row_byte_sizes(batch[sized_by]).fill_null(0).to_numpy()
            )[:-1]
            for start, end in pairwise(get_run_offsets(starts // batch_bytes)):
                yield from build_table(func(batch[start:end])).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that groups are small."""
    build_table = make_table_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` as compressed Parquet in the shared scratch directory and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    return _written(df, get_scratch_dir(df.sparkSession, "corpus"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _written(df, f"{temp_dir}/{uuid.uuid4().hex}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_id_sort_key() -> Column:
    """Return a sort key that orders rows by `doc_id`, nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias(
        "id_rank"
    )


def row_as_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("whole_row")


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 8 << 20).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _get_row_byte_sizes(column: pa.Array) -> pa.Array:
    if pa.types.is_list(column.type):
        return pc.multiply(column.value_lengths(), column.type.value_type.byte_width)
    return pc.binary_length(column)
