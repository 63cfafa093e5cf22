"""Streaming file sources and micro-batch scheduling."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.declared import SourceTable

logger = logging.getLogger(__name__)


def read_file_stream(
    spark: SparkSession,
    table: SourceTable,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in `path` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.columns)
    if files_per_batch is not None:
        reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a streaming job.

    `progress` is the checkpoint directory on shared storage. A job restarted with the same
    directory resumes where it stopped. `every` is the trigger interval, such as '1 minute'. By
    default, the job processes all available data and then stops.
    """

    progress: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch.

        `process_batch` must be idempotent, because a batch can be replayed after a failure.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df)
            logger.info("Stored batch %d of the stream at %s", batch_id, self.progress)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(run_batch)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )
