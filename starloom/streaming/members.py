"""Maintain the latest record for each member from a stream of out-of-order changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.care.records import MEMBER_ID, RECORD_ORDER, filter_identified_records
from starloom.runtime import cached
from starloom.sources.merging import upsert
from starloom.sources.stores import TableStore, open_parquet_target
from starloom.streaming.feeds import Schedule

MEMBER_STATUS = "member_status"
BUCKET = "member_bucket"

_STATUS_COLUMNS = ("id_ips", "tipo_usuario", "fecha_retiro")


def stream_current_members(
    records: DataFrame, store: TableStore, schedule: Schedule, buckets: int = 64
) -> StreamingQuery:
    """Upsert each member's latest record, first update time and record count into `member_status`.

    The latest record is a running maximum, so a late-arriving older record never replaces it. The
    streaming state holds one small row per member, and the table is current after every batch.

    The table is hash-partitioned by member ID into `buckets` partitions, and each batch rewrites
    only the affected ones. `buckets` must not change for the lifetime of the table.
    """
    parquet_store = open_parquet_target(records.sparkSession, store)
    bucket = F.pmod(F.xxhash64(MEMBER_ID), F.lit(buckets)).cast("int")

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            batch_df.withColumn(BUCKET, bucket).repartition(BUCKET)
        ) as changes_df:
            upsert(parquet_store, MEMBER_STATUS, changes_df, [MEMBER_ID], BUCKET)

    members_df = (
        filter_identified_records(records)
        .groupBy(MEMBER_ID)
        .agg(
            F.max(F.struct(*RECORD_ORDER, *_STATUS_COLUMNS)).alias("latest"),
            F.min("actualizado").alias("member_since"),
            F.count("*").alias("records"),
        )
        .select("*", "latest.*")
        .select(
            MEMBER_ID,
            "id_registro",
            "actualizado",
            *_STATUS_COLUMNS,
            "member_since",
            "records"
        )
    )
    return schedule.start(members_df, process_batch, "update")
