"""Check that streams match batch results regardless of batching, ordering, restarts and replays."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans.sales_refresh import full_refresh, load_dimensions
from starloom.sales.dimensions import build_dimensions
from starloom.sales.orders import ORDER_MONTH
from starloom.sources.care import MEMBER_RECORDS
from starloom.sources.merging import BLOCK
from starloom.sources.sales import (
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_VERSIONS,
    open_sales_sources,
)
from starloom.sources.stores import ParquetStore
from starloom.streaming import facts, members, order_changes, orders
from starloom.streaming.feeds import Schedule, read_file_stream
from starloom.streaming.jobs import STREAMS
from tests.support.compare import assert_matches_sql, assert_tables_equal, run_sql
from tests.support.frames import list_data_files

NUM_BATCHES = 3


class CrashingSchedule(Schedule):
    """Fails the query after a batch is written but before it is committed, forcing a replay."""

    def start(self, df, write_batch, output_mode="append"):
        def write_and_crash(batch):
            write_batch(batch)
            raise InterruptedError("crash")

        return super().start(df, write_and_crash, output_mode)


@pytest.fixture
def feed(spark, odd, store, tmp_path):
    """Return a runner that streams edge-case rows to a job in random order, crashing it once."""

    def run(job, *tables, store=store):
        checkpoint_dir = str(tmp_path / "progress")
        for batch_index in range(NUM_BATCHES):
            for table in tables:
                rows = pq.read_table(f"{odd}/{table.name}.parquet")
                permutation = random.Random(table.name).sample(
                    range(len(rows)), len(rows)
                )
                path = tmp_path / table.name / f"{batch_index}.parquet"
                path.parent.mkdir(exist_ok=True)
                pq.write_table(rows.take(permutation[batch_index::NUM_BATCHES]), path)
            streams = [
                read_file_stream(spark, table, str(tmp_path / table.name), 1)
                for table in tables
            ]
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="crash"):
                    job(
                        *streams, store=store, schedule=CrashingSchedule(checkpoint_dir)
                    ).awaitTermination()
            else:
                job(
                    *streams, store=store, schedule=Schedule(checkpoint_dir)
                ).awaitTermination()
        return Schedule(checkpoint_dir)

    return run


@pytest.fixture(scope="module")
def warehouse(spark, odd):
    return {
        "sales": open_sales_sources(spark, odd),
        "dimensions": build_dimensions(spark, odd),
    }


def test_streamed_internet_fact_matches_reference_sql(feed, store, odd, warehouse):
    feed(partial(facts.stream_internet_fact, **warehouse), ORDER_LINES)
    stored_df = store.read("fact_internet_sales").drop(ORDER_MONTH)
    assert_matches_sql(stored_df, "fact_internet_sales", odd)


def test_streamed_reseller_fact_matches_reference_sql(feed, store, odd, warehouse):
    job = partial(facts.stream_reseller_fact, orders_per_block=50, **warehouse)
    schedule = feed(job, ORDER_HEADERS, ORDER_LINES)
    stored_df = store.read("fact_reseller_sales").drop(ORDER_MONTH)
    assert_matches_sql(stored_df, "fact_reseller_sales", odd)

    buffered_df = facts.open_state_store(store, schedule).read(facts.EARLY_LINES)
    orphan_lines_sql = """SELECT DISTINCT salesorderdetailid
        FROM salesorderdetail ANTI JOIN salesorderheader USING (salesorderid)"""
    assert_tables_equal(
        buffered_df.select("salesorderdetailid"), run_sql(orphan_lines_sql, odd)
    )


def test_latest_version_upserts_or_deletes_order(feed, store, odd, warehouse):
    feed(
        partial(order_changes.stream_order_fact, orders_per_block=50, **warehouse),
        ORDER_VERSIONS,
    )
    assert_matches_sql(
        store.read("fact_sales_orders").drop(BLOCK), "current_orders", odd
    )


def test_stream_extends_existing_fact_using_stored_dimensions(
    spark, store, odd, empty, tmp_path
):
    full_refresh(spark, empty, store, by_month=True)
    load_dimensions(spark, odd, store)
    job = STREAMS["fact_reseller_sales"]
    landing_store = ParquetStore(spark, str(tmp_path / "incoming"))
    landing_store.replace_all(
        {table.name: open_sales_sources(spark, odd)[table.name] for table in job.feeds}
    )
    schedule = Schedule(str(tmp_path / "progress"))
    job.start(spark, odd, store, landing_store.root, schedule).awaitTermination()
    stored_df = store.read("fact_reseller_sales").drop("order_month")
    assert_matches_sql(stored_df, "fact_reseller_sales", odd)


@pytest.mark.parametrize("kind", ["store", "catalog", "database"])
def test_day_dimension_inserts_each_date_once(feed, odd, request, kind):
    store = request.getfixturevalue(kind)
    feed(orders.stream_day_dimension, ORDER_HEADERS, store=store)
    assert_matches_sql(store.read(orders.DAY_DIMENSION), "day_dimension", odd)


def test_late_arriving_orders_are_aggregated_by_order_date(feed, store, odd):
    feed(orders.stream_order_totals, ORDER_HEADERS)
    assert_matches_sql(store.read(orders.DAILY_ORDERS), "daily_orders", odd)


def test_stale_record_does_not_overwrite_newer_record(feed, store, odd):
    feed(members.stream_current_members, MEMBER_RECORDS)
    assert_matches_sql(
        store.read(members.MEMBER_STATUS).drop(members.BUCKET), "member_status", odd
    )


def test_single_record_batch_rewrites_only_its_bucket(spark, store, typical, tmp_path):
    records = pq.read_table(f"{typical}/afiliado.parquet")
    (tmp_path / "feed").mkdir()
    for batch_index, batch in enumerate([records[:-1], records[-1:]]):
        files_before = list_data_files(store.path(members.MEMBER_STATUS))
        pq.write_table(batch, tmp_path / "feed" / f"{batch_index}.parquet")
        stream_df = read_file_stream(spark, MEMBER_RECORDS, str(tmp_path / "feed"))
        schedule = Schedule(str(tmp_path / "progress"))
        members.stream_current_members(
            stream_df, store, schedule, buckets=8
        ).awaitTermination()

    stored_df = store.read(members.MEMBER_STATUS).drop(members.BUCKET)
    assert_matches_sql(stored_df, "member_status", typical)
    assert (
        len(
            files_before.keys()
            - list_data_files(store.path(members.MEMBER_STATUS)).keys()
        )
        == 1
    )
