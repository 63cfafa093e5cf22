"""Tests for incremental appends and member erasure in the healthcare warehouse."""

from collections import ChainMap
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.care.layouts import (
    ALL_TABLES,
    ATTENDANCE,
    DELIVERY,
    DIAGNOSIS,
    DOCTOR,
    TRANSACTIONS,
)
from starloom.operators.constraints import ConstraintError
from starloom.operators.layouts import enforce_layouts
from starloom.operators.profiling import row_counts
from starloom.plans.care_append import append_care_activity
from starloom.plans.care_refresh import care_refresh
from starloom.plans.erasure import erase_members
from starloom.sources.care import open_care_sources
from starloom.sources.stores import ParquetStore
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.frames import list_data_files

TABLE_NAMES = [schema.name for schema in ALL_TABLES]


class CrashBeforeDeliveriesStore(ParquetStore):
    """Store that simulates a crash after appending visits but before appending deliveries."""

    def _save(self, table, df, mode, partition_by):
        if table == DELIVERY.name:
            raise InterruptedError(table)
        super()._save(table, df, mode, partition_by)


@pytest.fixture
def half_loaded(spark, store, odd):
    sources = open_care_sources(spark, odd)
    sampled_visits_df = sources["atencion"].filter(F.xxhash64("codigo_servicio") > 0)
    care_refresh(spark, ChainMap({"atencion": sampled_visits_df}, sources), store)
    return store


def test_retrying_interrupted_append_loads_rows_exactly_once_with_gapless_keys(
    spark, half_loaded, odd
):
    files_before = list_data_files(half_loaded.root)
    with pytest.raises(InterruptedError):
        append_care_activity(
            spark, odd, CrashBeforeDeliveriesStore(spark, half_loaded.root)
        )
    for _ in range(2):
        append_care_activity(spark, odd, half_loaded)

    assert files_before.items() < list_data_files(half_loaded.root).items()
    tables = half_loaded.read_all(TABLE_NAMES)
    assert_matches_sql(row_counts(tables), "care_refresh", odd)
    enforce_layouts(tables, ALL_TABLES)
    for schema in (TRANSACTIONS, DIAGNOSIS, ATTENDANCE, DELIVERY):
        keys = collect_sorted_rows(tables[schema.name].select(schema.key))
        assert keys == [(key,) for key in range(1, len(keys) + 1)]


def test_duplicate_key_aborts_append_before_writing(spark, half_loaded, odd):
    half_loaded.write(DOCTOR.name, half_loaded.read(DOCTOR.name).limit(1), "append")
    files_before = list_data_files(half_loaded.root)
    with pytest.raises(ConstraintError, match=DOCTOR.name):
        append_care_activity(spark, odd, half_loaded)
    assert list_data_files(half_loaded.root) == files_before


def test_erasure_removes_members_from_all_files_and_is_idempotent(
    spark, store, typical
):
    care_refresh(spark, typical, store)
    member_ids = set(
        collect_sorted_rows(store.read("dim_persona").select("numero_identificacion"))
    )
    doctor_files = list_data_files(store.path(DOCTOR.name))
    report_df = erase_members(spark, typical, store, date(2024, 1, 1))
    assert_matches_sql(report_df, "erase_members", typical)
    assert list_data_files(store.path(DOCTOR.name)) == doctor_files

    files = list_data_files(store.root)
    erased_ids = member_ids - set(
        collect_sorted_rows(store.read("dim_persona").select("numero_identificacion"))
    )
    reader = spark.read.schema("numero_identificacion string, id_usuario string")
    all_ids_df = reader.parquet(*(f"{store.root}/{name}" for name in files))
    assert erased_ids and erased_ids.isdisjoint(
        collect_sorted_rows(all_ids_df.select(F.coalesce(*all_ids_df.columns)))
    )

    rerun_report_df = erase_members(spark, typical, store, date(2024, 1, 1))
    assert rerun_report_df.filter("removed_rows + changed_rows > 0").isEmpty()
    assert list_data_files(store.root) == files
