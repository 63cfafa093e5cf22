"""Tests for the healthcare warehouse refresh and member record ingestion."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.care.facts import withdrawal_rows
from starloom.care.layouts import ALL_TABLES
from starloom.operators.constraints import ConstraintError
from starloom.plans.care_refresh import care_refresh
from starloom.plans.member_intake import TYPED_MEMBERS, conform_member_records
from starloom.sources.care import open_care_sources
from tests.support.compare import assert_matches_sql, assert_tables_equal
from tests.support.frames import list_data_files

STATEMENTS = {
    "dim_fecha": "dim_calendar",
    "dim_ips": "dim_provider",
    "dim_medico": "dim_doctor",
    "dim_persona": "dim_person",
    "dim_servicio": "dim_service",
    "dim_demografia": "dim_demographics",
    "dim_diag": "dim_diagnosis",
    "dim_medicamentos": "dim_medicine",
    "trans_servicio": "service_transactions",
    "hecho_atencion": "fact_attendance",
    "hecho_retiros": "fact_withdrawal",
    "hecho_entrega": "fact_delivery",
}


def test_refresh_overwrites_all_twelve_tables(spark, store, extracts):
    store.write("hecho_entrega", spark.range(3))
    assert_matches_sql(care_refresh(spark, extracts, store), "care_refresh", extracts)
    for table, query_name in STATEMENTS.items():
        assert_matches_sql(store.read(table), query_name, extracts)


def test_refresh_uses_given_load_date_and_calendar_range(spark, store, odd):
    load_date = date(2031, 5, 6)
    care_refresh(
        spark, odd, store, load_date, calendar=(date(2024, 1, 1), date(2024, 12, 31))
    )
    tables_with_load_date = [
        df for df in store.read_all(STATEMENTS).values() if "saved" in df.columns
    ]
    assert [
        df.select("saved").distinct().collect() for df in tables_with_load_date
    ] == [[(load_date,)]] * 7
    assert store.read("dim_fecha").count() == 366


def test_seventeen_foreign_keys_are_declared():
    assert sum(len(schema.parents) for schema in ALL_TABLES) == 17


def test_constraint_violation_aborts_refresh_before_publishing(
    spark, store, odd, monkeypatch
):
    def build_orphaned_withdrawals(*args):
        return withdrawal_rows(*args).withColumn("key_dim_fecha", F.lit(0))

    monkeypatch.setattr(
        "starloom.plans.care_refresh.withdrawal_rows", build_orphaned_withdrawals
    )
    with pytest.raises(ConstraintError, match=r"hecho_retiros \(key_dim_fecha\)"):
        care_refresh(spark, odd, store)
    assert not list_data_files(store.root)


def test_invalid_records_are_quarantined_with_raw_values(spark, store, odd):
    validated_df = conform_member_records(spark, odd, store)
    is_valid = F.isnull("failed_columns")
    assert_tables_equal(
        store.read(TYPED_MEMBERS.name),
        validated_df.filter(is_valid).drop("failed_columns"),
    )
    failures_df = validated_df.filter(~is_valid).select("id_registro", "failed_columns")
    expected_df = open_care_sources(spark, odd)["afiliado"].join(
        failures_df, "id_registro"
    )
    assert_tables_equal(store.read(f"{TYPED_MEMBERS.name}_quarantine"), expected_df)
