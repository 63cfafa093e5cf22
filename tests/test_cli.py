"""Tests for the CLI and its settings file."""

import re
import shutil
from pathlib import Path

import pytest

from starloom.catalogue import REPORTS
from starloom.cli import main
from starloom.plans.sales_refresh import full_refresh
from starloom.sales.facts import FACT_TABLES
from starloom.settings import open_warehouse
from starloom.sources.stores import CatalogStore
from tests.support.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def settings_file(tmp_path):
    return tmp_path / "warehouse.toml"


@pytest.fixture
def run(settings_file, store, odd, capsys):
    settings_file.write_text(f"""
        [source]
        path = "{odd}"
        [target]
        path = "{store.root}"
        [reports.top_products]
        places = 2
        """)

    def run_job(*args):
        main([str(settings_file), *args])
        return capsys.readouterr().out

    return run_job


def test_update_after_full_refresh_is_a_noop(run, store, odd):
    counts = run("refresh-sales")
    assert "fact_reseller_sales" in counts
    assert run("update-sales") == counts
    assert "key_sum" in run("verify-sales")
    assert_matches_sql(store.read("fact_internet_sales"), "fact_internet_sales", odd)


def test_month_partitioned_facts_support_updates_and_corrections(
    spark, run, store, odd, empty
):
    full_refresh(spark, empty, store, by_month=True)
    counts = run("update-sales")
    assert run("correct-sales", "--since", "2024-10-01") == counts
    assert "keys_filled" in run("fill-sales-keys")
    for table in FACT_TABLES:
        assert store.partition_column(table) == "order_month"
        assert_matches_sql(store.read(table).drop("order_month"), table, odd)


def test_append_after_refresh_is_a_noop_and_erase_deletes_members(run, store):
    counts = run("refresh-care", "--load-date", "2025-01-15")
    assert run("append-care") == counts
    member_count = store.read("dim_persona").count()
    assert "removed_rows" in run("erase-members", "--withdrawn-before", "2030-01-01")
    assert store.read("dim_persona").count() < member_count


def test_stream_processes_available_files(run, store, odd, tmp_path):
    input_dir = tmp_path / "incoming" / "salesorderheader"
    input_dir.mkdir(parents=True)
    options = [
        "--incoming",
        str(input_dir.parent),
        "--progress",
        str(tmp_path / "progress"),
    ]
    run("stream", "dimday", *options)
    assert not store.exists("dimday")
    shutil.copy(f"{odd}/salesorderheader.parquet", input_dir)
    run("stream", "dimday", *options, "--files-per-batch", "1")
    assert_matches_sql(store.read("dimday"), "day_dimension", odd)


def test_rerunning_merge_or_summary_preserves_row_counts(run):
    assert run("merge-members") == run("merge-members")
    assert run("summarise-sales") == run("summarise-sales", "--since", "2024-07-01")


def test_missing_table_exits_with_one_line_error(run):
    with pytest.raises(SystemExit, match="starloom: Not stored: dimdate"):
        run("refresh-sales", "--facts-only")


def test_care_date_dimension_extends_through_load_year(run, store):
    assert "hecho_entrega" in run("refresh-care", "--load-date", "2022-03-04")
    assert store.read("dim_fecha").count() == 730


def test_reports_are_written_to_tables_of_the_same_name(run, store, odd):
    run("report", "cohort_retention", "check_keys")
    for name in ("cohort_retention", "check_keys"):
        assert_matches_sql(store.read(name), name, odd)


def test_reports_receive_configured_parameters_and_target_store(run, store):
    run("report", "top_products", "line_accounting")
    assert collect_sorted_rows(
        store.read("top_products").select("place").distinct()
    ) == [(1,), (2,)]
    assert store.exists("excluded_lines")


def test_every_report_is_documented():
    docs = (Path(__file__).parent.parent / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == REPORTS.keys()


def test_database_password_is_read_from_environment(spark, settings_file, monkeypatch):
    # The host, user and password are dummy values.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    settings_file.write_text("""
        [source]
        url = "jdbc:postgresql://db.example/shop"
        password_env = "SHOP_PASSWORD"
        options = { user = "etl" }
        connections = 3
        [target]
        database = "marts"
        """)
    warehouse = open_warehouse(settings_file)
    assert warehouse.source.options == {"user": "etl", "password": "made-up"}
    assert warehouse.source.connections == 3
    assert warehouse.target == CatalogStore(spark, "marts")


def test_settings_section_requires_exactly_one_location(settings_file):
    settings_file.write_text('[source]\npath = "extracts"\n')
    with pytest.raises(ValueError, match=r"\[target\] needs exactly one"):
        open_warehouse(settings_file)
