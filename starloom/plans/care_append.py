"""Append new care requests to the health-care warehouse without modifying existing rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.dimensions import extract_diagnoses
from starloom.care.facts import (
    build_attendance_fact,
    build_delivery_fact,
    number_visits,
    get_stored_member_keys,
)
from starloom.care.layouts import (
    ALL_TABLES,
    ATTENDANCE,
    DEFAULT_LOAD_DATE,
    DELIVERY,
    DIAGNOSIS,
    TRANSACTIONS,
    WITHDRAWAL,
)
from starloom.operators.joins import lookup
from starloom.operators.keys import get_next_key, with_serial_key
from starloom.operators.layouts import conform, enforce_layouts
from starloom.runtime import cached, checkpoint, run_concurrently
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source, Tables
from starloom.sources.staged import StagedAppend
from starloom.sources.stores import TableStore, Target, open_target

_REQUEST_CODE = "codigo_servicio"
_REQUIRED_TABLES = [layout for layout in ALL_TABLES if layout is not WITHDRAWAL]


def create_care_staged_append(store: TableStore) -> StagedAppend:
    """Create the staged append for the four tables that receive rows for new requests."""
    phases = [(TRANSACTIONS, DIAGNOSIS), (ATTENDANCE, DELIVERY)]
    return StagedAppend(store, "care_append_open", phases)


def append_care_activity(
    spark: SparkSession,
    source: Source,
    target: Target,
    load_date: date = DEFAULT_LOAD_DATE,
) -> None:
    """Append requests that haven't been loaded yet, with their diagnoses, visits and deliveries.

    New keys start after each table's highest key, and existing diagnoses are reused. Members and
    catalogues are looked up in the target. A key or foreign key violation raises a ConstraintError
    before anything is written. The job is idempotent, even after an interrupted run.
    """
    care = open_care_sources(spark, source)
    store = open_target(spark, target)
    create_care_staged_append(store).finish()
    for layout in _REQUIRED_TABLES:
        store.recover(layout.name)
    existing = store.read_all(layout.name for layout in _REQUIRED_TABLES)

    first_transaction_key = get_next_key(existing[TRANSACTIONS.name], TRANSACTIONS.key)
    new_requests = lookup(
        care["atencion"],
        existing[TRANSACTIONS.name].select(_REQUEST_CODE),
        [_REQUEST_CODE],
        "left_anti",
    )
    visits = number_visits({"atencion": new_requests}, first_transaction_key)
    if visits.isEmpty():
        return
    new_parents = {
        TRANSACTIONS.name: conform(visits, TRANSACTIONS, load_date),
        DIAGNOSIS.name: _build_new_diagnoses(visits, existing[DIAGNOSIS.name]),
    }
    combined = existing | {
        name: existing[name].unionByName(rows) for name, rows in new_parents.items()
    }
    new_facts = _build_new_facts(visits, first_transaction_key, combined, load_date)
    # New keys are greater than all existing keys, so existing facts don't need revalidating.
    enforce_layouts(combined | new_facts, _REQUIRED_TABLES)
    create_care_staged_append(store).append(new_parents | new_facts)


def read_stored_visits(store: TableStore) -> DataFrame:
    """Read the attendance fact table and add each row's request code."""
    request_codes = store.read(TRANSACTIONS.name).select(
        TRANSACTIONS.key, _REQUEST_CODE
    )
    visits = lookup(store.read(ATTENDANCE.name), request_codes, [TRANSACTIONS.key])
    return visits.select(_REQUEST_CODE, *ATTENDANCE.schema.names)


def _build_new_diagnoses(visits: DataFrame, existing: DataFrame) -> DataFrame:
    new_diagnoses = extract_diagnoses(visits).subtract(
        existing.select(*DIAGNOSIS.attributes)
    )
    return conform(
        with_serial_key(new_diagnoses, DIAGNOSIS.key, DIAGNOSIS.attributes, existing),
        DIAGNOSIS,
    )


def _build_new_facts(
    visits: DataFrame, first_transaction_key: int, tables: Tables, load_date: date
) -> dict[str, DataFrame]:
    members = get_stored_member_keys(tables)

    def build_attendance() -> DataFrame:
        key_offset = (
            get_next_key(tables[ATTENDANCE.name], ATTENDANCE.key)
            - first_transaction_key
        )
        rows = build_attendance_fact(visits, members, tables, load_date)
        return checkpoint(
            rows.withColumn(ATTENDANCE.key, F.col(ATTENDANCE.key) + key_offset)
        )

    def build_delivery() -> DataFrame:
        return build_delivery_fact(
            visits, members, tables, get_next_key(tables[DELIVERY.name], DELIVERY.key)
        )

    builders = {ATTENDANCE.name: build_attendance, DELIVERY.name: build_delivery}
    with cached(members):
        return run_concurrently(visits.sparkSession, builders)
