"""Fully refresh the health-care warehouse, publishing only if all constraint checks pass."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.care.dimensions import (
    DEFAULT_CALENDAR,
    build_dimensions,
    build_demographic_dimension,
    number_members,
    build_person_dimension,
)
from starloom.care.facts import (
    build_attendance_fact,
    build_delivery_fact,
    number_visits,
    withdrawal_rows,
)
from starloom.care.layouts import (
    ALL_TABLES,
    ATTENDANCE,
    DEFAULT_LOAD_DATE,
    DELIVERY,
    DEMOGRAPHICS,
    PERSON,
    TRANSACTIONS,
    WITHDRAWAL,
)
from starloom.operators.layouts import conform, enforce_layouts
from starloom.operators.profiling import row_counts
from starloom.plans.care_append import create_care_staged_append
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source
from starloom.sources.stores import Target, open_target


def care_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    load_date: date = DEFAULT_LOAD_DATE,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild the twelve health-care tables from the full sources and return their row counts.

    Primary keys, required columns and foreign keys are validated first, so a violation raises a
    ConstraintError and leaves the target unchanged. Fact tables are replaced last.
    """
    care = open_care_sources(spark, source).pinned()
    store = open_target(spark, target)
    care.check(care.keys())
    table_names = [layout.name for layout in ALL_TABLES]

    parent_builders = {
        "dimensions": partial(
            build_dimensions, spark, care, table_names, load_date, calendar
        ),
        "visits": partial(number_visits, care),
        "members": partial(number_members, care),
    }
    dimensions, visits, members = run_concurrently(spark, parent_builders).values()
    parents = dimensions | {
        PERSON.name: build_person_dimension(members, load_date),
        DEMOGRAPHICS.name: build_demographic_dimension(members, load_date),
        TRANSACTIONS.name: conform(visits, TRANSACTIONS, load_date),
    }

    # Checkpoint so that the rows written are exactly the rows validated. Deliveries and parent
    # tables are already checkpointed when their keys are assigned.
    fact_builders = {
        ATTENDANCE.name: lambda: checkpoint(
            build_attendance_fact(visits, members, parents, load_date)
        ),
        WITHDRAWAL.name: lambda: checkpoint(withdrawal_rows(members, parents)),
        DELIVERY.name: lambda: build_delivery_fact(visits, members, parents),
    }
    facts = run_concurrently(spark, fact_builders)

    enforce_layouts(parents | facts, ALL_TABLES)
    create_care_staged_append(store).abandon()
    store.replace_all(parents)
    store.replace_all(facts)
    return row_counts(store.read_all(table_names))
