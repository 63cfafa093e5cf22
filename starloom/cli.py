"""Run a warehouse job on the source and target that a settings file names."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.care.dimensions import DEFAULT_CALENDAR
from starloom.care.layouts import ALL_TABLES
from starloom.catalogue import REPORTS, run_report
from starloom.operators.constraints import ConstraintError
from starloom.operators.layouts import SchemaError
from starloom.operators.profiling import row_counts
from starloom.plans import daily_summary, erasure, sales_audit
from starloom.plans.care_append import append_care_activity
from starloom.plans.care_refresh import care_refresh
from starloom.plans.corrections import correct_facts
from starloom.plans.incremental_facts import extend_dimensions, load_increment
from starloom.plans.late_keys import backfill_late_keys
from starloom.plans.member_merge import MEMBERS, MemberDimension
from starloom.plans.releases import publish_release
from starloom.plans.sales_refresh import full_refresh
from starloom.sales.facts import FACTS
from starloom.settings import Warehouse, open_warehouse
from starloom.sources.care import open_care_sources
from starloom.sources.stores import (
    MissingTableError,
    PartitioningError,
    open_parquet_target,
)
from starloom.streaming.feeds import Schedule
from starloom.streaming.jobs import STREAMS

_MAX_DISPLAY_ROWS = 100


def refresh_sales(
    warehouse: Warehouse, facts_only: bool, by_month: bool, run_id: str | None
) -> DataFrame:
    """Rebuild the sales warehouse in place."""
    return full_refresh(
        *warehouse.places,
        with_dimensions=not facts_only,
        by_month=by_month,
        run_id=run_id,
    )


def publish_sales(warehouse: Warehouse) -> DataFrame:
    """Build the sales warehouse as a new release, and announce it once it is verified."""
    return publish_release(*warehouse.places)


def update_sales(warehouse: Warehouse, before: datetime | None) -> DataFrame:
    """Add new dimension rows and order lines to the sales warehouse, keeping all stored keys."""
    extend_dimensions(*warehouse.places)
    for fact in FACTS:
        load_increment(*warehouse.places, before, fact)
    return sales_audit.count_warehouse_rows(warehouse.target)


def correct_sales(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Rebuild the months of the sales facts in which orders changed, keeping all stored keys."""
    extend_dimensions(*warehouse.places)
    correct_facts(*warehouse.places, since)
    return sales_audit.count_warehouse_rows(warehouse.target)


def fill_sales_keys(warehouse: Warehouse) -> DataFrame:
    """Fill the null keys of stored lines whose customer, store or product came later."""
    lines = backfill_late_keys(*warehouse.places)
    return lines.groupBy("table_name").agg(F.sum("keys_filled").alias("keys_filled"))


def verify_sales(warehouse: Warehouse) -> DataFrame:
    """Check every key of the stored sales warehouse."""
    sales_audit.verify_warehouse(warehouse.target)
    return sales_audit.warehouse_checksums(warehouse.target)


def summarise_sales(warehouse: Warehouse, since: datetime | None) -> DataFrame:
    """Store the summary of daily sales, or replace only the months that late lines touch."""
    if since is None:
        daily_summary.load_summary(*warehouse.places)
    else:
        daily_summary.reload_months(*warehouse.places, since)
    return row_counts(warehouse.target.read_all([daily_summary.TABLE]))


def refresh_care(
    warehouse: Warehouse, load_date: date, calendar: Sequence[date] | None
) -> DataFrame:
    """Rebuild the health-care warehouse."""
    first, last = calendar or (DEFAULT_CALENDAR[0], date(load_date.year, 12, 31))
    return care_refresh(*warehouse.places, load_date, (first, last))


def append_care(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Add new requests, diagnoses, visits and deliveries to the health-care warehouse."""
    append_care_activity(*warehouse.places, load_date)
    return row_counts(warehouse.target.read_all(layout.name for layout in ALL_TABLES))


def erase_members(warehouse: Warehouse, withdrawn_before: date) -> DataFrame:
    """Erase long-withdrawn members from the health-care warehouse, keeping the facts' totals."""
    return erasure.erase_members(*warehouse.places, withdrawn_before)


def merge_members(warehouse: Warehouse) -> DataFrame:
    """Merge the source's member records into the member dimension whose keys never move."""
    members = MemberDimension(open_parquet_target(warehouse.spark, warehouse.target))
    records = open_care_sources(warehouse.spark, warehouse.source)["afiliado"]
    warehouse.target.recover(MEMBERS.name)
    if warehouse.target.exists(MEMBERS.name):
        members.merge(records)
    else:
        members.load(records)
    return members.read().groupBy("outcome").agg(F.count("*").alias("members"))


def stream(
    warehouse: Warehouse,
    table: str,
    incoming: str,
    progress: str,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Keep a table current from arriving files."""
    schedule = Schedule(progress, every)
    STREAMS[table].start(
        *warehouse.places, incoming, schedule, files_per_batch
    ).awaitTermination()


def report(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Compute reports, checks or scores, and store each as a table of the same name."""
    for name in names:
        warehouse.target.write(name, run_report(warehouse, name))
    return row_counts(warehouse.target.read_all(names))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and print its summary if it has one."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    job = options.pop("job")
    warehouse = open_warehouse(options.pop("settings"))
    try:
        summary = job(warehouse, **options)
    except (
        ConstraintError,
        MissingTableError,
        PartitioningError,
        SchemaError,
    ) as problem:
        # These say all there is to say about the data, so a traceback would only hide them.
        raise SystemExit(f"starloom: {problem}") from problem
    if summary is not None:
        summary.orderBy(*summary.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "settings", type=Path, help="a TOML file with [source] and [target]"
    )
    jobs = parser.add_subparsers(title="jobs", required=True, metavar="job")
    day = date.fromisoformat
    time = datetime.fromisoformat

    def add(job: Callable[..., DataFrame | None]) -> argparse.ArgumentParser:
        options = jobs.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        options.set_defaults(job=job)
        return options

    options = add(refresh_sales)
    options.add_argument(
        "--facts-only", action="store_true", help="keep the stored dimensions"
    )
    options.add_argument(
        "--by-month", action="store_true", help="divide the facts by order month"
    )
    options.add_argument(
        "--run-id", help="start again with the same id to skip finished tables"
    )

    add(publish_sales)
    add(update_sales).add_argument("--before", type=time, help="ignore later changes")
    add(correct_sales).add_argument(
        "--since", type=time, required=True, help="the first change"
    )
    add(fill_sales_keys)
    add(verify_sales)
    add(summarise_sales).add_argument(
        "--since", type=time, help="the first change to take in"
    )

    options = add(refresh_care)
    options.add_argument(
        "--load-date", type=day, default=date.today(), help="by default, today"
    )
    options.add_argument("--calendar", type=day, nargs=2, metavar=("FIRST", "LAST"))

    options = add(append_care)
    options.add_argument(
        "--load-date", type=day, default=date.today(), help="by default, today"
    )

    add(erase_members).add_argument("--withdrawn-before", type=day, required=True)
    add(merge_members)

    options = add(stream)
    options.add_argument("table", choices=STREAMS)
    options.add_argument(
        "--incoming", required=True, help="holds one folder per source table"
    )
    options.add_argument(
        "--progress", required=True, help="a shared folder to resume from"
    )
    options.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in smaller steps"
    )

    options = add(report)
    options.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    return parser
