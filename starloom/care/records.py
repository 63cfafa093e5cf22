"""Transformations of raw member records and care requests, shared by all tables and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_at_second_of_day, seconds_between
from starloom.operators.grain import keep_last
from starloom.sources.declared import Tables

MEMBER_ID = "numero_identificacion"
# A member's records take effect in this order, regardless of arrival order.
RECORD_ORDER = ("actualizado", "id_registro")


def filter_identified_records(records_df: DataFrame) -> DataFrame:
    """Drop records with a null member ID."""
    return records_df.filter(F.isnotnull(MEMBER_ID))


def latest_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from each member's latest record, without forward-filling nulls."""
    projected_df = filter_identified_records(records_df).select(
        *dict.fromkeys([MEMBER_ID, *RECORD_ORDER, *columns])
    )
    return keep_last(projected_df, [MEMBER_ID], RECORD_ORDER).select(*columns)


def get_distinct_requests(care: Tables, *columns: str) -> DataFrame:
    """Return deduplicated care requests with `codigo_servicio` and `columns`.

    In addition to source columns, `columns` may include `fecha_hora_solicitud` and
    `fecha_hora_atencion`, which combine a date and a time of day; `wait`, the seconds between
    them; and `valid_wait`, which is null if the visit precedes the request.
    """
    requested_at = timestamp_at_second_of_day(
        "fecha_solicitud", F.col("hora_solicitud")
    )
    attended_at = timestamp_at_second_of_day("fecha_atencion", F.col("hora_atencion"))
    wait_seconds = seconds_between(requested_at, attended_at)
    requests_df = care["atencion"].withColumns(
        {
            "fecha_hora_solicitud": requested_at,
            "fecha_hora_atencion": attended_at,
            "wait": wait_seconds,
            "valid_wait": F.when(wait_seconds >= 0, wait_seconds),
        }
    )
    # Rows with the same service code are exact duplicates.
    return requests_df.select(*dict.fromkeys(["codigo_servicio", *columns])).distinct()


def extract_deliveries(care: Tables, *columns: str) -> DataFrame:
    """Return `codigo`, `fecha_entrega` and the request's `columns` for each dispensed medicine."""
    return explode_deliveries(
        get_distinct_requests(care, "entregas", *columns).select(*columns, "entregas")
    )


def explode_deliveries(prescriptions_df: DataFrame) -> DataFrame:
    """Explode `entregas` into one row per dispensed medicine, with `codigo` and `fecha_entrega`."""
    exploded_df = prescriptions_df.select("*", F.inline("entregas")).drop("entregas")
    return exploded_df.filter(F.isnotnull("fecha_entrega"))
