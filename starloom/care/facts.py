"""The service transactions table and the three fact tables of the healthcare warehouse.

Each foreign key resolves to the lowest surrogate key among the matching dimension rows. Unmatched
rows are kept with a null foreign key.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.dimensions import build_dimensions, number_members
from starloom.care.layouts import (
    ATTENDANCE,
    CALENDAR,
    DEFAULT_LOAD_DATE,
    DELIVERY,
    DEMOGRAPHICS,
    DIAGNOSIS,
    DOCTOR,
    MEDICINE,
    PERSON,
    PROVIDER,
    SERVICE,
    TRANSACTIONS,
    WITHDRAWAL,
)
from starloom.care.records import MEMBER_ID, explode_deliveries, get_distinct_requests
from starloom.functions.amounts import integer_divide
from starloom.functions.dates import SECONDS_PER_DAY
from starloom.operators.joins import JoinKeys, lookup
from starloom.operators.keys import lookup_key
from starloom.operators.layouts import TableSchema, conform
from starloom.operators.ordered import number_rows
from starloom.runtime import run_concurrently
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source, Tables

# Request columns that each fact needs in addition to the transaction columns.
_ATTENDANCE_COLUMNS = ("diagnostico", "wait")
_DELIVERY_COLUMNS = ("id_usuario", "id_medico", "codigo_formula", "entregas")


def number_requests(care: Tables, *extra_columns: str, first: int = 1) -> DataFrame:
    """Return requests with the transaction columns and surrogate keys ordered by service code."""
    requests_df = get_distinct_requests(care, *TRANSACTIONS.attributes, *extra_columns)
    return number_rows(
        requests_df, TRANSACTIONS.key, ["codigo_servicio"], first, unique=True
    )


def number_visits(care: Tables, first: int = 1) -> DataFrame:
    """Return keyed requests with the columns needed for transactions, attendance and deliveries."""
    return number_requests(care, *_ATTENDANCE_COLUMNS, *_DELIVERY_COLUMNS, first=first)


def build_attendance_fact(
    visits: DataFrame, members: DataFrame, dimensions: Tables, load_date: date
) -> DataFrame:
    """Build the attendance fact from keyed requests and members, reusing the transaction key."""
    wait_seconds = F.col("wait")
    fact_df = visits.withColumns(
        {
            ATTENDANCE.key: F.col(TRANSACTIONS.key),
            "request_day": F.to_date("fecha_solicitud"),
            "visit_day": F.to_date("fecha_atencion"),
            "tiempo_espera_dias": integer_divide(wait_seconds, SECONDS_PER_DAY),
            "tiempo_espera_horas": integer_divide(wait_seconds, 3600).try_cast("int"),
            "tiempo_espera_minutos": integer_divide(wait_seconds, 60).try_cast("int"),
            "tiempo_espera_segundos": wait_seconds.try_cast("int"),
        }
    )
    diagnosis_join_keys = {
        "id_usuario": MEMBER_ID,
        "diagnostico": "diagnostico",
        "visit_day": "fecha_diagnostico",
    }
    fact_df = _add_dimension_key(fact_df, dimensions, DIAGNOSIS, diagnosis_join_keys)
    fact_df = _add_member_keys(fact_df, members)
    fact_df = _add_dimension_key(
        fact_df, dimensions, DOCTOR, {"id_medico": "cedula"}, "id_ips"
    )
    fact_df = _add_dimension_key(fact_df, dimensions, PROVIDER, ["id_ips"])
    fact_df = _add_dimension_key(
        fact_df, dimensions, SERVICE, {"servicio_pos": "id_servicio_pos"}, "costo"
    )
    fact_df = _add_date_key(fact_df, dimensions, "request_day", "key_fecha_solicitud")
    fact_df = _add_date_key(fact_df, dimensions, "visit_day", "key_fecha_atencion")
    return conform(fact_df, ATTENDANCE, load_date)


def withdrawal_rows(members: DataFrame, dimensions: Tables) -> DataFrame:
    """Build the withdrawal fact from the output of `number_members`, reusing the person key."""
    fact_df = _add_date_key(members, dimensions, "fecha_retiro", CALENDAR.key)
    fact_df = fact_df.withColumns(
        {WITHDRAWAL.key: F.col(PERSON.key), "retirado": F.isnotnull("fecha_retiro")}
    )
    return conform(fact_df, WITHDRAWAL)


def build_delivery_fact(
    visits: DataFrame, members: DataFrame, dimensions: Tables, first: int = 1
) -> DataFrame:
    """Build the delivery fact from distinct requests, keyed from `first` in prescription order."""
    deliveries_df = _add_member_keys(
        explode_deliveries(visits.select(*_DELIVERY_COLUMNS)), members
    )
    deliveries_df = _add_dimension_key(
        deliveries_df, dimensions, DOCTOR, {"id_medico": "cedula"}
    )
    deliveries_df = _add_dimension_key(
        deliveries_df, dimensions, MEDICINE, ["codigo"], "precio"
    )
    deliveries_df = _add_date_key(
        deliveries_df, dimensions, "fecha_entrega", CALENDAR.key
    )
    fact_df = deliveries_df.select(*DELIVERY.attributes)
    return conform(
        number_rows(fact_df, DELIVERY.key, ["codigo_formula"], first), DELIVERY
    )


def get_stored_member_keys(tables: Tables) -> DataFrame:
    """Return each member's person and demographic keys from the stored dimensions."""
    demographic_keys_df = tables[DEMOGRAPHICS.name].select(MEMBER_ID, DEMOGRAPHICS.key)
    return (
        tables[PERSON.name]
        .select(MEMBER_ID, PERSON.key)
        .join(demographic_keys_df, MEMBER_ID, "left")
    )


def service_transactions(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return one row per request, attended or not, combining dates and times into timestamps."""
    return conform(
        number_requests(open_care_sources(spark, source)), TRANSACTIONS, load_date
    )


def fact_attendance(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the attendance fact, with one row per request.

    Each row has nine foreign keys, the cost and the total wait time in each of four units: days,
    hours, minutes and seconds.
    """
    care = open_care_sources(spark, source)
    builders = _get_lookup_builders(spark, care, ATTENDANCE)
    builders["visits"] = partial(number_requests, care, *_ATTENDANCE_COLUMNS)
    return build_attendance_fact(
        load_date=load_date, **run_concurrently(spark, builders)
    )


def fact_withdrawal(spark: SparkSession, source: Source) -> DataFrame:
    """Build the withdrawal fact, with one row per member.

    The withdrawal status, date and new insurer come from the member's latest record.
    """
    care = open_care_sources(spark, source)
    return withdrawal_rows(
        **run_concurrently(spark, _get_lookup_builders(spark, care, WITHDRAWAL))
    )


def fact_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Build the delivery fact: one row per dispensed medicine, with price and five foreign keys."""
    care = open_care_sources(spark, source)
    lookups = run_concurrently(spark, _get_lookup_builders(spark, care, DELIVERY))
    return build_delivery_fact(
        get_distinct_requests(care, *_DELIVERY_COLUMNS), **lookups
    )


def _get_lookup_builders(
    spark: SparkSession, care: Tables, fact_schema: TableSchema
) -> dict[str, Callable]:
    return {
        "members": partial(number_members, care),
        "dimensions": partial(
            build_dimensions, spark, care, fact_schema.parents.values()
        ),
    }


def _add_dimension_key(
    df: DataFrame,
    dimensions: Tables,
    schema: TableSchema,
    on: JoinKeys,
    *extra_columns: str
) -> DataFrame:
    return lookup_key(df, dimensions[schema.name], schema.key, on, extra_columns)


def _add_date_key(
    df: DataFrame, dimensions: Tables, date_column: str, key_column: str
) -> DataFrame:
    date_keys_df = dimensions[CALENDAR.name].select(
        F.to_date("date").alias(date_column), F.col(CALENDAR.key).alias(key_column)
    )
    return lookup(df, date_keys_df, [date_column])


def _add_member_keys(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the person and demographic keys in one lookup to avoid a second large join."""
    member_keys_df = members.select(MEMBER_ID, PERSON.key, DEMOGRAPHICS.key)
    return lookup(df, member_keys_df, {"id_usuario": MEMBER_ID})
