"""The eight healthcare warehouse dimensions, with consecutive, deterministic surrogate keys."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.layouts import (
    CALENDAR,
    DEFAULT_LOAD_DATE,
    DEMOGRAPHICS,
    DIAGNOSIS,
    DOCTOR,
    MEDICINE,
    PERSON,
    PROVIDER,
    SERVICE,
)
from starloom.care.records import MEMBER_ID, latest_records
from starloom.functions.dates import age_in_years, is_weekend
from starloom.functions.parsing import parse_date
from starloom.operators.calendars import generate_date_range, with_calendar_fields
from starloom.operators.grain import keep_first
from starloom.operators.keys import with_surrogate_key
from starloom.operators.layouts import TableSchema, conform
from starloom.operators.ordered import number_rows
from starloom.runtime import run_concurrently
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source, Tables

DEFAULT_CALENDAR = (date(2021, 1, 1), date(2025, 12, 31))

_CATALOGUE_SOURCE_TABLES = {
    PROVIDER.name: "ips",
    DOCTOR.name: "medico",
    SERVICE.name: "servicio",
    MEDICINE.name: "medicamento",
}


def dim_calendar(
    spark: SparkSession,
    source: Source,
    load_date: date = DEFAULT_LOAD_DATE,
    span: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build the date dimension with one row per day in `span`, keyed from 1.

    Includes English month and day names, and weekend and holiday flags.
    """
    holidays_df = (
        open_care_sources(spark, source)["festivo"]
        .groupBy(F.col("fecha").alias("date"))
        .agg(F.min("nombre").alias("holiday"), F.count("*").alias("listings"))
    )
    dates_df = with_calendar_fields(generate_date_range(spark, *span, "date")).join(
        holidays_df, "date", "left"
    )
    calendar_df = dates_df.withColumns(
        {
            CALENDAR.key: F.datediff("date", F.lit(span[0])) + 1,
            "weekday": F.weekday("date"),
            "day_of_year": F.dayofyear("date"),
            "day_of_month": F.col("day"),
            "month_str": F.date_format("date", "MMMM"),
            "day_str": F.date_format("date", "EEEE"),
            "date_str": F.col("date").cast("string"),
            "is_holiday": F.isnotnull("listings"),
            "weekend": is_weekend("date"),
        }
    )
    return conform(calendar_df, CALENDAR, load_date)


def dim_provider(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the provider dimension, keeping rows that share an ID but differ in other columns."""
    return _build_catalogue_dimension(
        open_care_sources(spark, source), PROVIDER, load_date
    )


def dim_doctor(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the doctor dimension, with one row per doctor and provider."""
    return _build_catalogue_dimension(
        open_care_sources(spark, source), DOCTOR, load_date
    )


def dim_service(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the service dimension, with one row per service and cost."""
    return _build_catalogue_dimension(
        open_care_sources(spark, source), SERVICE, load_date
    )


def dim_medicine(spark: SparkSession, source: Source) -> DataFrame:
    """Build the medicine dimension, with one row per medicine and price."""
    return _build_catalogue_dimension(open_care_sources(spark, source), MEDICINE)


def dim_person(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the person dimension from each member's latest record.

    Withdrawn members are included. Invalid birth dates become null.
    """
    return build_person_dimension(
        _assign_person_keys(open_care_sources(spark, source), PERSON.attributes),
        load_date,
    )


def dim_demographics(
    spark: SparkSession, source: Source, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the demographic dimension, with ages as of the load date.

    Members whose latest record has no user type are excluded.
    """
    members_df = latest_records(
        open_care_sources(spark, source)["afiliado"], _get_demographic_columns()
    )
    return build_demographic_dimension(_assign_demographic_keys(members_df), load_date)


def dim_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Build the diagnosis dimension, with one row per member, diagnosis and visit date."""
    diagnoses_df = extract_diagnoses(open_care_sources(spark, source)["atencion"])
    return conform(with_surrogate_key(diagnoses_df, DIAGNOSIS.key), DIAGNOSIS)


def extract_diagnoses(requests_df: DataFrame) -> DataFrame:
    """Select member ID, diagnosis and visit date, dropping requests with a null ID or diagnosis."""
    valid_df = requests_df.dropna(subset=["id_usuario", "diagnostico"])
    diagnoses_df = valid_df.select(
        "id_usuario", "diagnostico", F.to_date("fecha_atencion")
    )
    return diagnoses_df.toDF(*DIAGNOSIS.attributes)


def number_members(care: Tables) -> DataFrame:
    """Return each member's latest record with a person key and a nullable demographic key.

    The result feeds both member dimensions, the withdrawal fact and all member lookups.
    """
    columns = [
        *PERSON.attributes,
        *_get_demographic_columns(),
        "fecha_retiro",
        "cambio_a_eps",
    ]
    members_df = _assign_person_keys(care, list(dict.fromkeys(columns)))
    incomplete_df = members_df.filter(
        " OR ".join(f"{name} IS NULL" for name in DEMOGRAPHICS.required)
    )
    return _assign_demographic_keys(members_df).unionByName(
        incomplete_df, allowMissingColumns=True
    )


def build_person_dimension(members_df: DataFrame, load_date: date) -> DataFrame:
    """Build the person dimension from members with surrogate keys already assigned."""
    person_df = members_df.withColumn(
        "fecha_nacimiento", parse_date("fecha_nacimiento")
    )
    return conform(person_df, PERSON, load_date)


def build_demographic_dimension(members_df: DataFrame, load_date: date) -> DataFrame:
    """Build the demographic dimension from members with surrogate keys already assigned."""
    demographics_df = members_df.filter(F.isnotnull(DEMOGRAPHICS.key)).withColumns(
        {
            "edad": age_in_years(parse_date("fecha_nacimiento"), F.lit(load_date)),
            "sexo": F.substring("sexo", 1, 1),
        }
    )
    return conform(demographics_df, DEMOGRAPHICS)


def build_dimensions(
    spark: SparkSession,
    source: Source,
    tables: Collection[str],
    load_date: date = DEFAULT_LOAD_DATE,
    span: tuple[date, date] = DEFAULT_CALENDAR,
) -> dict[str, DataFrame]:
    """Build the dimensions named in `tables` concurrently, excluding person and demographics."""
    care = open_care_sources(spark, source)
    builders = {
        CALENDAR.name: partial(dim_calendar, spark, care, load_date, span),
        PROVIDER.name: partial(dim_provider, spark, care, load_date),
        DOCTOR.name: partial(dim_doctor, spark, care, load_date),
        SERVICE.name: partial(dim_service, spark, care, load_date),
        DIAGNOSIS.name: partial(dim_diagnosis, spark, care),
        MEDICINE.name: partial(dim_medicine, spark, care),
    }
    return run_concurrently(
        spark, {name: builders[name] for name in builders if name in tables}
    )


def deduplicate_catalogue(care: Tables, schema: TableSchema) -> DataFrame:
    """Keep the row that facts reference for each natural key, without assigning surrogate keys."""
    natural_key, *order_columns = schema.attributes
    return keep_first(
        care[_CATALOGUE_SOURCE_TABLES[schema.name]], [natural_key], order_columns
    )


def _build_catalogue_dimension(
    care: Tables, schema: TableSchema, load_date: date | None = None
) -> DataFrame:
    catalogue_df = care[_CATALOGUE_SOURCE_TABLES[schema.name]].select(
        *schema.attributes
    )
    return conform(with_surrogate_key(catalogue_df, schema.key), schema, load_date)


def _get_demographic_columns() -> list[str]:
    return [name for name in DEMOGRAPHICS.attributes if name != "edad"]


def _assign_person_keys(care: Tables, columns: Sequence[str]) -> DataFrame:
    members_df = latest_records(care["afiliado"], columns)
    return number_rows(members_df, PERSON.key, [MEMBER_ID], unique=True)


def _assign_demographic_keys(members_df: DataFrame) -> DataFrame:
    complete_df = members_df.dropna(subset=list(DEMOGRAPHICS.required))
    return number_rows(complete_df, DEMOGRAPHICS.key, [MEMBER_ID], unique=True)
