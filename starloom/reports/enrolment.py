"""Enrolment reports: monthly provider membership and requests made without insurance coverage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.care.dimensions import deduplicate_catalogue
from starloom.care.layouts import SERVICE
from starloom.care.records import (
    MEMBER_ID,
    RECORD_ORDER,
    filter_identified_records,
    get_distinct_requests,
)
from starloom.functions.dates import month_key
from starloom.operators.grain import keep_last
from starloom.operators.history import join_as_of
from starloom.operators.joins import lookup
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source

# Sentinel value the source system uses for a missing request date.
_PLACEHOLDER_DATE = date(1970, 1, 1)


def provider_enrolment(spark: SparkSession, source: Source) -> DataFrame:
    """Count members `gained` and `lost` and month-end `members` per primary provider and month.

    A member belongs to the provider on their latest record, unless it has a withdrawal date.
    Only month-end state is considered. Each provider has a row for every month from its first
    enrolment through the latest record in the dataset.
    """
    records = filter_identified_records(
        open_care_sources(spark, source)["afiliado"]
    ).select(
        MEMBER_ID,
        *RECORD_ORDER,
        F.trunc(F.to_date("actualizado"), "month").alias("month"),
        # The struct distinguishes a missing provider (null field) from a withdrawal (null struct).
        F.when(F.isnull("fecha_retiro"), F.struct("id_ips")).alias("home"),
    )

    def build_event(provider_col: str, gained: bool) -> Column:
        return F.struct(
            F.col(provider_col).alias("home"), F.lit(gained).alias("gained")
        )

    events = F.array(
        build_event("home", gained=True), build_event("former_home", gained=False)
    )
    # Partitions of both windows hold at most one row per calendar month.
    member_window, provider_window = (
        Window.partitionBy(key).orderBy("month") for key in (MEMBER_ID, "id_ips")
    )
    changes = (
        keep_last(records, [MEMBER_ID, "month"], RECORD_ORDER)
        .withColumn("former_home", F.lag("home").over(member_window))
        .filter(~F.col("home").eqNullSafe(F.col("former_home")))
        .select("month", F.inline(events))
        .filter(F.isnotnull("home"))
        .groupBy("home.id_ips", "month")
        .agg(
            F.count_if("gained").alias("gained"),
            F.count_if(~F.col("gained")).alias("lost"),
        )
        .withColumn(
            "members", F.sum(F.col("gained") - F.col("lost")).over(provider_window)
        )
        .withColumn("until", F.add_months(F.lead("month").over(provider_window), -1))
    )
    last_month = F.lit(records.agg(F.max("month")).first()[0]).cast("date")
    gap_months = F.months_between(F.coalesce("until", last_month), "month").cast("int")
    offset = F.col("months_later")
    return changes.withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), gap_months))
    ).select(
        "id_ips",
        month_key(F.add_months("month", offset)).alias("month"),
        *(
            F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("gained", "lost")
        ),
        "members",
    )


def uncovered_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return dated requests with no insurance coverage on the request date, with service costs.

    `reason` is 'no_record' if no member record was effective by the end of that day, and
    'withdrawn' if the latest effective record has an earlier withdrawal date. Coverage can't be
    determined for the placeholder date 1970-01-01, so those requests are reported as 'undated'.
    """
    care = open_care_sources(spark, source)
    requests = (
        get_distinct_requests(care, "id_usuario", "servicio_pos", "fecha_solicitud")
        .withColumn("request_day", F.to_date("fecha_solicitud"))
        .filter(F.isnotnull("request_day"))
    )
    member_history = care["afiliado"].select(
        MEMBER_ID,
        F.to_date("actualizado").alias("record_day"),
        F.struct(*RECORD_ORDER).alias("record_order"),
        "fecha_retiro",
    )
    with_membership = join_as_of(
        requests,
        member_history,
        keys=("id_usuario", MEMBER_ID),
        times=("request_day", "record_day"),
        tie_break="record_order",
    )
    is_withdrawn = F.col("fecha_retiro") < F.col("request_day")
    reason = (
        F.when(F.col("request_day") == F.lit(_PLACEHOLDER_DATE), "undated")
        .when(F.isnull("record_order"), "no_record")
        .when(is_withdrawn, "withdrawn")
    )
    uncovered = with_membership.withColumn("reason", reason).filter(
        F.isnotnull("reason")
    )
    with_cost = lookup(
        uncovered,
        deduplicate_catalogue(care, SERVICE),
        {"servicio_pos": "id_servicio_pos"},
    )
    return with_cost.select(
        "codigo_servicio", "id_usuario", "request_day", "reason", "costo"
    )
