"""Change history for member demographics. The dimensions keep only the latest record."""

from pyspark.sql import DataFrame, SparkSession

from starloom.care.records import (
    MEMBER_ID,
    RECORD_ORDER,
    filter_identified_records,
    get_distinct_requests,
)
from starloom.operators.grain import keep_last
from starloom.operators.history import join_as_of, build_scd2_versions
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source

TRACKED_COLUMNS = ("id_ips", "municipio", "estracto", "estado_civil")


def demographics_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build SCD Type 2 history for provider, municipality, income band and marital status.

    If a member has several records with the same effective time, the highest record ID is used.
    """
    records_df = filter_identified_records(open_care_sources(spark, source)["afiliado"])
    tracked_df = records_df.select(MEMBER_ID, *RECORD_ORDER, *TRACKED_COLUMNS)
    deduped_df = keep_last(tracked_df, [MEMBER_ID, "actualizado"], ["id_registro"])
    return build_scd2_versions(deduped_df, MEMBER_ID, "actualizado", TRACKED_COLUMNS)


def demographics_as_of_request(spark: SparkSession, source: Source) -> DataFrame:
    """Join requests to the member's provider, municipality and income band as of request time."""
    care = open_care_sources(spark, source)
    requests_df = get_distinct_requests(care, "id_usuario", "fecha_hora_solicitud")
    return join_as_of(
        requests_df.withColumnRenamed("fecha_hora_solicitud", "requested_at"),
        care["afiliado"].select(
            MEMBER_ID, *RECORD_ORDER, "id_ips", "municipio", "estracto"
        ),
        keys=("id_usuario", MEMBER_ID),
        times=("requested_at", "actualizado"),
        tie_break="id_registro",
    )
