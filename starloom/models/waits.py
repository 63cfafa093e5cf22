"""Predict care request wait times with an additive model of the log wait.

Effects are fitted sequentially, each as the mean residual of the previous fit. This takes one
aggregation per effect, and unseen categories contribute 0.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.dimensions import deduplicate_catalogue
from starloom.care.layouts import DOCTOR
from starloom.care.records import get_distinct_requests
from starloom.functions.dates import timestamp_ntz_literal
from starloom.operators.joins import lookup
from starloom.runtime import checkpoint
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source

# Prior weight per factor, strongest factor first. Each weight is a pseudo-count of zero-effect
# requests, which shrinks the estimates for rare categories toward zero.
_FACTOR_PRIOR_WEIGHTS = {"servicio_pos": 1, "id_ips": 20, "weekday": 20}


def wait_time_model(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on requests with valid waits before `cutoff`, and predict those on or after it."""
    care = open_care_sources(spark, source)
    doctors = deduplicate_catalogue(care, DOCTOR).select("cedula", "id_ips")
    requests = get_distinct_requests(
        care, "servicio_pos", "id_medico", "fecha_solicitud", "valid_wait"
    )
    valid_df = requests.dropna(subset="valid_wait").withColumn(
        "weekday", F.weekday("fecha_solicitud")
    )
    features_df = checkpoint(lookup(valid_df, doctors, {"id_medico": "cedula"}))
    is_train = F.col("fecha_solicitud") < timestamp_ntz_literal(cutoff)
    log_wait = F.log1p("valid_wait")

    intercept = features_df.filter(is_train).agg(F.avg(log_wait)).first()[0] or 0.0
    fitted_df = features_df.withColumn("fit", F.lit(intercept))
    for factor, prior_weight in _FACTOR_PRIOR_WEIGHTS.items():
        effect = F.sum(log_wait - F.col("fit")) / (F.count("*") + prior_weight)
        effects = checkpoint(
            fitted_df.filter(is_train).groupBy(factor).agg(effect.alias("effect"))
        )
        updated_fit = F.col("fit") + F.coalesce("effect", F.lit(0.0))
        fitted_df = (
            lookup(fitted_df, effects, [factor])
            .withColumn("fit", updated_fit)
            .drop("effect")
        )

    return fitted_df.filter(~is_train).select(
        "codigo_servicio",
        F.col("valid_wait").alias("wait_seconds"),
        F.greatest(F.expm1("fit"), F.lit(0.0)).alias("predicted_seconds"),
    )
