"""Predict member withdrawal (churn) risk from demographics using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.care.records import MEMBER_ID, latest_records
from starloom.functions.parsing import parse_date, parse_integer
from starloom.runtime import checkpoint
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source

_CATEGORICAL_COLUMNS = (
    "tipo_documento",
    "sexo",
    "estado_civil",
    "tipo_discapacidad",
    "tipo_usuario",
    "nivel_escolaridad",
    "estracto",
    "proviene_otra_eps",
    "departamento",
    "id_ips",
)
_RECORD_COLUMNS = (
    MEMBER_ID,
    "id_registro",
    "fecha_retiro",
    "fecha_nacimiento",
    "salario_base",
    *_CATEGORICAL_COLUMNS,
)
# Feature hashing needs no vocabulary, so the model size is fixed and unseen categories are safe.
_NUM_FEATURES = 4096


def withdrawal_risk(
    spark: SparkSession, source: Source, hold_out_every: int = 5
) -> DataFrame:
    """Predict each member's withdrawal probability from their latest record.

    Members whose record ID is divisible by `hold_out_every` are flagged `held_out` and excluded
    from training so that they can be used for evaluation.
    """
    members = latest_records(
        open_care_sources(spark, source)["afiliado"], _RECORD_COLUMNS
    )
    features = _build_categorical_features()
    features_df = members.select(
        MEMBER_ID,
        F.isnotnull("fecha_retiro").alias("withdrawn"),
        (F.col("id_registro") % hold_out_every == 0).alias("held_out"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    examples = hasher.transform(checkpoint(features_df))
    return _fit_and_score_risk(examples).select(
        MEMBER_ID, "withdrawn", "held_out", "risk"
    )


def _build_categorical_features() -> dict[str, Column]:
    """Build the categorical feature expressions. Unparseable values become null."""
    return {
        **{name: F.lower(F.trim(name)) for name in _CATEGORICAL_COLUMNS},
        "birth_decade": F.floor(F.year(parse_date("fecha_nacimiento")) / 10).cast(
            "string"
        ),
        "pay_band": F.floor(F.log2(parse_integer("salario_base"))).cast("string"),
    }


def _fit_and_score_risk(examples: DataFrame) -> DataFrame:
    """Fit the model on the training split and add a `risk` score for every member."""
    label = F.col("withdrawn").cast("double")
    train_df = examples.filter(~F.col("held_out")).withColumn("label", label)
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return examples.withColumn("risk", F.lit(base_rate))
    # Disable standardisation so that regularisation keeps the weights of rare categories small.
    regression = LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    predictions = regression.fit(train_df).transform(examples)
    return predictions.withColumn("risk", vector_to_array("probability")[1])
