"""K-means segmentation of internet customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.reports.customers import customer_activity
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each internet customer a zero-based `segment` label. Labels are unordered.

    All three features are long-tailed, so they are log-transformed and standardised first.
    """
    customers = customer_activity(open_sales_sources(spark, source))
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "orders", "spend")
    ]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
