"""Healthcare reports: wait times, medicines, withdrawals and episodes of care."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.care.dimensions import deduplicate_catalogue
from starloom.care.layouts import DOCTOR, MEDICINE, SERVICE
from starloom.care.records import (
    extract_deliveries,
    latest_records,
    get_distinct_requests,
)
from starloom.functions.amounts import safe_divide
from starloom.functions.dates import month_key
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.joins import lookup
from starloom.operators.quantiles import summarize_distribution
from starloom.runtime import checkpoint
from starloom.sources.care import open_care_sources
from starloom.sources.declared import Source


def wait_times_by_provider(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly request counts, mean wait and exact wait percentiles per doctor's provider.

    Wait times are in seconds. `timed` counts requests with a non-null, non-negative wait time.
    """
    care = open_care_sources(spark, source)
    doctors = deduplicate_catalogue(care, DOCTOR).select("cedula", "id_ips")
    requests = get_distinct_requests(care, "id_medico", "fecha_solicitud", "valid_wait")
    with_month = requests.withColumn("month", month_key("fecha_solicitud"))
    with_provider = lookup(with_month, doctors, {"id_medico": "cedula"})
    percentiles = {"median_wait": 50, "p90_wait": 90}
    stats = summarize_distribution(
        with_provider, ["id_ips", "month"], "valid_wait", percentiles
    )
    return stats.withColumnsRenamed(
        {"rows": "requests", "values": "timed", "mean": "mean_wait"}
    )


def medicine_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly deliveries, patients, spend and share of total spend per medicine."""
    care = open_care_sources(spark, source)
    prices = deduplicate_catalogue(care, MEDICINE).select("codigo", "precio")
    yearly_spend = checkpoint(
        extract_deliveries(care, "id_usuario")
        .groupBy(F.year("fecha_entrega").alias("year"), "codigo")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("id_usuario").alias("patients"),
        )
        .join(prices, "codigo", "left")
        .withColumn("spend", F.col("deliveries") * F.col("precio"))
        .select("year", "codigo", "deliveries", "patients", "spend")
    )
    totals = yearly_spend.groupBy("year").agg(F.sum("spend").alias("total"))
    # Safe to broadcast: one row per calendar year.
    return yearly_spend.join(F.broadcast(totals), "year").select(
        *yearly_spend.columns, safe_divide("spend", "total").alias("share")
    )


def prescription_fill_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute prescription fill rates and mean days to delivery per visit year and medicine.

    `mean_days` excludes deliveries dated before their visit.
    """
    days_to_fill = F.datediff("fecha_entrega", "fecha_atencion")
    return (
        get_distinct_requests(
            open_care_sources(spark, source), "fecha_atencion", "entregas"
        )
        .select("fecha_atencion", F.inline("entregas"))
        .filter(F.isnotnull("codigo"))
        .groupBy(F.year("fecha_atencion").alias("year"), "codigo")
        .agg(
            F.count("*").alias("prescribed"),
            F.count("fecha_entrega").alias("delivered"),
            safe_divide(F.count("fecha_entrega"), F.count("*")).alias("fill_rate"),
            F.avg(F.when(days_to_fill >= 0, days_to_fill)).alias("mean_days"),
        )
    )


def withdrawal_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute withdrawal rate and top destination insurer by province, income band and user type."""
    group_cols = ["departamento", "estracto", "tipo_usuario"]
    records = open_care_sources(spark, source)["afiliado"]
    members = latest_records(records, [*group_cols, "fecha_retiro", "cambio_a_eps"])
    has_transfers = F.isnotnull("cambio_a_eps") & (F.col("withdrawn") > 0)
    insurer_sort_key = F.when(
        has_transfers, F.struct(-F.col("withdrawn"), "cambio_a_eps")
    )
    return (
        members.groupBy(*group_cols, "cambio_a_eps")
        .agg(F.count("*").alias("members"), F.count("fecha_retiro").alias("withdrawn"))
        .groupBy(*group_cols)
        .agg(
            F.sum("members").alias("members"),
            F.sum("withdrawn").alias("withdrawn"),
            safe_divide(F.sum("withdrawn"), F.sum("members")).alias("withdrawal_rate"),
            F.min_by("cambio_a_eps", insurer_sort_key).alias("top_insurer"),
        )
    )


def care_episodes(
    spark: SparkSession, source: Source, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize patient visits into episodes with costs, splitting at gaps over `max_gap_days`."""
    care = open_care_sources(spark, source)
    visits = (
        get_distinct_requests(
            care, "id_usuario", "fecha_atencion", "id_medico", "servicio_pos"
        )
        .dropna(subset=["id_usuario", "fecha_atencion"])
        .withColumn("day", F.to_date("fecha_atencion"))
    )
    # Sessionize distinct dates so each patient's window partition has at most one row per day.
    visit_days = (
        care["atencion"]
        .select("id_usuario", F.to_date("fecha_atencion").alias("day"))
        .dropna()
        .distinct()
    )
    window = Window.partitionBy("id_usuario").orderBy("day")
    exceeds_gap = F.datediff("day", F.lag("day").over(window)) > max_gap_days
    episodes = visit_days.withColumn(
        "episode", (F.count_if(exceeds_gap).over(window) + 1).cast("int")
    )

    costs = deduplicate_catalogue(care, SERVICE).select("id_servicio_pos", "costo")
    visits_with_cost = lookup(visits, costs, {"servicio_pos": "id_servicio_pos"})
    return (
        lookup(visits_with_cost, episodes, ["id_usuario", "day"])
        .groupBy("id_usuario", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("visits"),
            F.count_distinct("id_medico").alias("doctors"),
            F.sum(F.coalesce("costo", F.lit(0))).alias("cost"),
        )
    )


def frequent_medicine_sets(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.002,
    min_prescriptions: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of co-prescribed medicines, whether or not they were dispensed.

    An itemset must appear in at least `min_prescriptions` prescriptions and `min_share` of the
    total. `medicines` lists its codes in ascending order; `support` is its share of prescriptions.
    """
    visits = open_care_sources(spark, source)["atencion"]
    prescribed = visits.select("codigo_servicio", F.explode("entregas.codigo"))
    basket_items = checkpoint(prescribed.toDF("basket", "item").dropna().distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_support_count = max(
        min_prescriptions, math.ceil(Decimal(str(min_share)) * basket_count)
    )
    return find_frequent_itemsets(basket_items, min_support_count, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("medicines"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("prescriptions"),
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )
