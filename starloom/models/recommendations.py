"""Product recommendations from customer clusters, found by label propagation over purchases.

Labels propagate between customers and products so that customers with similar purchases share a
cluster. A product's score for a customer is its purchase rate in their cluster, smoothed toward
its global purchase rate. Every step is linear in the number of purchases: the exact top-k
products under this score are found without generating product pairs or customer pairs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.amounts import safe_divide
from starloom.functions.dates import timestamp_ntz_literal
from starloom.operators.grain import keep_last, repeat_rows
from starloom.operators.joins import lookup, lookup_skewed
from starloom.operators.ordered import number_rows, with_preceding_sum
from starloom.runtime import checkpoint
from starloom.sales.orders import internet_orders
from starloom.sources.declared import Source
from starloom.sources.sales import open_sales_sources

# Seed clusters with products that have about this multiple of the mean buyer count: popular enough
# to link customers, but not best sellers, which carry no signal about preferences.
_SEED_POPULARITY = 4
# Weight of the global popularity prior, as a pseudo-count of cluster members.
_PRIOR_MEMBERS = 10


def product_recommendations(
    spark: SparkSession,
    source: Source,
    before: date = date(2024, 7, 1),
    places: int = 10,
) -> DataFrame:
    """Recommend new products to each customer from online purchases made prior to `before`."""
    sales = open_sales_sources(spark, source)
    orders = internet_orders(sales).filter(
        F.col("orderdate") < timestamp_ntz_literal(before)
    )
    order_lines = (
        sales["salesorderdetail"].select("salesorderid", "productid").distinct()
    )
    return recommend(
        order_lines.join(orders, "salesorderid").select("customerid", "productid"),
        places,
    )


def recommend(
    raw_purchases: DataFrame, places: int, num_iterations: int = 1
) -> DataFrame:
    """Return the top unpurchased products per `customerid`, with rank (`place`) and `score`."""
    purchases = checkpoint(raw_purchases.distinct())
    products = purchases.groupBy("productid").agg(F.count("*").alias("buyers"))
    products = number_rows(
        products.withColumn("rarity", -F.col("buyers")), "rank", ["rarity"]
    )
    customer_clusters = cluster_customers(purchases, products, num_iterations)

    # At most `owned` candidates are dropped as already purchased, so lower ranks are never needed.
    max_rank = F.col("owned") + places
    rankings = _rank_cluster_products(
        purchases, products, customer_clusters.withColumn("depth", max_rank)
    )
    candidates = lookup(
        repeat_rows(customer_clusters, max_rank, "rank"),
        rankings,
        ["taste", "rank"],
        "inner",
    )
    rank_window = Window.partitionBy("customerid").orderBy("rank")
    return (
        candidates.join(purchases, ["customerid", "productid"], "left_anti")
        .select(
            "customerid",
            F.row_number().over(rank_window).alias("place"),
            "productid",
            "score",
        )
        .filter(F.col("place") <= places)
    )


def cluster_customers(
    purchases: DataFrame, products: DataFrame, num_iterations: int
) -> DataFrame:
    """Return each customer's cluster label (`taste`) and purchased product count (`owned`)."""
    target_buyers = products.agg(F.avg("buyers") * _SEED_POPULARITY).scalar()
    seeds = products.withColumn("misfit", F.abs(F.log(F.col("buyers") / target_buyers)))
    customer_clusters = checkpoint(
        _join_products(purchases, seeds)
        .groupBy("customerid")
        .agg(
            F.min_by("productid", F.struct("misfit", "productid")).alias("taste"),
            F.count("*").alias("owned"),
        )
    )
    for _ in range(num_iterations):
        product_clusters = _assign_product_clusters(
            purchases, products, customer_clusters
        )
        customer_clusters = checkpoint(
            _reassign_customer_clusters(purchases, product_clusters)
        )
    return customer_clusters


def _join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_skewed(df, products, ["productid"], frequency="buyers")


def _count_buyers_by_cluster(
    purchases: DataFrame, customer_clusters: DataFrame
) -> DataFrame:
    """Count the buyers of each product in each cluster."""
    grouped = lookup(purchases, customer_clusters, ["customerid"]).groupBy(
        "taste", "productid"
    )
    return grouped.agg(F.count("*").alias("group_buyers"))


def _assign_product_clusters(
    purchases: DataFrame, products: DataFrame, customer_clusters: DataFrame
) -> DataFrame:
    """Assign each product its most over-represented buyer cluster, with that `excess` share."""
    share = safe_divide(F.count("*"), F.lit(customer_clusters.count()))
    cluster_shares = customer_clusters.groupBy("taste").agg(share.alias("share"))
    buyer_counts = lookup(
        _count_buyers_by_cluster(purchases, customer_clusters),
        cluster_shares,
        ["taste"],
    )
    buyer_counts = _join_products(buyer_counts, products)
    # Decimal sums are order-independent, which keeps cluster assignments deterministic.
    excess_share = (safe_divide("group_buyers", "buyers") - F.col("share")).cast(
        "decimal(8,6)"
    )
    votes = buyer_counts.select(
        "productid", "buyers", "taste", excess_share.alias("excess")
    )
    return checkpoint(keep_last(votes, ["productid"], ["excess", "taste"]))


def _reassign_customer_clusters(
    purchases: DataFrame, product_clusters: DataFrame
) -> DataFrame:
    """Reassign each customer to the cluster with the highest weighted vote from their products."""
    return (
        _join_products(purchases, product_clusters)
        .groupBy("customerid", "taste")
        .agg(F.sum("excess").alias("vote"), F.count("*").alias("owned"))
        .groupBy("customerid")
        .agg(
            F.max_by("taste", F.struct("vote", "taste")).alias("taste"),
            F.sum("owned").alias("owned"),
        )
    )


def _rank_cluster_products(
    purchases: DataFrame, products: DataFrame, customer_clusters: DataFrame
) -> DataFrame:
    """Rank each cluster's candidate products by `score`.

    Candidates are the cluster's purchases plus enough best sellers to fill any member's list.
    """
    clusters = customer_clusters.groupBy("taste").agg(
        F.count("*").alias("size"), F.max("depth").alias("depth")
    )
    best_sellers = lookup(
        repeat_rows(clusters, F.col("depth"), "rank"), products, ["rank"], "inner"
    )
    candidates = (
        _count_buyers_by_cluster(purchases, customer_clusters)
        .unionByName(
            best_sellers.select("taste", "productid", F.lit(0).alias("group_buyers"))
        )
        .groupBy("taste", "productid")
        .agg(F.sum("group_buyers").alias("group_buyers"))
    )
    prior = _PRIOR_MEMBERS * safe_divide("buyers", F.lit(customer_clusters.count()))
    score = (F.col("group_buyers") + prior) / (F.col("size") + _PRIOR_MEMBERS)
    enriched_df = lookup(
        lookup(candidates, clusters, ["taste"]), products, ["productid"]
    )
    scored_df = enriched_df.select("taste", "productid", score.alias("score"))
    ranked_df = with_preceding_sum(
        scored_df, ["taste"], [F.desc("score"), "productid"], {"rank": F.lit(1)}
    )
    return ranked_df.withColumn("rank", F.col("rank") + 1)
