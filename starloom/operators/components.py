"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.runtime import checkpoint, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns `node` and `component` (the ID of a representative node) for every node that has a
    neighbour other than itself.

    Each iteration merges every node into its minimum-hash neighbour. This removes a constant
    fraction of the nodes on average, so even a long chain takes O(log n) iterations, each on a
    smaller graph. Neighbours are aggregated without building adjacency lists, so high-degree
    nodes are safe.
    """
    mappings = []
    with temporary_tables(edges.sparkSession) as materialise:
        graph = materialise(_simplify_graph(edges.toDF("a", "b")))
        while not graph.isEmpty():
            mapping = checkpoint(_find_min_hash_neighbours(graph, seed=len(mappings)))
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                mapped_edges = lookup(graph, mapping, {endpoint: "node"})
                graph = mapped_edges.withColumn(endpoint, F.col("component")).drop(
                    "component"
                )
            graph = materialise(_simplify_graph(graph))

    labels = mappings.pop() if mappings else edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        resolved_df = lookup(mapping.toDF("node", "_next"), labels, {"_next": "node"})
        labels = resolved_df.select(
            "node", F.coalesce("component", "_next").alias("component")
        )
    return labels


def _simplify_graph(graph: DataFrame) -> DataFrame:
    """Remove self-loops, edges with a null endpoint and duplicate edges."""
    valid_edges = graph.filter(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = graph.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("_offer"),
        F.least(hash_a, hash_b).alias("_hash"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("_offer", "_hash").alias("component")
    )
