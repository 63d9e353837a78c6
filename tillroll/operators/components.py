"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``component``, given undirected edges in columns ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes absent from the result are isolated.
    Each iteration merges every node into the neighbour with the smallest hash. This shrinks
    the graph by a constant factor, so even a long chain takes only O(log n) iterations.
    No join follows an aggregation on its join key, so AQE can split skewed partitions.
    """
    mappings = []
    remaining_edges = _materialize_edges(edges)
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_choose_neighbours(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = _materialize_edges(
            _contract_edges(remaining_edges, mappings[-1])
        )
    if not mappings:
        return remaining_edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a != b").distinct())


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = F.xxhash64("a", F.lit(seed))
    hash_b = F.xxhash64("b", F.lit(seed))
    min_hash_node = F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b"))
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min_by(min_hash_node, F.least(hash_a, hash_b)).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return mapped_edges.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
