"""Connected components of the fingerprint graph, and component labels for documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.scratch import materialize

# Salting spreads the duplicates of one fingerprint over up to this many tasks in the label join.
NUM_SALTS = 1024


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a small edge list and the minimum node reachable from each.

    Node-to-root edges preserve the connectivity of the input, but a dense component of n nodes
    needs only n edges instead of n^2.
    """
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each node's minimum reachable node, given edges from ``node`` to a smaller ``root``.

    Component roots have no row of their own. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until only stars remain, which takes few iterations even for long chains. Each
    iteration is materialized. High-degree nodes are only aggregated or joined to a materialized
    table, so Spark can split skewed partitions.
    """
    edges = materialize(edges.select("node", "root").filter("node != root").distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges)
        if min_neighbours.filter("degree > 1").isEmpty():
            return edges
        edges = materialize(_small_star(_large_star(edges, min_neighbours)))


def distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate by ``fingerprint``, with a count (``copies``) and minimum id (``first_id``)."""
    aggregations = F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    return materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))


def with_component_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected component's ``root`` to each distinct fingerprint."""
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = nodes.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def label_documents(
    fingerprints: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label each document with its ``component_id`` and the columns of its fingerprint's node."""
    with_roots = materialize(with_component_root(nodes, edges))
    min_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = with_roots.join(min_ids, "root").drop("root", "first_id")
    salted = fingerprints.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(NUM_SALTS))
    )
    salted_labels = (
        salted.select("fingerprint", "salt").distinct().join(labels, "fingerprint")
    )
    return salted.join(salted_labels, ["fingerprint", "salt"]).drop("salt")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour and ``degree`` of each node that has a smaller neighbour."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, smaller)")
    aggregations = F.min("smaller").alias("lowest"), F.count("*").alias("degree")
    return materialize(endpoints.groupBy("node").agg(*aggregations).dropna())


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    next_roots = min_neighbours.selectExpr("node AS root", "lowest")
    return edges.join(next_roots, "root", "left").selectExpr(
        "node", "nvl(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    node_expr = "if(root = lowest, node, root) AS node"
    return (
        edges.join(min_roots, "node").selectExpr(node_expr, "lowest AS root").distinct()
    )
