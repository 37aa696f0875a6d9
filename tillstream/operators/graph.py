"""Graph algorithms over edge tables with the columns ``source`` and ``target``."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.files import Files
from tillstream.session import shuffle_partitions
from tillstream.workspace import (
    cached,
    materialize,
    generate_unique_path,
    write_and_reload,
    write_and_collect_metrics,
)

_EDGES_PER_TASK = 250_000
# Reusing a hash lets large components keep absorbing neighbours; reseeding breaks up any worst-case ordering.
_PASSES_PER_HASH = 4
_NON_DANGLING_MASS_SQL = "coalesce(sum(IF(out_weight IS NULL, 0, received)), 0)"


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``score``, ``in_links`` and ``out_links``.

    Edges must be distinct and have a ``weight``. A node distributes its score over its outgoing edges
    in proportion to their weights, or uniformly over all nodes if it has none. The edges are shuffled
    once; after that, only scores are shuffled.
    """
    spark = edges.sparkSession
    temp_dir = generate_unique_path(spark, "page-rank")
    edges = write_and_reload(
        edges.select("source", "target", "weight"), f"{temp_dir}/edges"
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("count_if(weight IS NULL) AS in_links"),
        F.expr("count(weight) AS out_links"),
        F.expr("sum(weight) AS out_weight"),
    )
    nodes, (node_count, non_dangling_count, edge_count) = write_and_collect_metrics(
        nodes,
        f"{temp_dir}/nodes",
        "greatest(count(*), 1)",
        "count(out_weight)",
        "coalesce(sum(out_links), 1)",
    )
    num_partitions = min(
        shuffle_partitions(spark), math.ceil(edge_count / _EDGES_PER_TASK)
    )
    # Zero-weight self-loops retain nodes with no incoming edges and propagate each node's total outgoing weight.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0 AS weight", "out_weight AS target_weight"
    )
    agg_exprs = [
        F.expr("coalesce(sum(offer * weight), 0) AS received"),
        F.expr("max(target_weight) AS out_weight"),
    ]

    # A node's score is the sum of its incoming contributions plus `base_score`, which is the same for all nodes.
    scores = nodes.selectExpr("node", "0D AS received", "out_weight")
    base_score = 1 / node_count
    non_dangling_mass = non_dangling_count / node_count
    with cached(
        edges.unionByName(self_loops, allowMissingColumns=True).repartition(
            num_partitions, "source"
        )
    ) as links:
        for iteration in range(iterations):
            contributions = scores.selectExpr(
                "node AS source",
                f"(received + {base_score}D) * {damping}D / out_weight AS offer",
            )
            scores = (
                links.join(contributions, "source")
                .groupBy(F.expr("target AS node"))
                .agg(*agg_exprs)
            )
            scores, (received_mass,) = write_and_collect_metrics(
                scores, f"{temp_dir}/scores-{iteration}", _NON_DANGLING_MASS_SQL
            )
            base_score = (1 - damping * non_dangling_mass) / node_count
            non_dangling_mass = received_mass + base_score * non_dangling_count
    ranked = scores.selectExpr("node", f"received + {base_score}D AS score").join(
        nodes.drop("out_weight"), "node"
    )
    ranked = materialize(ranked, "page-ranks")
    Files(spark, temp_dir).remove(temp_dir)
    return ranked


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by one of its members.

    Each pass merges every node into its neighbour with the smallest hash. This removes a constant fraction
    of the nodes on average, so even a long chain needs only O(log n) passes over a shrinking
    graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    spark = edges.sparkSession
    temp_dir = generate_unique_path(spark, "components")
    edges = write_and_reload(edges.select("source", "target"), f"{temp_dir}/edges")
    mappings = []
    for iteration in itertools.count():
        mappings.append(
            write_and_reload(
                _find_min_hash_neighbours(edges, seed=iteration // _PASSES_PER_HASH),
                f"{temp_dir}/merge-{iteration}",
            )
        )
        edges, (edge_count,) = write_and_collect_metrics(
            _contract_edges(edges, mappings[-1]),
            f"{temp_dir}/edges-{iteration}",
            "count(*)",
        )
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    labels = materialize(labels, "component-labels")
    Files(spark, temp_dir).remove(temp_dir)
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: itself or a neighbour, whichever has the smallest hash."""
    min_endpoint_sql = (
        f"IF(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node", f"{min_endpoint_sql} AS choice"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map each endpoint to its component and return the distinct edges between different components."""
    relabelled = edges.join(mapping.toDF("source", "one"), "source").join(
        mapping.toDF("target", "other"), "target"
    )
    cross_edges = relabelled.filter("one <> other")
    return cross_edges.selectExpr(
        "least(one, other) AS source", "greatest(one, other) AS target"
    ).distinct()
