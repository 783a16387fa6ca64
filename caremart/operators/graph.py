"""Graph algorithms as iterative joins. Intermediate results are materialized to truncate lineage."""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all
from caremart.scratch import materialize, materialize_with_metrics

_ITERATIONS_PER_CHECK = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its connected `component`.

    Each iteration contracts every node into a nearby node with a low hash, using a new salt each
    time. Stars and cliques collapse in one iteration, and any graph shrinks by a constant factor
    on average, so long chains need only O(log n) progressively smaller iterations (based on
    Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The same joins
    run regardless of graph size, until no edges remain. Nodes with only self-loops are excluded.
    """
    contractions = []
    edges, metrics = materialize_with_metrics(_normalize_edges(edges))
    while metrics["row_count"]:
        contractions.append(
            Lookup.materialized(_select_leaders(edges, salt=len(contractions)))
        )
        edges, metrics = materialize_with_metrics(
            _normalize_edges(contracted(edges, contractions[-1]))
        )
    if not contractions:
        return edges.toDF("node", "component")

    final_leaders = contractions.pop()
    components = Lookup(
        final_leaders.table.toDF("node", "component"), final_leaders.row_count
    )
    for leaders in reversed(contractions):
        labelled = components.join(
            leaders.table, "leader", how="left", spread_by=["node"]
        )
        labelled = labelled.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        components = Lookup.materialized(labelled)
    return components.table


def contracted(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each edge endpoint with its `leader`, handling skew from high-degree nodes."""
    a_mapped = leaders.join(edges, "a", spread_by=["b"]).withColumnRenamed(
        "leader", "to_a"
    )
    both_mapped = leaders.join(a_mapped, "b", spread_by=["a"], origin=edges)
    return both_mapped.selectExpr("to_a AS a", "leader AS b")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank over the edge list (`source`, `target`, `weight`).

    Returns `node`, `weight_in`, `weight_out` and `score`. The random walk follows an edge with
    probability `damping`; otherwise, or at a dangling node, it teleports to a random node.
    Teleports go through one virtual node, so an iteration is a single join with no global sum.
    The join handles skew from that node and any other with a high out-degree.
    """
    edges = materialize(edges)
    nodes = Lookup.materialized(_sum_node_weights(edges))
    if not nodes.row_count:
        return nodes.table.withColumn("score", F.lit(0.0))
    uniform_prob = 1 / nodes.row_count
    transitions = materialize(_build_transitions(edges, nodes, damping, uniform_prob))

    scores = nodes.table.selectExpr(
        f"{_place('node')} AS place", f"{uniform_prob}D AS score"
    )
    worst_case_rate = max(damping, 0.5)
    for _ in range(
        ceil(log(tolerance / 2, worst_case_rate) / _ITERATIONS_PER_CHECK) + 1
    ):
        scores, metrics = materialize_with_metrics(
            _run_power_iterations(scores, transitions, n_places=nodes.row_count + 1),
            change="sum(abs(change))",
            on_nodes="sum(if(place.node IS NULL, 0, score))",
        )
        if metrics["change"] < tolerance:
            break
    ranks = scores.selectExpr("place.node", f"score / {metrics['on_nodes']}D AS score")
    return nodes.table.join(ranks, "node")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges without self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Select the `leader` that each node is contracted into.

    A node's `choice` is its neighbour with the lowest hash. Its `leader` is that neighbour or the
    neighbour's own choice, whichever has the lower hash.
    """

    def hash_sql(node: str) -> str:
        return f"xxhash64({salt}, {node})"

    first_hop = Lookup.materialized(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(*alias_columns(choice=f"min_by(neighbour, {hash_sql('neighbour')})"))
    )
    second_hop = Lookup(first_hop.table.toDF("node", "onward"), first_hop.row_count)
    return second_hop.join(first_hop.table, "choice", spread_by=["node"]).selectExpr(
        "node",
        f"if({hash_sql('choice')} < {hash_sql('onward')}, choice, onward) AS leader",
    )


def _sum_node_weights(edges: DataFrame) -> DataFrame:
    incoming = edges.selectExpr(
        "target AS node", "weight AS weight_in", "0 AS weight_out"
    )
    outgoing = edges.selectExpr(
        "source AS node", "0 AS weight_in", "weight AS weight_out"
    )
    sums = alias_columns(weight_in="sum(weight_in)", weight_out="sum(weight_out)")
    return incoming.unionByName(outgoing).groupBy("node").agg(*sums)


def _place(node: str | None) -> str:
    """Build the SQL join key for a node, or for the virtual teleport node if `node` is None."""
    return f"struct(bigint({node or 'NULL'}) AS node)"


def _build_transitions(
    edges: DataFrame, nodes: Lookup, damping: float, uniform_prob: float
) -> DataFrame:
    """Compute the probability `p` of each transition.

    The teleport node has a self-loop with probability 0.5 to prevent oscillation.
    """

    def to_transitions(
        df: DataFrame, source: str | None, target: str | None, p: str
    ) -> DataFrame:
        return df.select(
            *alias_columns(place=_place(source), next_place=_place(target), p=p)
        )

    weighted_edges = nodes.join(edges, "source", spread_by=["target"])
    return union_all(
        [
            to_transitions(
                weighted_edges, "source", "target", f"{damping}D * weight / weight_out"
            ),
            to_transitions(
                nodes.table, "node", None, f"if(weight_out > 0, 1 - {damping}D, 1)"
            ),
            to_transitions(nodes.table, None, "node", f"{uniform_prob}D / 2"),
            to_transitions(
                edges.sparkSession.range(1, numPartitions=1), None, None, "0.5D"
            ),
        ]
    )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, n_places: int
) -> DataFrame:
    """Run a batch of power iterations; `change` is each score's delta in the last iteration."""

    def propagate(df: DataFrame) -> DataFrame:
        joined = Lookup(df, n_places).join(
            transitions, "place", spread_by=["next_place"]
        )
        return joined.selectExpr(
            "next_place AS place", "score * p AS score", "change * p AS change"
        )

    def sum_contributions(df: DataFrame) -> DataFrame:
        return df.groupBy("place").agg(
            *alias_columns(score="sum(score)", change="sum(change)")
        )

    # The update is linear, so the first iteration's delta can be propagated with the scores.
    inflow = propagate(scores.selectExpr("place", "score", "score AS change"))
    outflow = scores.selectExpr("place", "0D AS score", "-score AS change")
    scores = sum_contributions(inflow.unionByName(outflow))
    for _ in range(_ITERATIONS_PER_CHECK - 1):
        scores = sum_contributions(propagate(scores))
    return scores
