from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from caremart.analytics.wards import ward_flow_rank
from caremart.operators import graph
from caremart.operators.graph import connected_components, page_rank
from tests.support import create_df, collect_sorted_rows, fetch_duckdb_rows


def compute_exact_pagerank(
    edges: list[tuple], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank scores by solving the linear system for the stationary distribution."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_for_chain_star_cycle_and_pair(either_session):
    chain_nodes = Random(1).sample(range(-200, 0), 120)
    star_edges = [(1000, leaf) for leaf in range(900, 1000)]
    other_edges = [(1, 2), (2, 3), (3, 1), (2, 1), (2**62, 5), (5, 5), (7, 7)]
    edges_df = create_df(
        either_session,
        "a bigint, b bigint",
        *pairwise(chain_nodes),
        *star_edges,
        *other_edges,
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    expected = [sorted(chain_nodes), [1, 2, 3], [5, 2**62], list(range(900, 1001))]
    assert sorted(nodes_by_component.values()) == expected


def test_stars_and_cliques_contract_in_one_iteration(spark, monkeypatch):
    calls, original_contracted = [], graph.contracted
    monkeypatch.setattr(
        graph, "contracted", lambda *args: calls.append(1) or original_contracted(*args)
    )
    edges = [*((0, leaf) for leaf in range(1, 3000)), *combinations(range(-30, 0), 2)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", *edges))
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (30,),
        (3000,),
    ]
    assert len(calls) == 1


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", (1, 1), (2, None))
    )
    assert components_df.columns == ["node", "component"]
    assert components_df.isEmpty()


def test_page_rank_with_skewed_out_degree(strained):
    edges = [(0, leaf, leaf) for leaf in range(1, 20)]
    edges_df = create_df(
        strained, "source bigint, target bigint, weight bigint", *edges
    )
    ranks_df = page_rank(edges_df, tolerance=1e-2)
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        compute_exact_pagerank(edges), abs=1e-3
    )


def test_page_rank_with_dangling_node_and_slow_mixing_cycle(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 5), (3, 4, 1), (5, 3, 2)]
    ranks_df = page_rank(
        create_df(spark, "source bigint, target bigint, weight bigint", *edges), 0.6
    )
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        compute_exact_pagerank(edges, 0.6), abs=1e-8
    )


def test_ward_flow_rank_matches_exact_page_rank(spark, awkward_dir):
    transfers = fetch_duckdb_rows(
        "SELECT prev_ward_id, curr_ward_id, 1 FROM transfers WHERE prev_ward_id <> curr_ward_id",
        awkward_dir,
    )
    assert collect_sorted_rows(ward_flow_rank(spark, awkward_dir)) == [
        (
            ward,
            sum(target == ward for _, target, _ in transfers),
            sum(source == ward for source, _, _ in transfers),
            pytest.approx(score, abs=1e-8),
        )
        for ward, score in compute_exact_pagerank(transfers).items()
    ]


def test_ward_flow_rank_is_empty_without_transfers(spark, empty_dir):
    ranks_df = ward_flow_rank(spark, empty_dir)
    assert ranks_df.columns == ["ward_id", "moves_in", "moves_out", "score"]
    assert ranks_df.isEmpty()
