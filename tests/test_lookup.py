from __future__ import annotations

import pytest

from caremart.operators.graph import contracted
from caremart.operators.lookup import Lookup
from caremart.operators.pairing import join_many_to_many
from caremart.sizing import BROADCAST_ROWS, SINGLE_TASK_ROWS
from tests.support import (
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.setting, "0")
    session.conf.set(SINGLE_TASK_ROWS.setting, "400")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def create_skewed_df(spark, hot_key: str):
    key_expr = f"if(id % 3 = 0, {hot_key}, id % 500)"
    return spark.range(30_000).selectExpr("id AS row_id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unbroadcast, how):
    skewed_df = create_skewed_df(unbroadcast, "if(id % 2 = 0, 7, NULL)")
    lookup_df = unbroadcast.range(600).selectExpr("id % 400 AS key", "id AS version")
    joined_df = Lookup.counted(lookup_df).join(skewed_df, "key", how=how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(unbroadcast, hot_key):
    skewed_df = create_skewed_df(unbroadcast, hot_key)
    lookup_df = unbroadcast.range(500).selectExpr("id AS key", "-id AS value")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(
            Lookup.counted(lookup_df).join(skewed_df, "key", how="left")
        )
        < 1 / 5
    )


def test_contraction_distributes_high_degree_node_edges_across_partitions(unbroadcast):
    edges_df = unbroadcast.range(30_000).selectExpr(
        "id AS a", "if(id % 3 = 0, 7, id + 1) AS b"
    )
    leader_lookup = Lookup.counted(
        unbroadcast.range(30_001).selectExpr("id AS node", "id AS leader")
    )
    assert get_max_partition_fraction(contracted(edges_df, leader_lookup)) < 1 / 5


def test_many_to_many_join_distributes_hot_key_across_partitions(unbroadcast):
    doses_df, results_df = (
        unbroadcast.range(300).selectExpr("if(id < 200, 7, id) AS key", f"id AS {name}")
        for name in ("dose", "result")
    )
    baseline_df = doses_df.join(results_df, "key")
    balanced_df = join_many_to_many(doses_df, results_df, ["key"])
    assert collect_sorted_rows(balanced_df) == collect_sorted_rows(baseline_df)
    assert (
        get_max_partition_fraction(balanced_df)
        < 1 / 4
        < get_max_partition_fraction(baseline_df)
    )


def test_lookup_is_broadcast_only_within_row_threshold(unbroadcast):
    df = unbroadcast.range(100).selectExpr("id AS row_id", "id AS key")
    assert "Broadcast" in get_physical_plan(
        Lookup(unbroadcast.range(1), 0).matching(df, "key")
    )
    assert "Broadcast" not in get_physical_plan(
        Lookup(unbroadcast.range(1), 1).matching(df, "key")
    )


def test_semi_join_matches_keys_by_position_and_preserves_columns(either_session):
    df = either_session.range(14).selectExpr(
        "id AS row_id", "int(id % 2) AS a", "'x' AS b"
    )
    lookup_df = create_df(
        either_session, "p int, q string", *((n, "x") for n in range(1, 9)), (1, "x")
    )
    assert collect_sorted_rows(
        Lookup.materialized(lookup_df).matching(df, "a", "b")
    ) == [(n, 1, "x") for n in range(1, 14, 2)]
