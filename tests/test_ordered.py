"""Tests for order-dependent operators: windows, surrogate keys, latest rows and quantiles."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.operators.incremental import filter_new_rows
from caremart.operators.keys import assign_consecutive_keys
from caremart.operators.ordered import (
    lead_value,
    lag_value,
    running_max,
    running_sum,
    with_window_columns,
)
from caremart.operators.quantiles import (
    compute_cumulative_counts,
    compute_exact_quantiles,
)
from caremart.operators.relational import get_latest_rows
from caremart.sizing import SINGLE_TASK_ROWS
from tests.support import (
    assert_same_rows,
    create_df,
    get_max_partition_fraction,
    collect_sorted_rows,
)


@pytest.mark.parametrize("hot_key", [1, None])
def test_chunked_window_matches_native_window(either_session, hot_key):
    rng = Random(3)
    df = create_df(
        either_session,
        "key int, place int, id int, value int",
        *(
            (
                rng.choice((hot_key, hot_key, rng.randint(2, 30))),
                rng.choice((None, 5, 5, rng.randint(0, 20))),
                n,
                rng.choice((None, rng.randint(-9, 9))),
            )
            for n in range(600)
        ),
    )
    actual_df = with_window_columns(
        df,
        ["key"],
        ["place", "id"],
        {
            "before": lag_value("value"),
            "later": lead_value("value"),
            "record": running_max("value", include_current=False),
        },
        {"changes": running_sum("int(value IS DISTINCT FROM before)")},
    )
    window = Window.partitionBy("key").orderBy("place", "id")
    expected_df = df.select(
        "*",
        F.lag("value").over(window).alias("before"),
        F.lead("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("*", F.sum(F.expr("int(value IS DISTINCT FROM before)")).over(window))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_chunked_window_distributes_single_group_with_tied_timestamps(spark):
    session = spark.newSession()
    session.conf.set(SINGLE_TASK_ROWS.setting, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(20_000).selectExpr("1 AS key", "0 AS time", "id")
    numbered_df = with_window_columns(
        df, ["key"], ["time", "id"], {"number": running_sum("1")}
    )
    assert get_max_partition_fraction(numbered_df.filter("number > 0")) < 1 / 4
    assert numbered_df.filter("number != id + 1").isEmpty()


@pytest.mark.parametrize("row_count", [None, 500])
def test_consecutive_keys_follow_sort_order_regardless_of_partitioning(
    either_session, row_count
):
    ids = Random(1).sample(range(-(10**15), 10**15), 500)
    df = create_df(either_session, "id bigint", *((n,) for n in ids)).repartition(7)
    numbered_df = assign_consecutive_keys(
        df, "key", ["id"], after=2**40, row_count=row_count
    )
    assert collect_sorted_rows(numbered_df, "key", "id") == list(
        enumerate(sorted(ids), start=2**40 + 1)
    )


def test_get_latest_rows_selects_whole_row_and_treats_null_as_oldest(spark):
    df = create_df(
        spark,
        "key int, time int, id int, value string",
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (1, None, 3, "untimed"),
        (None, None, 4, "only"),
    )
    assert collect_sorted_rows(
        get_latest_rows(df, ["key"], ["time", "id"], copies="count(*)")
    ) == [
        (None, None, 4, "only", 1),
        (1, 5, 2, None, 3),
    ]


def test_filter_new_rows_includes_late_arriving_lower_ids(either_session):
    df = either_session.range(40).selectExpr("-id AS value", "id")
    existing_df = either_session.range(0, 30, 3)
    expected = [(n,) for n in range(40) if n % 3 or n >= 30]
    assert collect_sorted_rows(filter_new_rows(df, existing_df, "id"), "id") == expected
    assert filter_new_rows(df, existing_df.filter("false"), "id").count() == 40


def test_exact_quantiles_match_numpy(either_session):
    rng = Random(2)
    sizes = {1: 400, 2: 1, 3: 2, 4: 11}
    groups = {
        key: [rng.randint(-50, 50) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    df = create_df(either_session, "key int, value int", *rows, (5, None))
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    assert_same_rows(
        collect_sorted_rows(compute_exact_quantiles(df, ["key"], "value", quantiles)),
        [
            (key, *np.quantile(group, list(quantiles.values())))
            for key, group in groups.items()
        ],
    )


def test_cumulative_counts(spark):
    df = create_df(
        spark, "key int, value int", (1, 7), (1, 3), (1, 7), (1, None), (2, 3)
    )
    assert collect_sorted_rows(compute_cumulative_counts(df, ["key"], "value")) == [
        (1, 3, 1, 1, 3),
        (1, 7, 2, 3, 3),
        (2, 3, 1, 1, 1),
    ]
