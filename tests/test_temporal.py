"""Tests for temporal joins and interval operators against brute-force pairwise comparisons."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import permutations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from caremart.functions.times import HOUR
from caremart.operators.intervals import CELL_COLUMNS, Intervals
from caremart.operators.temporal import (
    asof_join,
    with_previous_within,
    aggregate_event_windows,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def hour_to_timestamp(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2005, 4, 1) + timedelta(hours=hour)


def generate_timestamped_rows(seed: int, count: int, hours: int) -> list[tuple]:
    """Generate (key, time, id) rows skewed toward key 1, with duplicate and null timestamps."""
    rng = Random(seed)
    return [
        (
            rng.choice((1, 1, 1, 2, 3)),
            hour_to_timestamp(rng.choice((None, *range(hours)))),
            row_id,
        )
        for row_id in range(count)
    ]


def generate_intervals(spark, count: int = 90) -> tuple[Intervals, list[tuple]]:
    rng = Random(5)
    rows = [
        (rng.choice((1, 1, 2)), start, start + rng.choice((1, 1, 2, 3, 40)), row_id)
        for row_id, start in enumerate(rng.choices(range(150), k=count))
    ]
    df = create_df(spark, "key int, begins int, ends int, id int", *rows)
    return Intervals(df, ["key"], "begins", "ends", ["id"]), rows


def test_asof_join_matches_latest_row_at_or_before_timestamp(either_session):
    left = generate_timestamped_rows(1, 80, 30)
    right = generate_timestamped_rows(2, 120, 30)
    joined_df = asof_join(
        create_df(either_session, "key int, asked timestamp_ntz, id int", *left),
        create_df(either_session, "key int, time timestamp_ntz, step int", *right),
        ["key"],
        ("asked", "id"),
        ("time", "step"),
    )

    def find_match(key: int, as_of: datetime | None) -> tuple:
        candidates = (
            (t, step) for k, t, step in right if k == key and t and as_of and t <= as_of
        )
        return max(candidates, default=(None, None))

    assert_same_rows(
        collect_sorted_rows(joined_df), [(*row, *find_match(*row[:2])) for row in left]
    )


def test_with_previous_within_finds_previous_row_across_bucket_boundaries(spark):
    rows = list(
        {
            row[:2]: row for row in generate_timestamped_rows(3, 300, 500) if row[1]
        }.values()
    )
    df = create_df(spark, "key int, time timestamp_ntz, id int", *rows)
    expected = []
    for key, time, row_id in rows:
        candidates = [
            row[1:]
            for row in rows
            if row[0] == key and time - timedelta(hours=2) <= row[1]
        ]
        if earlier := [row for row in candidates if row[0] < time]:
            expected.append((key, time, row_id, *max(earlier)))
    assert_same_rows(
        collect_sorted_rows(
            with_previous_within(df, ["key"], "time", 2 * HOUR, ["id"])
        ),
        expected,
    )


def test_aggregate_event_windows_handles_dense_and_sparse_windows(either_session):
    windows = [row for row in generate_timestamped_rows(4, 90, 24) if row[1]]
    events = generate_timestamped_rows(6, 200, 36)
    events_df = create_df(
        either_session, "key int, time timestamp_ntz, row_id int", *events
    )
    aggregated_df = aggregate_event_windows(
        create_df(
            either_session, "key int, time timestamp_ntz, window_id int", *windows
        ),
        events_df.selectExpr("*", "row_id % 2 AS odd"),
        "key",
        ["odd"],
        6 * HOUR,
        {"events": (F.sum, "1"), "last_id": (F.max, "row_id")},
    )
    expected = []
    for key, start, window_id in windows:
        end = start + timedelta(hours=6)
        ids_in_window = [
            n for k, time, n in events if k == key and time and start <= time < end
        ]
        for odd in {n % 2 for n in ids_in_window}:
            ids = [n for n in ids_in_window if n % 2 == odd]
            expected.append((window_id, odd, len(ids), max(ids)))
    assert_same_rows(collect_sorted_rows(aggregated_df), expected)


def test_islands_merges_adjacent_intervals_only_with_join_touching(spark):
    rows = [
        (1, 0, 4, 1),
        (1, 1, 2, 2),
        (1, 3, 5, 3),
        (1, 5, 6, 4),
        (1, 8, 9, 5),
        (2, 4, 9, 6),
    ]
    df = create_df(spark, "key int, begins int, ends int, id int", *rows)
    intervals = Intervals(df, ["key"], "begins", "ends", ["id"])

    def get_island_numbers(join_touching: bool) -> list[int]:
        return [
            n
            for _, n in collect_sorted_rows(
                intervals.islands(join_touching), "id", "island_no"
            )
        ]

    assert get_island_numbers(join_touching=True) == [1, 1, 1, 1, 2, 1]
    assert get_island_numbers(join_touching=False) == [1, 1, 1, 2, 3, 1]


def test_occupancy_counts_active_intervals(either_session):
    intervals, rows = generate_intervals(either_session)
    endpoints = {(key, time) for key, *times, _ in rows for time in times}
    assert collect_sorted_rows(
        intervals.occupancy(), "key", "time", "occupancy"
    ) == sorted(
        (key, time, sum(k == key and start <= time < end for k, start, end, _ in rows))
        for key, time in endpoints
    )


def test_cell_join_matches_exactly_the_overlapping_intervals(either_session):
    intervals, rows = generate_intervals(either_session)
    cells_df = intervals.meeting_cells()
    starts_df = cells_df.filter("NOT covers").withColumnRenamed("id", "other")
    pairs = collect_sorted_rows(
        cells_df.filter("covers").join(starts_df, ["key", *CELL_COLUMNS]), "id", "other"
    )
    assert set(map(frozenset, pairs)) == {
        frozenset((a[3], b[3]))
        for a, b in permutations(rows, 2)
        if a[0] == b[0] and a[1] < b[2] and b[1] < a[2]
    }


def test_cell_count_is_bounded_by_n_log_n_when_all_intervals_overlap(spark):
    count = 2000
    nested_df = spark.range(count).selectExpr(
        "1 AS key", "id AS begins", "9999 - id AS ends", "id"
    )
    cells_df = Intervals(nested_df, ["key"], "begins", "ends", ["id"]).meeting_cells()
    assert cells_df.count() < 3 * count * count.bit_length()


@pytest.mark.parametrize("count", [90, 300], ids=["few per key", "one key crowded"])
def test_containing_returns_count_and_latest_interval_per_point(either_session, count):
    intervals, rows = generate_intervals(either_session, count)
    points = list(enumerate(product((1, 2, 3), (None, *range(-1, 191)))))
    points_df = create_df(
        either_session, "point int, key int, at int", *((n, *p) for n, p in points)
    )
    expected = []
    for point_id, (key, time) in points:
        matches = [
            (start, n)
            for k, start, end, n in rows
            if k == key and time in range(start, end)
        ]
        expected.append((point_id, len(matches), max(matches)[1] if matches else None))
    result_df = intervals.containing(points_df, "at", "point")
    assert collect_sorted_rows(result_df, "point", "count", "latest.id") == expected
