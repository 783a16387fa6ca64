"""Interval overlap operations that use sweep-line algorithms instead of pairwise joins.

Intervals are half-open, [start, end), and must have a positive length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.operators.ordered import (
    lead_value,
    running_max,
    running_sum,
    with_window_columns,
)
from caremart.operators.temporal import asof_join
from caremart.scratch import materialize, materialize_with_metrics

CELL_COLUMNS = ("level", "cell")

_MAX_ARRAY_SIZE = 128


@dataclass(frozen=True)
class Intervals:
    """Intervals grouped by key. Only intervals with the same key can overlap.

    Attributes:
        ids: Tie-breaker columns that distinguish intervals with the same key, start and end.
    """

    rows: DataFrame
    keys: Sequence[str]
    start: str
    end: str
    ids: Sequence[str]

    def islands(self, join_touching: bool) -> DataFrame:
        """Group directly or transitively overlapping intervals (gaps and islands).

        Adds `island_no`, numbered from 1 per key in time order; `island_first`, the start and ids
        of the island's first interval; and `previous_end`, the end of the previous island, which
        is set only on that first interval.
        """
        start = F.col(self.start)
        previous_end = F.col("previous_end")
        starts_island = previous_end.isNull() | (
            start > previous_end if join_touching else start >= previous_end
        )
        return with_window_columns(
            materialize(self.rows),
            self.keys,
            [self.start, self.end, *self.ids],
            {"previous_end": running_max(self.end, include_current=False)},
            {
                "island_no": running_sum(starts_island.cast("int")),
                "island_first": running_max(
                    F.when(starts_island, F.struct(self.start, *self.ids))
                ),
            },
        ).withColumn("previous_end", F.when(starts_island, previous_end))

    def occupancy(self) -> DataFrame:
        """Count concurrent intervals, returning one row per key and boundary `time`.

        `entries` counts the intervals that start at `time`, and `occupancy` counts those active
        from `time` until `next_time`.
        """
        deltas = (
            self._boundaries()
            .groupBy(*self.keys, "time")
            .agg(
                *alias_columns(
                    change="sum(if(is_start, 1, -1))", entries="count_if(is_start)"
                )
            )
        )
        window_columns = {
            "occupancy": running_sum("change"),
            "next_time": lead_value("time"),
        }
        return with_window_columns(
            materialize(deltas), self.keys, ["time"], window_columns
        ).drop("change")

    def meeting_cells(self) -> DataFrame:
        """Build an overlap index of size O(n log n), regardless of how many pairs overlap.

        Cells are the nodes of a segment tree over a key's boundaries. Each interval `covers`
        O(log n) cells and starts in O(log n) cells. Two intervals overlap if and only if one
        covers a cell in which the other starts. Returns the keys, the ids, `level`, `cell` and
        `covers`.
        """
        spans, num_levels = self._spans(self._ranked_boundaries())
        columns = (*self.keys, *self.ids, *CELL_COLUMNS)
        covered_cells = _explode_covered_cells(
            spans, "first_rank + 1", "last_rank", num_levels
        )
        start_cells = _explode_enclosing_cells(spans, "first_rank", num_levels)
        return covered_cells.selectExpr(*columns, "true AS covers").unionByName(
            start_cells.selectExpr(*columns, "false AS covers")
        )

    def containing(self, points: DataFrame, time_col: str, point_id: str) -> DataFrame:
        """Add to each point the `count` of intervals with the same key that contain it.

        Also adds `latest`: the start and ids of the most recently started match, with ties broken
        by id. Each key's intervals are collected into a small array and joined to its points.
        Hot keys with too many intervals use an as-of join instead. Neither join duplicates points.
        """
        hot_keys = Lookup.materialized(
            self.rows.groupBy(*self.keys).count().filter(f"count > {_MAX_ARRAY_SIZE}")
        )
        if not hot_keys.row_count:
            return self._search_arrays(points, time_col, point_id)

        def filter_by_hot_keys(how: str) -> tuple[Intervals, DataFrame]:
            rows = hot_keys.join(self.rows, *self.keys, how=how, spread_by=self.ids)
            filtered_points = hot_keys.join(
                points, *self.keys, how=how, spread_by=[point_id]
            )
            return replace(self, rows=rows), filtered_points

        (cold, cold_points), (hot, hot_points) = filter_by_hot_keys(
            "left_anti"
        ), filter_by_hot_keys("left_semi")
        cold_result = cold._search_arrays(cold_points, time_col, point_id)
        timeline = hot._steps()
        hot_result = asof_join(
            hot_points, timeline, self.keys, (time_col, point_id), ("time", "rank")
        )
        return cold_result.unionByName(
            hot_result.drop("time", "rank").fillna({"count": 0})
        )

    def _search_arrays(
        self, points: DataFrame, time_col: str, point_id: str
    ) -> DataFrame:
        sort_key = f"struct({', '.join([self.start, *self.ids])})"
        interval_arrays = self.rows.groupBy(*self.keys).agg(
            *alias_columns(
                _intervals=f"collect_list(struct({sort_key} AS head, {self.end} AS tail))"
            )
        )
        matches_sql = f"filter(_intervals, i -> i.head.{self.start} <= {time_col} AND {time_col} < i.tail)"
        return (
            Lookup(interval_arrays, self.rows.count())
            .join(points, *self.keys, how="left", spread_by=[point_id])
            .selectExpr(*points.columns, f"{matches_sql}.head AS _around")
            .selectExpr(
                *points.columns,
                "coalesce(array_size(_around), 0L) AS count",
                "array_max(_around) AS latest",
            )
        )

    def _steps(self) -> DataFrame:
        """Compute the `count` of active intervals and the `latest` one after each boundary."""
        boundaries = materialize(self._ranked_boundaries())
        spans, num_levels = self._spans(boundaries)
        cell_stats = materialize(
            _explode_covered_cells(spans, "first_rank", "last_rank", num_levels)
            .groupBy(*self.keys, *CELL_COLUMNS)
            .agg(
                *alias_columns(
                    count="count(*)", latest=F.max(F.struct(self.start, *self.ids))
                )
            )
        )
        return (
            _explode_enclosing_cells(
                boundaries.select(*self.keys, "time", "rank"), "rank", num_levels
            )
            .join(cell_stats, [*self.keys, *CELL_COLUMNS], "left")
            .groupBy(*self.keys, "time", "rank")
            .agg(*alias_columns(count="coalesce(sum(count), 0)", latest="max(latest)"))
        )

    def _boundaries(self) -> DataFrame:
        unpivot_sql = (
            f"stack(2, {self.start}, true, {self.end}, false) AS (time, is_start)"
        )
        return self.rows.selectExpr(
            *self.keys, self.start, self.end, *self.ids, unpivot_sql
        )

    def _ranked_boundaries(self) -> DataFrame:
        """Rank boundaries from 1 per key. Ends sort first so adjacent intervals do not overlap."""
        order_by = ["time", "is_start", self.start, self.end, *self.ids]
        window_columns = {"rank": running_sum("1")}
        return with_window_columns(
            materialize(self._boundaries()), self.keys, order_by, window_columns
        )

    def _spans(self, boundaries: DataFrame) -> tuple[DataFrame, int]:
        """Return each interval's `first_rank` and `last_rank`, and the required tree depth."""
        spans, metrics = materialize_with_metrics(
            boundaries.groupBy(*self.keys, self.start, self.end, *self.ids).agg(
                *alias_columns(first_rank="min(rank)", last_rank="max(rank)")
            ),
            longest="max(last_rank - first_rank)",
        )
        return spans, (metrics["longest"] or 1).bit_length()


def _explode_covered_cells(
    rows: DataFrame, low: str, high: str, num_levels: int
) -> DataFrame:
    """Explode the rank range [low, high) into its minimal cell cover, at most two per level."""
    start_cell = f"(-shiftright(-({low}), level))"
    end_cell = f"shiftright({high}, level)"
    edge_cells = f"if({start_cell} % 2 = 1, {start_cell}, NULL), if({end_cell} % 2 = 1, {end_cell} - 1, NULL)"
    return (
        _explode_levels(rows, num_levels)
        .filter(f"{start_cell} < {end_cell}")
        .selectExpr("*", f"stack(2, {edge_cells}) AS cell")
        .filter("cell IS NOT NULL")
    )


def _explode_enclosing_cells(rows: DataFrame, rank: str, num_levels: int) -> DataFrame:
    """Explode each rank into the cell that contains it on each level.

    Cell 0 is dropped because ranks start at 1, so no interval can cover it.
    """
    cells = _explode_levels(rows, num_levels).selectExpr(
        "*", f"shiftright({rank}, level) AS cell"
    )
    return cells.filter("cell > 0")


def _explode_levels(rows: DataFrame, num_levels: int) -> DataFrame:
    return rows.selectExpr("*", f"explode(sequence(0, {num_levels - 1})) AS level")
