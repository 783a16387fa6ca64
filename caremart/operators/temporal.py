"""Temporal joins and aggregations that avoid a per-key cross join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import Expression, alias_columns
from caremart.functions.times import time_bucket_index, add_seconds
from caremart.operators.lookup import Lookup
from caremart.operators.ordered import running_max, with_window_columns
from caremart.scratch import materialize

# An aggregate function that can be reapplied to its partial results, and its input expression.
type Measure = tuple[Callable[[str], Column], Expression]

_LOOKBACKS_PER_PERIOD = 16
# Maximum number of windows per key and period for which a direct join to the events is used.
_MAX_JOINED_WINDOWS = 8


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Left join each left row to the latest right row with the same key at or before its time.

    Each order tuple names a time column and a unique tiebreaker column. Only the join keys may
    have the same name on both sides. Null times never match. The two sides are unioned and sorted
    per key, and the latest right row is forward-filled.
    """
    left_renames = dict(zip(left_order, ("_time", "_tie"), strict=True))
    right_renames = dict(zip(right_order, ("_time", "_tie"), strict=True))
    tagged_left = left.withColumnsRenamed(left_renames).withColumn(
        "_is_left", F.lit(True)
    )
    tagged_right = right.withColumnsRenamed(right_renames).withColumn(
        "_is_left", F.lit(False)
    )
    combined = tagged_left.unionByName(
        tagged_right.filter("_time IS NOT NULL"), allowMissingColumns=True
    )

    fields = [f"{alias} AS {name}" for name, alias in right_renames.items()]
    fields += [name for name in right.columns if name not in (*keys, *right_order)]
    latest_right = running_max(f"if(_is_left, NULL, struct({', '.join(fields)}))")
    order = ["_time", "_is_left", "_tie"]
    matched = with_window_columns(
        materialize(combined), keys, order, {"_match": latest_right}
    )
    left_columns = (
        f"{left_renames.get(name, name)} AS {name}" for name in left.columns
    )
    return matched.filter("_is_left").selectExpr(*left_columns, "_match.*")


def with_previous_within(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return rows whose previous row for the same key is at most `seconds` older.

    The previous row's time and the given columns are added as `previous_<name>`. Times must be
    unique within a key. Rows are partitioned by key and period. Those at the end of a period are
    replicated into the next, so matches across period boundaries are not missed.
    """
    period = seconds * _LOOKBACKS_PER_PERIOD
    first_period = time_bucket_index(time_col, period)
    last_period = time_bucket_index(time_col, period, shift=seconds)
    window = Window.partitionBy(*keys, "_period").orderBy(time_col)
    return (
        rows.select(
            "*",
            F.posexplode(F.sequence(first_period, last_period)).alias(
                "_lent", "_period"
            ),
        )
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(window)
                for name in (time_col, *columns)
            }
        )
        .filter("_lent = 0")
        .filter(add_seconds(f"previous_{time_col}", seconds) >= F.col(time_col))
        .drop("_lent", "_period")
    )


def aggregate_event_windows(
    windows: DataFrame,
    events: DataFrame,
    key: str,
    groups: Sequence[str],
    seconds: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate each key's events over fixed-length windows, per `window_id` and event group.

    Windows have the key, a unique `window_id` and a start `time`; events have the key, the group
    columns, a `row_id` and a `time`. A window includes its start but not its end.

    Time is bucketed into window-length periods, so each window has two segments: the tail of one
    period and the head of the next. Periods with few windows join them directly to their events.
    Periods with many windows use running aggregates instead, to avoid a row explosion.
    """
    period_keys = [key, "_period"]
    boundary = F.when(F.col("_is_head"), add_seconds("time", seconds)).otherwise(
        F.col("time")
    )
    segments = (
        windows.selectExpr("*", "explode(array(false, true)) AS _is_head")
        .withColumn("_edge", boundary)
        .withColumn("_period", time_bucket_index("_edge", seconds))
        .select(*period_keys, "_edge", "_is_head", "window_id")
    )
    values = {name: value for name, (_, value) in measures.items()}
    events = events.filter("time IS NOT NULL").select(
        key,
        *groups,
        "row_id",
        "time",
        *alias_columns(_period=time_bucket_index("time", seconds), **values),
    )
    dense_periods = Lookup.materialized(
        segments.groupBy(*period_keys).count().filter(f"count > {_MAX_JOINED_WINDOWS}")
    )

    def join_events(sparse_segments: DataFrame) -> DataFrame:
        segment_lookup = Lookup(sparse_segments, row_count=2 * windows.count())
        return segment_lookup.join(events, *period_keys).filter(
            "(time < _edge) = _is_head"
        )

    if dense_periods.row_count:
        sparse = dense_periods.join(
            segments, *period_keys, how="left_anti", spread_by=["window_id"]
        )
        partial_aggs = _compute_partial_aggregates(
            segments,
            dense_periods.matching(events, *period_keys),
            period_keys,
            groups,
            measures,
        )
        agg_inputs = join_events(sparse).unionByName(
            partial_aggs, allowMissingColumns=True
        )
    else:
        agg_inputs = join_events(segments)
    return agg_inputs.groupBy("window_id", *groups).agg(*_build_agg_columns(measures))


def _compute_partial_aggregates(
    segments: DataFrame,
    events: DataFrame,
    period_keys: Sequence[str],
    groups: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute each head and tail segment's measures from running aggregates over its period.

    Events are pre-aggregated by timestamp and window boundaries are deduplicated first.
    """
    partition_keys = [*period_keys, *groups]
    boundary_keys = [*period_keys, "_edge", "_is_head"]
    event_aggs = materialize(
        events.groupBy(*partition_keys, "time").agg(*_build_agg_columns(measures))
    )
    time_ranges = event_aggs.groupBy(*partition_keys).agg(
        *alias_columns(_first="min(time)", _last="max(time)")
    )
    boundaries = (
        segments.select(*boundary_keys)
        .distinct()
        .join(time_ranges, list(period_keys))
        .filter("if(_is_head, _first < _edge, _last >= _edge)")
        .selectExpr(*boundary_keys, *groups, "_edge AS time")
    )
    # On timestamp ties, a boundary sorts before the events in ascending order (exclusive end)
    # and after them in descending order (inclusive start).
    cumulative_window = Window.partitionBy(*partition_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = cumulative_window.orderBy("time", F.asc_nulls_last("_is_head"))
    desc_window = cumulative_window.orderBy(
        F.desc("time"), F.asc_nulls_first("_is_head")
    )

    def build_running_agg(agg: Column) -> Column:
        return F.when(F.col("_is_head"), agg.over(asc_window)).otherwise(
            agg.over(desc_window)
        )

    partial_aggs = Lookup.materialized(
        event_aggs.unionByName(boundaries, allowMissingColumns=True)
        .withColumns(
            {
                name: build_running_agg(agg_fn(name))
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter("_is_head IS NOT NULL")
        .select(*boundary_keys, *groups, *measures)
    )
    return partial_aggs.join(segments, *boundary_keys, spread_by=["window_id"])


def _build_agg_columns(measures: Mapping[str, Measure]) -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]
