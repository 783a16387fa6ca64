"""Window functions that stay parallel when the partition key is skewed.

A standard window sorts all rows for a key in one task. `with_window_columns` splits large groups
into chunks of consecutive rows and evaluates the window per chunk. The state needed from other
chunks in the group (their sum, maximum, or first or last row) is computed separately as one row
per chunk and joined back. The result is the same as that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caremart.functions import Expression, as_column
from caremart.scratch import materialize, materialize_with_metrics
from caremart.sizing import SINGLE_TASK_ROWS, get_shuffle_partitions

_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 65_536
# Groups with fewer sampled boundaries are small enough not to need splitting.
_MIN_BOUNDARIES_TO_SPLIT = 4

_GROUP = "_group"
_CUTS = "_cuts"
_IS_CUT = "_is_cut"
_CHUNK = "_chunk"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed for per-chunk evaluation.

    Attributes:
        local: Computes the value within one chunk, given the chunk's window spec.
        summary: Aggregates a chunk into the state other chunks need, given the sort key.
        carry: Computes a chunk's carry-in value from the summaries and a window over chunks.
        finish: Combines the local value with the carry-in value, which may be null.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, Column], Column]


def running_sum(value: Expression) -> ChunkedWindowFunction:
    """Return the cumulative sum of a non-null expression, including the current row."""
    value = as_column(value)
    return ChunkedWindowFunction(
        local=lambda rows: F.sum(value).over(_cumulative_frame(rows, 0)),
        summary=lambda _: F.sum(value),
        carry=lambda chunk_sum, window: F.sum(chunk_sum).over(
            _cumulative_frame(window, -1)
        ),
        finish=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_max(
    value: Expression, include_current: bool = True
) -> ChunkedWindowFunction:
    """Return the cumulative maximum, ignoring nulls."""
    value = as_column(value)
    return ChunkedWindowFunction(
        local=lambda rows: F.max(value).over(
            _cumulative_frame(rows, 0 if include_current else -1)
        ),
        summary=lambda _: F.max(value),
        carry=lambda chunk_max, window: F.max(chunk_max).over(
            _cumulative_frame(window, -1)
        ),
        finish=F.greatest,
    )


def lag_value(value: Expression) -> ChunkedWindowFunction:
    """Return the previous row's value, or null for the first row in a group."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead_value(value: Expression) -> ChunkedWindowFunction:
    """Return the next row's value, or null for the last row in a group."""
    return _build_offset_function(value, F.lead, F.min_by)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, ChunkedWindowFunction],
) -> DataFrame:
    """Add window columns, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must be unique within a key. Each step maps new column names to window functions
    and may reference columns from earlier steps. The input is counted eagerly and scanned several
    times if it is large, so `materialize` it first if it is expensive to compute.
    """
    boundaries = _sample_chunk_boundaries(rows, keys, order_by)
    if boundaries is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        for step in steps:
            rows = rows.withColumns(
                {
                    name: f.finish(f.local(window), F.lit(None))
                    for name, f in step.items()
                }
            )
        return rows

    rows = _assign_chunks(rows, keys, order_by, *boundaries)
    for step in steps:
        rows = _apply_chunked_window(rows, keys, order_by, step)
    return rows.drop(_IS_CUT, _CHUNK)


def _sample_chunk_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return each large group's sorted chunk boundaries and the maximum count per group.

    Boundaries are sampled by row hash, at a rate that yields at most about `_MAX_BOUNDARIES`.
    Chunks are therefore similar in size regardless of the sort key distribution. Returns None if
    no group needs splitting.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    rows_per_task = SINGLE_TASK_ROWS.of(spark)
    if row_count <= rows_per_task:
        return None
    max_boundaries = min(
        get_shuffle_partitions(spark) * _BOUNDARIES_PER_PARTITION, _MAX_BOUNDARIES
    )
    rows_per_chunk = (
        max(row_count // max_boundaries, rows_per_task // _MIN_BOUNDARIES_TO_SPLIT) + 1
    )
    boundaries, metrics = materialize_with_metrics(
        rows.filter(F.xxhash64(*keys, *order_by) % rows_per_chunk == 0)
        .groupBy(F.struct(*keys).alias(_GROUP))
        .agg(F.sort_array(F.collect_set(F.struct(*order_by))).alias(_CUTS))
        .filter(F.size(_CUTS) >= _MIN_BOUNDARIES_TO_SPLIT),
        most=f"max(size({_CUTS}))",
    )
    return (boundaries, metrics["most"]) if metrics["row_count"] else None


def _assign_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign chunk numbers by binary search over each group's boundaries; 0 for unsplit groups."""
    rows = rows.join(F.broadcast(boundaries), F.struct(*keys) == F.col(_GROUP), "left")
    rows = rows.withColumns({_IS_CUT: F.col(_CUTS).isNotNull(), _CHUNK: F.lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(_CHUNK) + (1 << bit)
        reaches_boundary = F.get(_CUTS, candidate - 1) <= F.struct(*order_by)
        rows = rows.withColumn(
            _CHUNK, F.when(reaches_boundary, candidate).otherwise(F.col(_CHUNK))
        )
    return rows.drop(_GROUP, _CUTS)


def _apply_chunked_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, ChunkedWindowFunction],
) -> DataFrame:
    """Evaluate a step chunk by chunk, broadcasting one carry-in row per chunk of a split group."""
    chunk_id = F.struct(*keys, _CHUNK)
    carry_window = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry_df = materialize(
        rows.filter(_IS_CUT)
        .groupBy(*keys, _CHUNK)
        .agg(*(f.summary(F.struct(*order_by)).alias(name) for name, f in step.items()))
        .select(
            chunk_id.alias(_GROUP),
            *(
                f.carry(F.col(name), carry_window).alias(f"_carry_{name}")
                for name, f in step.items()
            ),
        )
    )
    local_window = Window.partitionBy(*keys, _IS_CUT, _CHUNK).orderBy(*order_by)
    return (
        rows.withColumns({name: f.local(local_window) for name, f in step.items()})
        .join(F.broadcast(carry_df), chunk_id == F.col(_GROUP), "left")
        .withColumns(
            {
                name: f.finish(F.col(name), F.col(f"_carry_{name}"))
                for name, f in step.items()
            }
        )
        .drop(*carry_df.columns)
    )


def _build_offset_function(
    value: Expression, offset_fn: Callable, summary_fn: Callable
) -> ChunkedWindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
    wrapped = F.struct(as_column(value).alias("value"))
    return ChunkedWindowFunction(
        local=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: summary_fn(wrapped, sort_key),
        carry=lambda boundary_row, window: offset_fn(boundary_row).over(window),
        finish=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
