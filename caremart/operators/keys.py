"""Surrogate key generation without a global window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.scratch import materialize
from caremart.sizing import SINGLE_TASK_ROWS

# monotonically_increasing_id() stores the row number in the low bits and the partition id above.
_ROW_BITS = 33


def assign_consecutive_keys(
    rows: DataFrame,
    column: str,
    order_by: Sequence[str],
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Assign keys `after + 1`, `after + 2`, ... sorted by `order_by`, which must be unique.

    Rows are range-partitioned and numbered within each partition. The result is materialized so
    that task retries cannot renumber them, and each partition is then offset by the row counts of
    the preceding partitions. Passing `row_count` lets small inputs skip these extra passes.
    """
    monotonic_id = F.monotonically_increasing_id()
    if row_count is not None and row_count <= SINGLE_TASK_ROWS.of(rows.sparkSession):
        sorted_df = rows.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(column, monotonic_id + (after + 1))

    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(sorted_df.withColumn(column, monotonic_id))
    partition_id = F.shiftright(column, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return numbered_df.withColumn(
        column, offset + F.col(column).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def fill_sparse_keys(rows: DataFrame, column: str, after: int) -> DataFrame:
    """Fill null keys with unique values above `after`. Leaves gaps but avoids a shuffle.

    This must be the last step before a write. Each task then uses its own key range and only one
    task attempt commits, so keys stay unique when executors are lost.
    """
    new_key = F.expr(f"monotonically_increasing_id() + {after + 1}")
    return rows.withColumn(column, F.coalesce(column, new_key))
