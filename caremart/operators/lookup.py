"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.scratch import materialize_with_metrics
from caremart.sizing import BROADCAST_ROWS, SINGLE_TASK_ROWS, get_shuffle_partitions

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Rows to sample per task's worth of input when estimating key frequencies.
_SAMPLE_PER_TASK = 200
# Several salt buckets per shuffle partition spread a key roughly evenly across partitions.
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with few rows per key. Its leading columns are the join key.

    A small table is broadcast to avoid shuffling the other side. A large table uses a shuffle
    join in which each hot key is salted in proportion to its row count, and only the lookup rows
    for hot keys are replicated.

    Attributes:
        row_count: An upper bound on the number of rows in the table.
    """

    table: DataFrame
    row_count: int

    @classmethod
    def counted(cls, table: DataFrame) -> Lookup:
        """Create a lookup by counting a table that is cheap to read twice."""
        return cls(table, table.count())

    @classmethod
    def materialized(cls, table: DataFrame) -> Lookup:
        """Create a lookup by materializing the table, so it is computed only once."""
        table, metrics = materialize_with_metrics(table)
        return cls(table, metrics["row_count"])

    def join(
        self,
        rows: DataFrame,
        *on: str,
        how: str = "inner",
        spread_by: Sequence[str] = ("row_id",),
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` (left side) to the lookup table (right side).

        Args:
            on: The join key columns in `rows`.
            spread_by: Columns hashed to derive the salt. They should vary within a key.
            origin: An upstream source of the keys in `rows` that is cheaper to scan for hot keys.
        """
        table = self.table.toDF(*on, *self.table.columns[len(on) :])
        if self.row_count <= BROADCAST_ROWS.of(rows.sparkSession):
            return rows.join(F.broadcast(table), list(on), how)
        origin = rows if origin is None else origin
        hot_keys = None if rows.isStreaming else find_hot_keys(origin, on)
        if hot_keys is None:
            return rows.join(table, list(on), how)

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            is_hot = " AND ".join(f"{key} <=> _hot.{key}" for key in on)
            joined = df.join(F.broadcast(hot_keys), F.expr(is_hot), "left")
            return joined.fillna({"_ways": 1}).selectExpr(
                *df.columns, f"{salt_sql} AS _salt"
            )

        # Derive the salt from row values so that it is deterministic across task retries.
        left = add_salt(rows, f"pmod(xxhash64({', '.join(spread_by)}), _ways)")
        right = add_salt(table, "explode(sequence(0, _ways - 1))")
        return left.join(right, [*on, "_salt"], how).drop("_salt")

    def matching(self, rows: DataFrame, *on: str, **options: Any) -> DataFrame:
        """Return rows whose key is in the table (semi join). Accepts the same options as `join`."""
        return self.join(rows, *on, how="left_semi", **options).selectExpr(
            *rows.columns
        )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Use a sample to find keys, including null, with too many rows for one task.

    Returns at most `_MAX_HOT_KEYS` rows, with the key in the struct `_hot` and its number of salt
    buckets in `_ways`, or None if there are no hot keys.
    """
    spark = rows.sparkSession
    fraction = min(_SAMPLE_PER_TASK / SINGLE_TASK_ROWS.of(spark), 1.0)
    samples_per_task = fraction * SINGLE_TASK_ROWS.of(spark)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    hot_keys, metrics = materialize_with_metrics(
        rows.select(F.struct(*keys).alias("_hot"))
        .sample(fraction, seed=0)
        .groupBy("_hot")
        .count()
        .filter(f"count > {samples_per_task}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            "_hot",
            f"int(least(ceil(count / {samples_per_task}), {max_buckets})) AS _ways",
        )
    )
    return hot_keys if metrics["row_count"] else None
