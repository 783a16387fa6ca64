"""Many-to-many joins with skewed keys on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.sizing import SINGLE_TASK_ROWS, get_shuffle_partitions


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting high-fan-out keys to spread them across tasks.

    Adaptive query execution detects skew from a join's input size, not its output size, so rows
    are first counted per key on both sides. Each hot key is split into a grid of salt buckets,
    and each input row is replicated across one grid row or column. Both inputs are read twice.
    """
    rows_per_task = SINGLE_TASK_ROWS.of(left.sparkSession)

    def num_buckets_sql(count_col: str, other_count_col: str) -> str:
        return f"int(ceil({count_col} / greatest(sqrt({rows_per_task}), {rows_per_task} / {other_count_col})))"

    hot_keys = Lookup.materialized(
        left.selectExpr(*keys, "true AS is_left")
        .unionByName(right.selectExpr(*keys, "false AS is_left"))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                n_left="double(count_if(is_left))",
                n_right="double(count_if(NOT is_left))",
            )
        )
        .filter(f"n_left * n_right > {rows_per_task}")
        .select(
            *keys,
            *alias_columns(
                _rows=num_buckets_sql("n_left", "n_right"),
                _columns=num_buckets_sql("n_right", "n_left"),
            ),
        )
    )
    if not hot_keys.row_count:
        return left.join(right, list(keys))

    salted_keys = [*keys, "_row", "_column"]

    def add_salt(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        # Set the partition count so AQE cannot coalesce small partitions with large join output.
        return (
            hot_keys.join(df, *keys, how="left", spread_by=df.columns)
            .selectExpr(
                *df.columns,
                f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce({hash_axis}s, 1))) AS {hash_axis}",
                f"explode(sequence(0, coalesce({explode_axis}s, 1) - 1)) AS {explode_axis}",
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        )

    salted_left = add_salt(left, "_row", "_column")
    salted_right = add_salt(right, "_column", "_row")
    return salted_left.join(salted_right, salted_keys).drop("_row", "_column")
