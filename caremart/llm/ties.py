"""Sort-based detection and ranking of duplicate keys in very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.operators.lookup import find_hot_keys
from caremart.sizing import SINGLE_TASK_ROWS


def rank_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    may_be_crowded: bool = True,
    **window_aggs: Column,
) -> DataFrame:
    """Return the rows with duplicate `keys`, replacing the key columns with a `rank`.

    A single shuffle sorts equal keys into contiguous groups. The rank is the position of the
    group's first row, so two rows share a rank if and only if they share a key. Hot keys, which
    have too many rows for one task, are flagged with `is_crowded`. They are detected by sampling,
    assigned a negative rank up front, and salted into several groups.

    Args:
        may_be_crowded: Set to False to skip hot key sampling, which scans the input a second time.
        window_aggs: Aggregates to add to each row, computed over its (possibly salted) group.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    hot_keys = find_hot_keys(rows, keys) if may_be_crowded else None
    if hot_keys is None:
        partition_cols = list(keys)
        hot_rank = F.lit(None).cast("long")
    else:
        ranked_df = hot_keys.withColumn(
            "_hot_rank", -F.row_number().over(Window.orderBy("_hot"))
        )
        rows = rows.join(
            F.broadcast(ranked_df), F.struct(*keys) == F.col("_hot"), "left"
        ).select(
            *rows.columns,
            "_hot_rank",
            F.pmod(F.xxhash64(*rows.columns), "_ways").alias("_part"),
        )
        partition_cols = [*keys, "_part"]
        hot_rank = F.col("_hot_rank")

    window = Window.partitionBy(*partition_cols)
    group_size = F.count("*").over(window)
    is_hot_key = hot_rank.isNotNull() | (
        group_size > SINGLE_TASK_ROWS.of(rows.sparkSession)
    )
    return (
        rows.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumn("_place", F.monotonically_increasing_id())
        .select(
            *non_key_cols,
            F.coalesce(hot_rank, F.min("_place").over(window)).alias("rank"),
            is_hot_key.alias("is_crowded"),
            group_size.alias("_size"),
            *(
                aggregate.over(window).alias(name)
                for name, aggregate in window_aggs.items()
            ),
        )
        .filter("is_crowded OR _size > 1")
        .drop("_size")
    )
