"""General-purpose relational helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import Expression, alias_columns
from caremart.scratch import materialize_with_metrics


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def get_latest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Expression,
) -> DataFrame:
    """Return each key's latest row by `order_by` (nulls first), plus aggregates over all its rows.

    Uses an aggregation rather than a window: map-side partial aggregation reduces each task's
    input to one row per key before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *aggregations)]
    latest_sql = (
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregations])
    return (
        rows.groupBy(*keys)
        .agg(*alias_columns(_latest=latest_sql, **aggregations))
        .selectExpr(
            *(f"_latest.{name}" if name in value_cols else name for name in output_cols)
        )
    )


def with_share_of_total(rows: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Add each row's fraction of the `value_col` grand total, evaluating the input only once."""
    rows, metrics = materialize_with_metrics(rows, total=f"double(sum({value_col}))")
    return rows.withColumn(output_col, F.col(value_col) / F.lit(metrics["total"]))


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from the query plan."""
    null_cols = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.sql(f"SELECT {', '.join(null_cols)} WHERE false")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    columns = list(rows[0])
    values = (F.lit(row[name]) for row in rows for name in columns)
    return (
        spark.range(1, numPartitions=1)
        .select(F.stack(F.lit(len(rows)), *values))
        .toDF(*columns)
    )
