"""Utilities for normalizing documents and joining small results back to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.scratch import materialize_with_metrics
from caremart.sizing import BROADCAST_ROWS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def documents(rows: DataFrame, key: str = "doc_id", content: str = "text") -> DataFrame:
    """Return a non-null ID and text for each document.

    Null text becomes an empty string. Other columns are dropped to avoid name collisions. IDs are
    handled by `deduplicate_by_id`. Text is never truncated and has no length limit.
    """
    text = F.coalesce(F.col(content).cast("string"), F.lit(""))
    return deduplicate_by_id(
        rows.select(F.col(key).cast("long"), text.alias(content)), key, content
    )


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate rows by ID, preserving all columns.

    Rows with a null ID are dropped because no result could reference them. For duplicate IDs, the
    row whose text sorts last is kept, with ties broken by the greatest JSON representation. Only
    the IDs are shuffled unless there are duplicates.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if not rows.groupBy(key).count().filter("count > 1").count():
        return rows
    packed = rows.select(key, content, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(content, F.to_json("row")))
    return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def broadcast_if_small(rows: DataFrame, size_expr: str = "count(*)") -> DataFrame:
    """Materialize rows to be joined to the corpus by ID, and broadcast them if small enough.

    Broadcasting avoids shuffling the text. Above the threshold the join shuffles, but without skew
    because IDs are unique. For rows containing arrays, `size_expr` must count the array elements.
    """
    materialized, metrics = materialize_with_metrics(rows, size=size_expr)
    is_small = (metrics["size"] or 0) <= BROADCAST_ROWS.of(rows.sparkSession)
    return F.broadcast(materialized) if is_small else materialized
