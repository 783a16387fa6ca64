"""Data quality checks that return constraint violations, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caremart.functions import alias_columns


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that appear in more than one row, with their `row_count`."""
    return _count_by_key(rows, keys).filter("row_count > 1")


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys missing from the parent, with their `row_count`. Null keys are ignored.

    The child is aggregated by key first, so hot keys do not skew the join.
    """
    return _count_by_key(child.dropna(subset=keys), keys).join(
        parent, list(keys), "left_anti"
    )


def _count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*alias_columns(row_count="count(*)"))
