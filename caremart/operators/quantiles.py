"""Exact ranks and quantiles from histograms, so that no task holds a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from caremart.functions import alias_columns
from caremart.operators.ordered import running_max, running_sum, with_window_columns
from caremart.scratch import materialize


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return a cumulative histogram with one row per group and distinct non-null value.

    `rows_at` counts the group's rows equal to the value, `rows_through` counts those less than or
    equal to it, and `rows_in_group` counts all those with a non-null value.
    """
    counts = materialize(
        rows.filter(f"{value_col} IS NOT NULL")
        .groupingSets([[*keys, value_col], list(keys)], *keys, value_col)
        .agg(*alias_columns(rows_at="count(*)"))
    )
    # The group total has a null value and sorts first, so a running max propagates it without a join.
    window_columns = {
        "rows_through": running_sum(f"if({value_col} IS NULL, 0, rows_at)"),
        "rows_in_group": running_max("rows_at"),
    }
    return with_window_columns(counts, keys, [value_col], window_columns).filter(
        f"{value_col} IS NOT NULL"
    )


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group, linearly interpolated at sorted index p * (n - 1)."""

    def value_at_sql(index: str) -> str:
        return f"min(if(rows_through > {index}, double({value_col}), NULL))"

    def quantile_sql(p: float) -> str:
        position = f"(rows_in_group - 1) * {p}D"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        fraction = f"(max({position}) % 1)"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    histogram = compute_cumulative_counts(rows, keys, value_col)
    return histogram.groupBy(*keys).agg(
        *alias_columns(**{name: quantile_sql(p) for name, p in quantiles.items()})
    )
