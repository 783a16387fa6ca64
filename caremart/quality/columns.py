"""Not-null and maximum length checks, run for all columns in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.relational import union_all
from caremart.sources.layouts import TABLES, TEXT, Field, Layout
from caremart.sources.tables import Sources


def profile_columns(
    rows: DataFrame, layout: Layout, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return null counts and layout violation counts, with one row per group and column."""

    def build_profile_expr(field: Field) -> Column:
        length_expr = (
            f"length({field.name})" if field.type == TEXT else "CAST(NULL AS int)"
        )
        null_count_expr = f"count_if({field.name} IS NULL)"
        too_long_count_expr = (
            f"count_if({length_expr} > {field.width})" if field.width else "0L"
        )
        return F.expr(f"""struct(
                '{field.name}' AS column_name,
                count(*) AS record_count,
                {null_count_expr} AS null_count,
                {null_count_expr if field.required else "0L"} AS missing_count,
                {too_long_count_expr} AS too_long_count,
                max({length_expr}) AS max_length
            )""")

    profiles = rows.groupBy(*group_columns).agg(
        F.array(*map(build_profile_expr, layout.fields)).alias("columns")
    )
    return profiles.select(*group_columns, F.inline("columns"))


def check_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls, missing required values and over-length strings per source table and column."""
    sources = Sources(spark, source_dir)
    return union_all(
        profile_columns(sources.read(name), layout).select(
            F.lit(name).alias("source"), "*"
        )
        for name, layout in TABLES.items()
    )
