"""Per-delivery quality checks on CSV files, run before the data is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.functions import alias_columns
from caremart.operators.relational import union_all
from caremart.quality.columns import profile_columns
from caremart.sources.deliveries import validate_records, filter_well_formed
from caremart.sources.layouts import DELIVERY_LAYOUTS, Layout
from caremart.sources.tables import Sources

_DELIVERY_KEY = ("file_name", "extract_date")


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys within each delivery. A `variant_count` of 1 means exact duplicates."""
    lines = Sources(spark, source_dir).read("csv_lines")
    return union_all(
        _summarize_duplicate_keys(
            filter_well_formed(validate_records(lines, layout)), layout
        )
        for layout in DELIVERY_LAYOUTS
    )


def check_required_and_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls, missing required values and over-length strings per delivery and column."""
    lines = Sources(spark, source_dir).read("csv_lines")
    return union_all(
        profile_columns(
            filter_well_formed(validate_records(lines, layout)), layout, _DELIVERY_KEY
        )
        for layout in DELIVERY_LAYOUTS
    )


def _summarize_duplicate_keys(records: DataFrame, layout: Layout) -> DataFrame:
    stack_args = ", ".join(f"'{column}', {column}" for (column,) in layout.unique)
    aggregations = alias_columns(
        record_count="sum(copies)",
        variant_count="count(*)",
        first_line_id="min(first_copy)",
        last_line_id="max(last_copy)",
    )
    return (
        records.groupBy(*_DELIVERY_KEY, *layout.columns)
        .agg(
            *alias_columns(
                copies="count(*)", first_copy="min(line_id)", last_copy="max(line_id)"
            )
        )
        .selectExpr(
            "*", f"stack({len(layout.unique)}, {stack_args}) AS (key_column, key_value)"
        )
        .filter("key_value IS NOT NULL")
        .groupBy(*_DELIVERY_KEY, "key_column", "key_value")
        .agg(*aggregations)
        .filter("record_count > 1")
    )
