"""Laboratory tests and their results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caremart.functions import alias_columns
from caremart.functions.text import folded, is_abnormal
from caremart.functions.times import date_key
from caremart.operators.relational import get_latest_rows


def get_latest_lab_tests(lab_items: DataFrame) -> DataFrame:
    """Return each test's normalized `label` and `category` from its latest extract."""
    tests = lab_items.select("item_id", "label", "category", "extract_date")
    return get_latest_rows(tests, ["item_id"], ["extract_date"]).select(
        "item_id", *alias_columns(label=folded("label"), category=folded("category"))
    )


def compute_lab_measures(results: DataFrame) -> DataFrame:
    """Add the date key and rename the value columns to match the lab fact table."""
    renamed = results.withColumnsRenamed(
        {"value": "value_text", "value_uom": "value_unit"}
    )
    return renamed.withColumn("date_sk", date_key("chart_time"))


def abnormal_results(results: DataFrame) -> DataFrame:
    """Return timestamped abnormal results, aliased to avoid column collisions in event joins."""
    return (
        results.filter("chart_time IS NOT NULL AND flag IS NOT NULL")
        .filter(is_abnormal("flag"))
        .selectExpr(
            "patient_id",
            "row_id AS lab_row_id",
            "item_id AS lab_item_id",
            "chart_time AS lab_time",
            "value_num",
        )
    )
