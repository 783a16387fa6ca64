"""Check that physical plans use the optimizations needed to scale and avoid costly operators."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from caremart.catalog import discover_queries
from caremart.functions.times import DayRange
from caremart.operators.incremental import filter_above_watermark
from caremart.plans.clinical import build_journey_rows
from caremart.replays.common import register_patients
from caremart.settings import CLASSIC
from caremart.sources.tables import Sources
from tests.support import get_physical_plan

# Queries that do most of their work lazily, so it appears in the returned DataFrame's plan.
LAZY_QUERIES = (
    "admissions_cube",
    "antibiotic_timing_outcomes",
    "attribute_labs_to_admissions",
    "check_timelines",
    "comorbidity_pairs",
    "cumulative_fluid_balance",
    "icu_daily_census",
    "icu_first_day_labs",
    "lab_before_antibiotic",
    "lab_result_deltas",
    "patient_summary",
    "report_abnormal_results",
    "report_mortality_rate",
    "top_readmission_diagnoses",
    "ward_peak_occupancy",
)


@pytest.fixture(scope="module")
def sources(spark, sample_data) -> Sources:
    return Sources(spark, str(sample_data / "sf0.001"))


def find_table_scan(table: str, plan: str) -> str:
    (scan,) = (
        section for section in plan.split("\n\n") if f"/{table}.parquet" in section
    )
    return scan


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(sources, name):
    plan = get_physical_plan(discover_queries()[name](sources.spark, sources.folder))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan
    )


def test_watermark_filter_is_pushed_down(sources):
    plan = get_physical_plan(
        filter_above_watermark(
            sources.read("output"), "event_time", datetime(2009, 1, 1)
        )
    )
    assert "GreaterThan(event_time,2009-01-01T00:00)" in find_table_scan(
        "icu_events", plan
    )
    assert "EqualTo(feed,output)" in find_table_scan("icu_events", plan)


def test_date_range_filter_is_pushed_down(sources):
    date_range = DayRange(date(2009, 1, 1), date(2009, 1, 3))
    plan = get_physical_plan(
        sources.read("icu_events").filter(date_range.holds("event_time"))
    )
    assert "LessThan(event_time,2009-01-04T00:00)" in find_table_scan(
        "icu_events", plan
    )


def test_incremental_journey_load_filters_to_active_stays_before_aggregating(
    sources, warehouse
):
    register_patients(warehouse, sources)
    plan = get_physical_plan(
        build_journey_rows(warehouse, sources.read, CLASSIC, since=datetime(2009, 1, 1))
    )
    nodes = [node for node in plan.split("\n\n") if node.startswith("(")]
    semi_join_index, aggregation_index = (
        next(index for index, node in enumerate(nodes) if marker in node)
        for marker in ("LeftSemi", "partial_min(event_time")
    )
    assert "Left keys [1]: [icu_stay_id" in nodes[semi_join_index]
    assert semi_join_index < aggregation_index


def test_dashboard_prunes_unused_lab_columns(sources):
    plan = get_physical_plan(
        discover_queries()["report_abnormal_results"](sources.spark, sources.folder)
    )
    read_schema = find_table_scan("lab_events", plan).partition("ReadSchema:")[2]
    assert re.findall(r"(\w+):", read_schema) == [
        "patient_id",
        "item_id",
        "chart_time",
        "flag",
    ]
