"""Approximate aggregations over lab results using single-pass, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse

PATIENT_SKETCHES = Table(
    "patients_per_test_and_year",
    {
        "item_id": "bigint",
        "year": "int",
        "result_count": "bigint",
        "patients": "binary",
    },
    key=("item_id", "year"),
)

# 2**14 registers: at most 16 KB per sketch and a standard error below 1%.
_HLL_LG_CONFIG_K = 14

_RANGE_QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_HEAVY_HITTER_COLUMNS = ("patient_id", "admission_id", "item_id")
# This many counters keeps the count error below 0.1% of the rows, so a 0.75% threshold finds
# every value with at least 1% of the rows and none with less than 0.5%.
_HEAVY_HITTER_COUNTERS = 3000
_HEAVY_HITTER_MIN_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200
_MERGE_TASKS = 256


def store_patient_sketches(warehouse: Warehouse, results: DataFrame) -> None:
    """Store a HyperLogLog sketch of patient IDs for each test and year."""
    sketches = (
        results.filter("chart_time IS NOT NULL")
        .groupBy("item_id", *alias_columns(year="year(date(chart_time))"))
        .agg(
            *alias_columns(
                result_count="count(*)",
                patients=F.hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K),
            )
        )
    )
    with warehouse.load(PATIENT_SKETCHES, "FULL LOAD") as load:
        load.replace(sketches)


def estimate_patients_per_test(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct patients per test from stored sketches, by year and overall ('all')."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("patients"))
    return (
        warehouse.read(PATIENT_SKETCHES)
        .selectExpr("*", "explode(array(string(year), 'all')) AS period")
        .groupBy("item_id", "period")
        .agg(*alias_columns(result_count="sum(result_count)", approx_patients=estimate))
    )


def approx_patients_per_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct patients per lab test, by year and across all years."""
    warehouse = Warehouse.in_scratch(spark)
    store_patient_sketches(warehouse, Sources(spark, source_dir).read("lab_events"))
    return estimate_patients_per_test(warehouse)


def approx_lab_reference_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each test's approximate median and central 95% range, and exact count, min and max."""
    percentiles = F.percentile_approx(
        "value_num", list(_RANGE_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    measures = alias_columns(
        value_count="count(*)",
        min_value="min(value_num)",
        max_value="max(value_num)",
        **{name: percentiles[index] for index, name in enumerate(_RANGE_QUANTILES)},
    )
    results = (
        Sources(spark, source_dir).read("lab_events").filter("value_num IS NOT NULL")
    )
    return results.groupBy("item_id").agg(*measures)


def approx_heavy_lab_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy hitters: patients, admissions and tests with about 1% or more of all lab results.

    Frequent-item sketches are merged in two stages so no single task receives every partial sketch.
    """
    sketch_exprs = {
        key: f"approx_top_k_accumulate({key}, {_HEAVY_HITTER_COUNTERS})"
        for key in _HEAVY_HITTER_COLUMNS
    }
    merge_expr = f"approx_top_k_combine(sketch, {_HEAVY_HITTER_COUNTERS})"
    return (
        Sources(spark, source_dir)
        .read("lab_events")
        .groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(*alias_columns(row_count="count(*)", **sketch_exprs))
        .unpivot("row_count", list(sketch_exprs), "key_column", "sketch")
        .groupBy("key_column")
        .agg(*alias_columns(total_rows="sum(row_count)", sketch=merge_expr))
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {_MAX_HEAVY_HITTERS}))")
        .filter(f"item IS NOT NULL AND count >= total_rows * {_HEAVY_HITTER_MIN_SHARE}")
        .selectExpr(
            "key_column", "item AS key_value", "count AS approx_count", "total_rows"
        )
    )
