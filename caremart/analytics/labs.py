"""Lab analytics: first-day ICU results, pre-antibiotic results, admission matching and deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.domain.labs import abnormal_results
from caremart.domain.treatments import get_antibiotic_doses
from caremart.functions import alias_columns
from caremart.functions.text import is_abnormal
from caremart.functions.times import DAY, HOUR, next_instant, minutes_between
from caremart.operators.intervals import Intervals
from caremart.operators.temporal import (
    asof_join,
    with_previous_within,
    aggregate_event_windows,
)
from caremart.sources.tables import Sources


def icu_first_day_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate lab results per test over the first 24 hours of each ICU stay.

    Results are joined to stays on patient and time only; their admission ID is ignored.
    """
    sources = Sources(spark, source_dir)
    first_day_windows = sources.read("icu_stays").selectExpr(
        "subject_id AS patient_id", "icu_stay_id AS window_id", "in_time AS time"
    )
    timestamped_value = "if(value_num IS NULL, NULL, struct(time, row_id, value_num))"
    summaries = aggregate_event_windows(
        first_day_windows,
        sources.read("lab_events").withColumnRenamed("chart_time", "time"),
        key="patient_id",
        groups=["item_id"],
        seconds=DAY,
        measures={
            "result_count": (F.sum, "1"),
            "abnormal_count": (F.sum, is_abnormal("flag").cast("int")),
            "min_value": (F.min, "value_num"),
            "max_value": (F.max, "value_num"),
            "earliest_value": (F.min, timestamped_value),
            "latest_value": (F.max, timestamped_value),
        },
    )
    return summaries.withColumnRenamed("window_id", "icu_stay_id").withColumns(
        {
            name: F.col(f"{name}.value_num")
            for name in ("earliest_value", "latest_value")
        }
    )


def lab_before_antibiotic(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join each antibiotic dose to the patient's latest abnormal result, however old."""
    sources = Sources(spark, source_dir)
    doses = get_antibiotic_doses(sources.read("icu_events"), sources.read("d_items"))
    results = abnormal_results(sources.read("lab_events"))
    matched = asof_join(
        doses,
        results,
        ["patient_id"],
        ("dose_time", "dose_row_id"),
        ("lab_time", "lab_row_id"),
    )
    return matched.select(
        *doses.columns,
        *results.drop("patient_id").columns,
        *alias_columns(age_minutes=minutes_between("lab_time", "dose_time")),
    )


def attribute_labs_to_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each lab result with a null `admission_id` to the admission active at its chart time.

    If several admissions match, the most recently started is chosen; `candidate_count` is the
    number of matches. Overlapping admissions cause no join fan-out, even in intermediate steps.
    """
    sources = Sources(spark, source_dir)
    admissions = (
        sources.read("admissions")
        .filter("disch_time >= admit_time")
        .withColumnRenamed("subject_id", "patient_id")
        .withColumn("gone", next_instant("disch_time"))
    )
    intervals = Intervals(
        admissions, ["patient_id"], "admit_time", "gone", ["row_id", "hadm_id"]
    )
    results = (
        sources.read("lab_events")
        .filter("admission_id IS NULL")
        .select("row_id", "patient_id", "chart_time")
    )
    matched = intervals.containing(results, "chart_time", "row_id")
    return matched.selectExpr(
        *results.columns, "latest.hadm_id", "count AS candidate_count"
    )


def lab_result_deltas(
    spark: SparkSession, source_dir: str, factor: float = 2.0, within_hours: int = 48
) -> DataFrame:
    """Return lab results that rose or fell by a factor of at least `factor` within `within_hours`.

    Each positive value is compared with the previous one for the same patient and test. Results
    with the same chart time are deduplicated, keeping the highest `row_id`.
    """
    series_keys = ["patient_id", "item_id"]
    results = (
        Sources(spark, source_dir)
        .read("lab_events")
        .filter("chart_time IS NOT NULL AND value_num > 0")
        .groupBy(*series_keys, "chart_time")
        .agg(
            *alias_columns(row_id="max(row_id)", value_num="max_by(value_num, row_id)")
        )
    )
    value = F.col("value_num")
    previous_value = F.col("previous_value_num")
    return (
        with_previous_within(
            results, series_keys, "chart_time", within_hours * HOUR, ["value_num"]
        )
        .filter((value >= previous_value * factor) | (value * factor <= previous_value))
        .selectExpr(
            "row_id",
            *series_keys,
            "chart_time",
            "value_num",
            "previous_chart_time AS previous_time",
            "previous_value_num AS previous_value",
            "value_num / previous_value_num AS ratio",
        )
    )
