"""Data quality reports on late-arriving rows and the rows that incremental loads miss."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.times import days_between, timestamp_ntz_lit
from caremart.operators.incremental import filter_above_watermark
from caremart.operators.lookup import Lookup
from caremart.operators.quantiles import compute_cumulative_counts
from caremart.settings import CLASSIC, Settings
from caremart.sources.tables import Sources


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events by source and days of delay, and the events a lookback that long would miss."""
    sources = Sources(spark, source_dir)
    icu = sources.read("icu_events").selectExpr(
        "feed AS source", "event_time", "store_time"
    )
    lab = sources.read("lab_events").selectExpr(
        "'lab_events' AS source", "chart_time AS event_time", "store_time"
    )
    delay = F.greatest(days_between("event_time", "store_time"), F.lit(0))
    delays = icu.unionByName(lab).dropna().select("source", delay.alias("delay_days"))
    return compute_cumulative_counts(delays, ["source"], "delay_days").selectExpr(
        "source",
        "delay_days",
        "rows_at AS event_count",
        "rows_through / rows_in_group AS cumulative_share",
        "rows_in_group - rows_through AS missed_count",
    )


def classify_lab_load_outcomes(
    sources: Sources, first_run: datetime, settings: Settings = CLASSIC
) -> DataFrame:
    """Count lab results by year and load outcome, given one load at `first_run` and one later.

    The outcome is 'loaded' or the first lower bound, watermark or lookup that rejects the result.
    """
    first_run_events = sources.as_of(first_run).read("lab_events")
    first_run_staged = filter_above_watermark(
        first_run_events, "chart_time", settings.time_floor
    )
    time_watermark, id_watermark = first_run_staged.agg(
        F.greatest(F.max("chart_time"), timestamp_ntz_lit(settings.time_floor)),
        F.greatest(F.max("row_id"), F.lit(settings.id_floor)),
    ).first()
    extracts_by_item = sources.read("d_lab_items").groupBy("item_id")
    lab_items = Lookup.counted(
        extracts_by_item.agg(*alias_columns(known_from="min(extract_date)"))
    )
    patients = sources.read("patients").selectExpr(
        "subject_id AS patient_id", "true AS is_known"
    )

    chart_time = F.col("chart_time")
    known_from = F.col("known_from")
    in_first_run = F.coalesce(
        F.col("store_time") < timestamp_ntz_lit(first_run), F.lit(False)
    )
    effective_id_watermark = F.when(in_first_run, settings.id_floor).otherwise(
        id_watermark
    )
    pre_lookup_reject_reason = (
        F.when(chart_time.isNull(), "no_time")
        .when(chart_time <= timestamp_ntz_lit(settings.time_floor), "before_floor")
        .when(
            ~in_first_run & (chart_time <= timestamp_ntz_lit(time_watermark)),
            "behind_time_mark",
        )
        .when(F.col("row_id") <= effective_id_watermark, "behind_id_mark")
        .when(~settings.calendar.holds("chart_time"), "outside_calendar")
    )
    classification_columns = alias_columns(
        chart_year="coalesce(year(date(chart_time)), -1)",
        lost=pre_lookup_reject_reason,
        lacks_test=known_from.isNull()
        | (in_first_run & (known_from >= timestamp_ntz_lit(first_run))),
    )
    outcome_expr = """CASE
        WHEN lost IS NOT NULL THEN lost
        WHEN is_known IS NULL THEN 'unknown_patient'
        WHEN lacks_test THEN 'unknown_item'
        ELSE 'loaded'
    END"""
    # Pre-aggregate by patient to avoid skew in the patient join: each patient, including the
    # placeholder, contributes only a few rows.
    return (
        lab_items.join(sources.read("lab_events"), "item_id", how="left")
        .groupBy("patient_id", *classification_columns)
        .count()
        .join(patients.distinct(), "patient_id", "left")
        .groupBy("chart_year", *alias_columns(fate=outcome_expr))
        .agg(
            *alias_columns(
                result_count="sum(count)", patient_count="count(DISTINCT patient_id)"
            )
        )
    )
