"""Hospital operations reports: bed waits, treatment timing, services and staff workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.domain.wards import compute_bed_request_measures
from caremart.functions import alias_columns
from caremart.functions.text import care_unit, folded
from caremart.functions.times import minutes_between, year_from_key
from caremart.operators.lookup import Lookup
from caremart.operators.ordered import lead_value, with_window_columns
from caremart.operators.quantiles import compute_exact_quantiles
from caremart.plans.dimensions import UNKNOWN_KEY
from caremart.reports.marts import LiveMarts
from caremart.scratch import materialize, materialize_with_metrics
from caremart.sources.deliveries import validate_records, get_latest_valid_records
from caremart.sources.layouts import CAREGIVERS, SERVICES
from caremart.sources.tables import Sources, get_latest_extract

_ANTIBIOTIC_TIMING_EXPR = """CASE
    WHEN sepsis_suspected_flag = 0 THEN 'none'
    WHEN time_to_antibiotic_hours IS NULL THEN 'untimed'
    WHEN time_to_antibiotic_hours < 0 THEN 'before'
    WHEN time_to_antibiotic_hours <= 1 THEN '0-1'
    WHEN time_to_antibiotic_hours <= 3 THEN '2-3'
    WHEN time_to_antibiotic_hours <= 6 THEN '4-6'
    ELSE '7+'
END"""


def bed_block_by_ward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ICU patients' bed wait times and severe bed block rate by requesting ward and year."""
    group_cols = ["submit_ward_id", "year"]
    bed_requests = (
        compute_bed_request_measures(Sources(spark, source_dir).read("callout"))
        .fillna({"submit_ward_id": UNKNOWN_KEY})
        .withColumn("year", year_from_key("create_date_sk"))
    )
    measures = alias_columns(
        request_count="count(*)",
        severe_share="avg(int(is_severe_bed_block_flag))",
        unacknowledged_share="avg(int(is_unacknowledged_flag))",
        mean_acknowledge_minutes="avg(admin_acknowledge_delay_minutes)",
    )
    wait_quantiles = compute_exact_quantiles(
        bed_requests,
        group_cols,
        "wait_minutes",
        {"median_wait_minutes": 0.5, "p90_wait_minutes": 0.9},
    )
    return (
        bed_requests.groupBy(*group_cols)
        .agg(*measures)
        .join(wait_quantiles, group_cols)
    )


def antibiotic_timing_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mortality and ICU hours by care unit and time to first antibiotic."""
    group_cols = alias_columns(
        care_unit=care_unit("first_care_unit"), timing=_ANTIBIOTIC_TIMING_EXPR
    )
    measures = alias_columns(
        stay_count="count(*)",
        death_count="count_if(mortality_flag = 1)",
        mortality_rate="count_if(mortality_flag = 1) / count(*)",
        mean_icu_hours="avg(los_icu_hours)",
    )
    return (
        LiveMarts(Sources(spark, source_dir))
        .fact_icu_journey()
        .groupBy(*group_cols)
        .agg(*measures)
    )


def service_spell_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report spell durations per medical service, using the latest extract of service transfers.

    A spell ends at the next transfer, or at discharge if there is none. Spells with a negative
    duration are dropped.
    """
    sources = Sources(spark, source_dir)
    validated_df = validate_records(
        get_latest_extract(sources.copies("services")).rows, SERVICES
    )
    transfers = materialize(get_latest_valid_records(validated_df, SERVICES, "row_id"))
    window_cols = {"next_time": lead_value("transfer_time")}
    with_next_time = with_window_columns(
        transfers, ["hadm_id"], ["transfer_time", "row_id"], window_cols
    )
    spell_cols = alias_columns(
        service=folded("coalesce(curr_service, 'UNKNOWN')"),
        minutes=minutes_between("transfer_time", "coalesce(next_time, disch_time)"),
    )
    spells = materialize(
        sources.lookup("admissions", "hadm_id", "disch_time")
        .join(with_next_time, "hadm_id", origin=transfers)
        .select("hadm_id", *spell_cols)
        .filter("minutes >= 0")
    )
    measures = alias_columns(
        spell_count="count(*)",
        admission_count="count(DISTINCT hadm_id)",
        total_minutes="sum(minutes)",
    )
    duration_quantiles = compute_exact_quantiles(
        spells, ["service"], "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9}
    )
    return spells.groupBy("service").agg(*measures).join(duration_quantiles, "service")


def caregiver_workload_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ICU charting volume by year, feed and caregiver role as of the event date.

    Each caregiver's role changes (at most one per delivery) are collected into a single array,
    so the lookup join never duplicates events.
    """
    sources = Sources(spark, source_dir)
    validated_df = validate_records(sources.read("csv_lines"), CAREGIVERS)
    caregiver_window = Window.partitionBy("cg_id").orderBy("extract_date")
    role_history, metrics = materialize_with_metrics(
        get_latest_valid_records(validated_df, CAREGIVERS, "cg_id", "extract_date")
        .withColumn("role", folded("label"))
        .withColumn("role_before", F.lag("role").over(caregiver_window))
        .filter("role IS DISTINCT FROM role_before")
        .groupBy("cg_id")
        .agg(*alias_columns(changes="collect_list(struct(extract_date, role))")),
        n_changes="coalesce(sum(size(changes)), 0)",
    )
    latest_change_expr = (
        "array_max(filter(changes, c -> c.extract_date <= date(event_time)))"
    )
    group_cols = alias_columns(
        year="year(date(event_time))",
        feed="feed",
        role=f"coalesce({latest_change_expr}.role, 'UNKNOWN')",
    )
    measures = alias_columns(
        event_count="sum(count)",
        caregiver_count="count(DISTINCT cg_id)",
        stay_count="count(DISTINCT icu_stay_id)",
    )
    events = sources.read("icu_events").filter("event_time IS NOT NULL")
    return (
        Lookup(role_history, metrics["n_changes"])
        .join(events, "cg_id", how="left")
        .groupBy(*group_cols, "cg_id", "icu_stay_id")
        .count()
        .groupBy("year", "feed", "role")
        .agg(*measures)
    )
