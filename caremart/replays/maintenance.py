"""Replays of corrections, restatements and other changes to rows that were already loaded."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.domain.admissions import get_admission_changes
from caremart.functions.times import DayRange, timestamp_ntz_lit
from caremart.operators.incremental import get_high_water_mark
from caremart.plans import dimensions, maintenance, operational, revisions
from caremart.replays.common import FIRST_RUN, open_replay, register_patients
from caremart.session import run_concurrently
from caremart.settings import CLASSIC, CORRECTED
from caremart.sources.tables import Sources

_RESTATED_DAYS = DayRange(date(2008, 12, 20), date(2009, 3, 10))


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return each lab result's sequential surrogate key and which of two runs assigned it."""
    sources, warehouse = open_replay(spark, source_dir)
    for snapshot in (sources.as_of(first_run), sources):
        maintenance.extend_lab_key_map(warehouse, snapshot.read("lab_events"))
    return warehouse.read(maintenance.LAB_KEY_MAP)


def apply_lab_corrections(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the current result per patient, lab item and time after upserting two batches."""
    sources, warehouse = open_replay(spark, source_dir)
    in_second_batch = F.isnull("store_time") | (
        F.col("store_time") >= timestamp_ntz_lit(first_run)
    )
    first_batch = sources.as_of(first_run).read("lab_events")
    second_batch = sources.read("lab_events").filter(in_second_batch)
    for batch_no, results in enumerate((first_batch, second_batch), start=1):
        maintenance.merge_lab_corrections(warehouse, results, batch_no)
    return warehouse.read(maintenance.CURRENT_LAB_RESULTS)


def restate_date_range(
    spark: SparkSession, source_dir: str, days: DayRange = _RESTATED_DAYS
) -> DataFrame:
    """Return daily volumes per stay and feed after restating `days` to exclude voided events."""
    sources, warehouse = open_replay(spark, source_dir)
    events = sources.read("icu_events")
    maintenance.build_daily_volumes(warehouse, events, run_no=1)
    maintenance.restate_daily_volumes(warehouse, events, days, run_no=2)
    return warehouse.read(maintenance.DAILY_VOLUMES)


def patient_change_feed(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return coverage inserts and updates from the second of two runs, with old and new values."""
    sources, warehouse = open_replay(spark, source_dir)
    for batch_no, snapshot in enumerate((sources.as_of(first_run), sources), start=1):
        patients = snapshot.read("patients")
        admissions = snapshot.read("admissions")
        maintenance.publish_coverage_changes(warehouse, patients, admissions, batch_no)
    return maintenance.read_coverage_changes(warehouse, batch_no=2)


def apply_source_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge source revisions into the operational facts and return every changed value."""
    sources, warehouse = open_replay(spark, source_dir)
    admissions = sources.read("admissions")
    transfers = sources.read("transfers")
    add_wards = partial(
        dimensions.add_new_wards, warehouse, transfers, sources.read("icu_stays")
    )
    run_concurrently(spark, [partial(register_patients, warehouse, sources), add_wards])
    initial_loads = [
        partial(
            operational.merge_admissions, warehouse, admissions, transfers, CORRECTED
        ),
        partial(operational.merge_bed_requests, warehouse, sources.read("callout")),
    ]
    run_concurrently(spark, initial_loads)
    revisions.merge_revisions(warehouse, sources)
    return revisions.read_value_changes(warehouse).drop("run_no")


def revise_affected_admissions(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return patient history changes caused by admissions above the first run's ID watermark."""
    sources = Sources(spark, source_dir)
    watermark = get_high_water_mark(
        sources.as_of(first_run).read("admissions"), "row_id", CLASSIC.id_floor
    )
    return get_admission_changes(sources.read("admissions"), watermark)
