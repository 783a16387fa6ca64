"""Replays of the fact loads. Each returns the fact with business keys instead of surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremart.plans import clinical, dimensions, operational
from caremart.plans.staging import clean_source_rows
from caremart.quality.lateness import classify_lab_load_outcomes
from caremart.replays.common import (
    FIRST_RUN,
    LAST_RUN,
    open_replay,
    read_with_business_ids,
    register_patients,
)
from caremart.session import run_concurrently
from caremart.settings import CLASSIC, CORRECTED, Settings
from caremart.sources.tables import Extract, Sources, list_extracts
from caremart.storage.warehouse import Warehouse


def load_fact_admissions(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the admissions fact after two `CLASSIC` runs, omitting patients' last admissions."""
    sources, warehouse = open_replay(spark, source_dir)
    register_patients(warehouse, sources)
    for snapshot in (sources.as_of(first_run), sources):
        operational.merge_admissions(
            warehouse, snapshot.read("admissions"), snapshot.read("transfers")
        )
    return read_with_business_ids(warehouse, operational.FACT_ADMISSIONS)


def load_fact_admissions_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the admissions fact including last admissions, so in-hospital deaths are counted."""
    sources, warehouse = open_replay(spark, source_dir)
    register_patients(warehouse, sources)
    operational.merge_admissions(
        warehouse, sources.read("admissions"), sources.read("transfers"), CORRECTED
    )
    return read_with_business_ids(warehouse, operational.FACT_ADMISSIONS)


def load_bridge_diagnosis(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the diagnosis bridge after two runs, each using the dictionary as of that run."""
    sources, warehouse = open_replay(spark, source_dir)
    initial, remaining = _split_extracts(sources, "d_icd_diagnoses", first_run)
    for snapshot, extracts in (
        (sources.as_of(first_run), initial),
        (sources, remaining),
    ):
        _merge_extracts(dimensions.merge_diagnoses, warehouse, extracts)
        operational.link_diagnoses(warehouse, snapshot.read("diagnoses_icd"))
    return warehouse.read(operational.BRIDGE_DIAGNOSIS).drop("diagnosis_sk")


def load_fact_bed_coordination(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the bed request fact after two runs on fully loaded dimensions; unknown IDs are -1."""
    sources, warehouse = open_replay(spark, source_dir)
    transfers = sources.read("transfers")
    stays = sources.read("icu_stays")
    add_wards = partial(dimensions.add_new_wards, warehouse, transfers, stays)
    run_concurrently(spark, [partial(register_patients, warehouse, sources), add_wards])
    for snapshot in (sources.as_of(first_run), sources):
        operational.merge_bed_requests(warehouse, snapshot.read("callout"))
    return read_with_business_ids(warehouse, operational.FACT_BED_COORDINATION)


def load_fact_lab_event(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the lab fact after two `CLASSIC` runs, with a row per result and lab item version."""
    return _replay_lab_fact(spark, source_dir, first_run, CLASSIC)


def load_fact_lab_event_corrected(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the lab fact after two runs, with one row per result, including late arrivals."""
    return _replay_lab_fact(spark, source_dir, first_run, CORRECTED)


def reconcile_lab_load(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Count lab results by year and outcome (loaded or reject reason) over two `CLASSIC` runs."""
    return classify_lab_load_outcomes(Sources(spark, source_dir), first_run)


def load_fact_daily_icu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily fluid snapshot under `CLASSIC` settings, which inflate the totals."""
    return _replay_daily_icu_fact(spark, source_dir, CLASSIC)


def load_fact_daily_icu_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily fluid snapshot with correct totals."""
    return _replay_daily_icu_fact(spark, source_dir, CORRECTED)


def load_fact_icu_journey(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return ICU milestones after two runs; the second reprocesses stays active since the first."""
    sources, warehouse = open_replay(spark, source_dir)
    register_patients(warehouse, sources)
    initial_snapshot = sources.as_of(first_run, only=["icu_events"])
    clinical.merge_icu_journeys(warehouse, initial_snapshot.read, first_run)
    clinical.merge_icu_journeys(warehouse, sources.read, LAST_RUN)
    return read_with_business_ids(warehouse, clinical.FACT_ICU_JOURNEY)


def _split_extracts(
    sources: Sources, table_name: str, first_run: datetime
) -> tuple[list[Extract], list[Extract]]:
    """Split a dictionary table's extracts into those dated before `first_run` and the rest."""
    extracts = list_extracts(clean_source_rows(table_name, sources.read(table_name)))
    initial = [
        e for e in extracts if datetime.combine(e.day, datetime.min.time()) < first_run
    ]
    return initial, extracts[len(initial) :]


def _merge_extracts(
    merge: Callable[[Warehouse, Extract], None],
    warehouse: Warehouse,
    extracts: Iterable[Extract],
) -> None:
    for extract in extracts:
        merge(warehouse, extract)


def _replay_lab_fact(
    spark: SparkSession, source_dir: str, first_run: datetime, settings: Settings
) -> DataFrame:
    sources, warehouse = open_replay(spark, source_dir)
    initial, remaining = _split_extracts(sources, "d_lab_items", first_run)
    merge_items = partial(_merge_extracts, dimensions.merge_lab_items, warehouse)
    run_concurrently(
        spark,
        [partial(register_patients, warehouse, sources), partial(merge_items, initial)],
    )
    clinical.append_lab_results(
        warehouse, sources.as_of(first_run).read("lab_events"), settings
    )
    merge_items(remaining)
    clinical.append_lab_results(warehouse, sources.read("lab_events"), settings)

    lab_items = dimensions.build_attribute_lookup(
        warehouse, dimensions.DIM_LAB_ITEMS, "item_id", "valid_from"
    )
    return lab_items.join(
        warehouse.read(clinical.FACT_LAB_EVENT), "lab_test_sk"
    ).selectExpr(
        "lab_event_sk",
        "row_id",
        "valid_from AS item_valid_from",
        "date_sk",
        "patient_id",
        "item_id",
        "admission_id",
        "value_num",
        "value_text",
        "value_unit",
        "flag",
    )


def _replay_daily_icu_fact(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    sources, warehouse = open_replay(spark, source_dir)
    register_patients(warehouse, sources)
    clinical.snapshot_icu_days(warehouse, sources.read, LAST_RUN, settings)
    fact = read_with_business_ids(warehouse, clinical.FACT_DAILY_ICU)
    return fact.drop("snapshot_sk", "loaded_on")
