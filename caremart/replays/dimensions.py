"""Replays of the dimension loads. Each returns the final table, including its unknown member."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caremart.plans import dimensions
from caremart.plans.ingest import quarantine
from caremart.plans.staging import clean_source_rows
from caremart.replays.common import FIRST_RUN, open_replay
from caremart.scratch import materialize
from caremart.sources.deliveries import validate_records, get_latest_valid_records
from caremart.sources.layouts import CAREGIVERS
from caremart.sources.tables import list_extracts


def load_dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the diagnosis dimension after merging each dictionary extract.

    Changed titles are overwritten (SCD Type 1), unless they differ only in case or trailing spaces.
    """
    sources, warehouse = open_replay(spark, source_dir)
    dimensions.seed_unknown_member(warehouse, dimensions.DIM_DIAGNOSIS)
    for extract in list_extracts(sources.read("d_icd_diagnoses")):
        dimensions.merge_diagnoses(warehouse, extract)
    return warehouse.read(dimensions.DIM_DIAGNOSIS)


def load_dim_patient(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the patient dimension after two runs, with coverage from the latest admission."""
    sources, warehouse = open_replay(spark, source_dir)
    for snapshot in (sources.as_of(first_run), sources):
        dimensions.merge_patients(
            warehouse, snapshot.read("patients"), snapshot.read("admissions")
        )
    return warehouse.read(dimensions.DIM_PATIENT)


def load_dim_caregiver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the caregiver dimension (SCD Type 2) after merging each CSV delivery."""
    sources, warehouse = open_replay(spark, source_dir)
    dimensions.seed_unknown_member(warehouse, dimensions.DIM_CAREGIVER)
    validated = validate_records(sources.read("csv_lines"), CAREGIVERS)
    quarantine(warehouse, validated, CAREGIVERS)
    records = materialize(
        get_latest_valid_records(validated, CAREGIVERS, "cg_id", "extract_date")
    )
    for delivery in list_extracts(records):
        dimensions.merge_caregivers(warehouse, delivery)
    return warehouse.read(dimensions.DIM_CAREGIVER)


def load_dim_lab_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lab item dimension (SCD Type 2) after merging each dictionary extract."""
    sources, warehouse = open_replay(spark, source_dir)
    dimensions.seed_unknown_member(warehouse, dimensions.DIM_LAB_ITEMS)
    for extract in list_extracts(
        clean_source_rows("d_lab_items", sources.read("d_lab_items"))
    ):
        dimensions.merge_lab_items(warehouse, extract)
    return warehouse.read(dimensions.DIM_LAB_ITEMS)


def load_dim_facility(
    spark: SparkSession, source_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the ward dimension after two runs; a ward's care unit is fixed at insert."""
    sources, warehouse = open_replay(spark, source_dir)
    for snapshot in (sources.as_of(first_run), sources):
        dimensions.add_new_wards(
            warehouse, snapshot.read("transfers"), snapshot.read("icu_stays")
        )
    return warehouse.read(dimensions.DIM_FACILITY)
