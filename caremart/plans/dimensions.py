"""Definitions and loads for the date dimension and the five maintained dimensions.

Each maintained dimension has an unknown member for facts to fall back on. Its surrogate key and
its numeric business key are -1, which sources must not use. All other surrogate keys are
consecutive, start at 1 and never change.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caremart.domain.admissions import get_latest_coverage
from caremart.domain.diagnoses import deduplicate_codes
from caremart.domain.wards import get_latest_ward_care_units
from caremart.functions import alias_columns
from caremart.functions.text import normalize_text_sql
from caremart.functions.times import DayRange, date_key, is_weekend
from caremart.operators.lookup import Lookup
from caremart.operators.merge import (
    END_OF_TIME,
    START_OF_TIME,
    MergeRule,
    merge_changes,
    find_rows_to_insert,
    compute_scd2_changes,
)
from caremart.operators.relational import get_latest_rows, create_literal_df
from caremart.sources.tables import Extract
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse
from caremart.storage.writes import insert_missing, apply_changes

UNKNOWN_KEY = -1

_VALIDITY_COLUMNS = {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}
_ALWAYS_VALID = (START_OF_TIME, END_OF_TIME, True)

DIM_DATE = Table(
    "dim_date",
    {
        "date_sk": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_sk",),
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    {
        "diagnosis_sk": "bigint",
        "icd9_code": "string",
        "short_title": "string",
        "long_title": "string",
    },
    key=("icd9_code",),
    surrogate_key="diagnosis_sk",
)

DIM_PATIENT = Table(
    "dim_patient",
    {
        "patient_sk": "bigint",
        "patient_id": "bigint",
        "gender": "string",
        "ethnicity": "string",
        "insurance": "string",
        "date_of_birth": "timestamp_ntz",
        "date_of_death": "timestamp_ntz",
    },
    key=("patient_id",),
    surrogate_key="patient_sk",
    bucketed_by="patient_id",
)

DIM_CAREGIVER = Table(
    "dim_caregiver",
    {
        "caregiver_sk": "bigint",
        "caregiver_id": "bigint",
        "label": "string",
        "description": "string",
        **_VALIDITY_COLUMNS,
    },
    key=("caregiver_id", "valid_from"),
    surrogate_key="caregiver_sk",
)

DIM_LAB_ITEMS = Table(
    "dim_lab_items",
    {
        "lab_test_sk": "bigint",
        "item_id": "bigint",
        "label": "string",
        "fluid": "string",
        "category": "string",
        "loinc_code": "string",
        **_VALIDITY_COLUMNS,
    },
    key=("item_id", "valid_from"),
    surrogate_key="lab_test_sk",
)

DIM_FACILITY = Table(
    "dim_facility",
    {"facility_sk": "bigint", "ward_id": "bigint", "care_unit": "string"},
    key=("ward_id",),
    surrogate_key="facility_sk",
)

# The unknown member of each dimension, in column order.
UNKNOWN_MEMBERS = {
    DIM_DIAGNOSIS: (-1, "Unk", "Unknown", "Unknown Diagnosis Code"),
    DIM_PATIENT: (-1, -1, "Unk", "Unknown", "Unknown", None, None),
    DIM_CAREGIVER: (-1, -1, "Unknown", "Unknown Caregiver", *_ALWAYS_VALID),
    DIM_LAB_ITEMS: (-1, -1, "Unknown", "Unknown", "Unknown", "Unknown", *_ALWAYS_VALID),
    DIM_FACILITY: (-1, -1, "Unknown"),
}

DIMENSIONS = (DIM_DATE, *UNKNOWN_MEMBERS)

# Maps a fact's surrogate key column to its dimension and the output name of the business key.
BUSINESS_KEYS = {
    "patient_sk": (DIM_PATIENT, "patient_id"),
    "submit_ward_sk": (DIM_FACILITY, "submit_ward_id"),
    "callout_ward_sk": (DIM_FACILITY, "callout_ward_id"),
}


def build_calendar(spark: SparkSession, days: DayRange) -> DataFrame:
    """Build one row per day with its calendar attributes. Sunday is weekday 1."""
    attributes = alias_columns(
        date_sk=date_key("full_date"),
        full_date="full_date",
        year="year(full_date)",
        quarter="quarter(full_date)",
        month="month(full_date)",
        month_name="date_format(full_date, 'MMMM')",
        day="day(full_date)",
        day_of_week="dayofweek(full_date)",
        day_name="date_format(full_date, 'EEEE')",
        is_weekend=is_weekend("full_date"),
    )
    offsets = spark.range(len(days), numPartitions=1)
    return offsets.selectExpr(f"DATE '{days.first}' + int(id) AS full_date").select(
        *attributes
    )


def load_calendar(warehouse: Warehouse, days: DayRange) -> None:
    """Insert only the days missing from the date dimension, so it can be extended later."""
    if warehouse.state(DIM_DATE).mark != days.isoformat():
        with warehouse.load(DIM_DATE, "INSERT") as load:
            insert_missing(load, build_calendar(warehouse.spark, days))
            load.mark = days.isoformat()


def seed_unknown_member(warehouse: Warehouse, dimension: Table) -> None:
    """Insert the unknown member if the dimension is empty."""
    if not warehouse.state(dimension).folders:
        member = dict(zip(dimension.columns, UNKNOWN_MEMBERS[dimension], strict=True))
        with warehouse.load(dimension, "INSERT") as load:
            load.append(create_literal_df(warehouse.spark, [member]))


def build_key_lookup(warehouse: Warehouse, dimension: Table, *columns: str) -> Lookup:
    """Build a lookup of the given columns and the surrogate key, excluding the unknown member.

    Keys are consecutive, so the last key gives the dimension's size without running a count.
    """
    members = warehouse.read(dimension).filter(
        f"{dimension.surrogate_key} != {UNKNOWN_KEY}"
    )
    row_count = warehouse.state(dimension).last_key
    return Lookup(members.selectExpr(*columns, dimension.surrogate_key), row_count)


def build_attribute_lookup(
    warehouse: Warehouse, dimension: Table, *columns: str
) -> Lookup:
    """Build a lookup of the given columns for all members, to join to facts by surrogate key."""
    members = warehouse.read(dimension).selectExpr(dimension.surrogate_key, *columns)
    return Lookup(members, warehouse.state(dimension).last_key + 1)


def with_business_keys(
    warehouse: Warehouse, fact: Table, fact_rows: DataFrame
) -> DataFrame:
    """Replace the patient and ward surrogate keys in fact rows with their business keys."""
    rows, columns = fact_rows, list(fact.columns)
    for surrogate_key, (dimension, business_key) in BUSINESS_KEYS.items():
        if surrogate_key in columns and business_key in columns:
            columns.remove(surrogate_key)
        elif surrogate_key in columns:
            lookup = build_attribute_lookup(
                warehouse, dimension, f"{dimension.key[0]} AS {business_key}"
            )
            rows = lookup.join(
                rows, surrogate_key, spread_by=fact.key, origin=fact_rows
            )
            columns[columns.index(surrogate_key)] = business_key
    return rows.selectExpr(*columns)


def build_patient_key_lookup(warehouse: Warehouse) -> Lookup:
    """Build a lookup from `patient_id` to `patient_sk` for known patients."""
    return build_key_lookup(warehouse, DIM_PATIENT, "patient_id")


def build_patient_attributes(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Build one row per patient with the decoded gender and the latest admission's coverage.

    Patients are deduplicated by keeping the record with the highest `row_id`.
    """
    demographics = patients.select("subject_id", "row_id", "gender", "dob", "dod")
    attributes = alias_columns(
        patient_id="subject_id",
        gender=f"decode({normalize_text_sql('gender')}, 'M', 'Male', 'F', 'Female', 'Unk')",
        date_of_birth="dob",
        date_of_death="dod",
    )
    return (
        get_latest_rows(demographics, ["subject_id"], ["row_id"])
        .select(*attributes)
        .join(get_latest_coverage(admissions), "patient_id", "left")
    )


def merge_patients(
    warehouse: Warehouse, patients: DataFrame, admissions: DataFrame
) -> None:
    """Insert new patients and overwrite changed attributes (SCD Type 1)."""
    with _open_merge_load(warehouse, DIM_PATIENT) as load:
        _merge_scd1(load, build_patient_attributes(patients, admissions))


def merge_diagnoses(warehouse: Warehouse, extract: Extract) -> None:
    """Upsert diagnosis codes (SCD Type 1). Codes missing from the extract are retained."""
    with _open_merge_load(warehouse, DIM_DIAGNOSIS) as load:
        _merge_scd1(load, deduplicate_codes(extract.rows))


def merge_caregivers(warehouse: Warehouse, extract: Extract) -> None:
    """Add an SCD Type 2 version for each new or changed caregiver, valid from the extract date."""
    caregivers = extract.rows.withColumnRenamed("cg_id", "caregiver_id")
    with _open_merge_load(warehouse, DIM_CAREGIVER) as load:
        _merge_scd2(load, Extract(extract.day, caregivers), ("label", "description"))


def merge_lab_items(warehouse: Warehouse, extract: Extract) -> None:
    """Add an SCD Type 2 version for each new or changed lab test, valid from the extract date."""
    with _open_merge_load(warehouse, DIM_LAB_ITEMS) as load:
        _merge_scd2(load, extract, ("label", "fluid", "category", "loinc_code"))


def add_new_wards(
    warehouse: Warehouse, transfers: DataFrame, icu_stays: DataFrame
) -> None:
    """Insert new wards. Existing wards are never updated."""
    with _open_merge_load(warehouse, DIM_FACILITY) as load:
        wards = get_latest_ward_care_units(transfers, icu_stays)
        apply_changes(load, find_rows_to_insert(load.read(), wards, DIM_FACILITY.key))


@contextmanager
def _open_merge_load(warehouse: Warehouse, dimension: Table) -> Iterator[Load]:
    seed_unknown_member(warehouse, dimension)
    with warehouse.load(dimension, "MERGE") as load:
        yield load


def _merge_scd1(load: Load, source: DataFrame) -> None:
    table = load.table
    attributes = table.columns_except(table.surrogate_key, *table.key)
    rule = MergeRule(table.key, updated=attributes, compared=attributes)
    apply_changes(load, merge_changes(load.read(), source, rule))


def _merge_scd2(load: Load, extract: Extract, tracked_columns: Sequence[str]) -> None:
    """Merge an extract into an SCD Type 2 dimension.

    An extract older than the high-water mark only inserts new keys, so it cannot revert changes.
    """
    if extract.day is None:
        return
    business_key = load.table.key[0]
    rows = extract.rows
    if extract.day.isoformat() < (load.mark or ""):
        rows = rows.join(load.read(), business_key, "left_anti")
    else:
        load.mark = extract.day.isoformat()
    apply_changes(
        load,
        compute_scd2_changes(
            load.read(), rows, [business_key], tracked_columns, extract.day
        ),
    )
