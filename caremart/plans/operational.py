"""The operational mart: admissions, their diagnoses, and bed requests.

Every load is idempotent, so it is safe to rerun on the full input.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from caremart.domain.admissions import compute_admission_measures, with_transfer_counts
from caremart.domain.diagnoses import rank_diagnoses, with_normalized_codes
from caremart.domain.wards import compute_bed_request_measures
from caremart.functions import alias_columns
from caremart.operators.incremental import get_affected_keys
from caremart.operators.lookup import Lookup
from caremart.operators.merge import MergeRule, find_rows_to_insert
from caremart.plans.dimensions import (
    DIM_DIAGNOSIS,
    DIM_FACILITY,
    DIM_PATIENT,
    UNKNOWN_KEY,
    build_key_lookup,
    build_patient_key_lookup,
)
from caremart.scratch import materialize
from caremart.settings import CLASSIC, Settings
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import insert_missing, sync_rows_in_scope, upsert

FACT_ADMISSIONS = Table(
    "fact_admissions",
    {
        "admission_sk": "bigint",
        "admission_id": "bigint",
        "patient_sk": "bigint",
        "admit_date_sk": "int",
        "disch_date_sk": "int",
        "diagnosis_group_sk": "bigint",
        "length_of_stay_days": "decimal(10,2)",
        "is_hospital_mortality": "boolean",
        "is_readmission_30_days": "boolean",
        "days_until_next_admission": "decimal(10,2)",
        "total_icu_stays_count": "bigint",
        "total_ward_transfers_count": "bigint",
    },
    key=("admission_id",),
    surrogate_key="admission_sk",
    dated_by="admit_date_sk",
)

BRIDGE_DIAGNOSIS = Table(
    "bridge_diagnosis",
    {
        "diagnosis_group_sk": "bigint",
        "diagnosis_sk": "bigint",
        "icd9_code": "string",
        "sequence_number": "int",
        "is_primary_diagnosis": "boolean",
    },
    key=("diagnosis_group_sk", "diagnosis_sk"),
)

UNRANKED_DIAGNOSES = Table(
    "quarantine_unranked_diagnoses",
    {"row_id": "bigint", "diagnosis_group_sk": "bigint", "icd9_code": "string"},
    key=("row_id",),
)

FACT_BED_COORDINATION = Table(
    "fact_bed_coordination",
    {
        "callout_sk": "bigint",
        "patient_sk": "bigint",
        "admission_id": "bigint",
        "create_date_sk": "int",
        "submit_ward_sk": "bigint",
        "callout_ward_sk": "bigint",
        "callout_service": "string",
        "callout_status": "string",
        "callout_outcome": "string",
        "admin_acknowledge_delay_minutes": "bigint",
        "bed_placement_delay_hours": "decimal(10,2)",
        "is_unacknowledged_flag": "boolean",
        "is_severe_bed_block_flag": "boolean",
    },
    key=("callout_sk",),
    dated_by="create_date_sk",
)

OPERATIONAL_MART = (FACT_ADMISSIONS, BRIDGE_DIAGNOSIS, FACT_BED_COORDINATION)

_ADMISSION_OUTCOME_COLUMNS = FACT_ADMISSIONS.columns_except(
    "admission_sk", "admission_id", "admit_date_sk", "diagnosis_group_sk"
)
_ADMISSION_MERGE_RULE = MergeRule(
    FACT_ADMISSIONS.key,
    updated=_ADMISSION_OUTCOME_COLUMNS,
    compared=_ADMISSION_OUTCOME_COLUMNS,
)

# Maps each bed request foreign key to its source lookup column and dimension.
_REQUEST_KEYS = {
    "patient_sk": ("subject_id", DIM_PATIENT),
    "submit_ward_sk": ("submit_ward_id", DIM_FACILITY),
    "callout_ward_sk": ("callout_ward_id", DIM_FACILITY),
}
_REQUEST_PROGRESS_COLUMNS = (
    "callout_status",
    "callout_outcome",
    "admin_acknowledge_delay_minutes",
    "bed_placement_delay_hours",
    "is_unacknowledged_flag",
    "is_severe_bed_block_flag",
)
_REQUEST_MERGE_RULE = MergeRule(
    FACT_BED_COORDINATION.key,
    updated=("patient_sk", *_REQUEST_PROGRESS_COLUMNS),
    compared=_REQUEST_PROGRESS_COLUMNS,
)


def merge_admissions(
    warehouse: Warehouse,
    admissions: DataFrame,
    transfers: DataFrame,
    settings: Settings = CLASSIC,
) -> None:
    """Upsert the admissions of known patients. Rows that no longer qualify are left unchanged.

    `admissions` must contain the full history of every patient in it. The classic rules
    exclude each patient's last admission, and therefore nearly all in-hospital deaths.
    """
    with warehouse.load(FACT_ADMISSIONS, "MERGE") as load:
        upsert(
            load,
            _build_admission_rows(warehouse, admissions, transfers, settings),
            _ADMISSION_MERGE_RULE,
        )


def restate_admissions(
    warehouse: Warehouse,
    admissions: DataFrame,
    transfers: DataFrame,
    settings: Settings,
) -> None:
    """Like `merge_admissions`, but update all columns and delete rows that no longer qualify."""
    with warehouse.load(FACT_ADMISSIONS, "MERGE") as load:
        scope = Lookup.counted(admissions.selectExpr("hadm_id AS admission_id"))
        sync_rows_in_scope(
            load,
            _build_admission_rows(warehouse, admissions, transfers, settings),
            scope,
        )


def link_diagnoses(
    warehouse: Warehouse, diagnoses: DataFrame, admissions: Lookup | None = None
) -> None:
    """Insert new admission-diagnosis pairs for known codes. Existing pairs are never updated.

    A pair whose latest row has no sequence number is quarantined until a later row supplies one.
    If `admissions` is given, only the diagnoses and pairs of those admissions are processed.
    """
    with warehouse.load(BRIDGE_DIAGNOSIS, "INSERT") as load:
        existing = load.read()
        if admissions:
            existing = admissions.matching(
                existing, "diagnosis_group_sk", spread_by=["diagnosis_sk"]
            )
        pairs = _validate_diagnosis_pairs(warehouse, diagnoses, admissions)
        load.append(find_rows_to_insert(existing, pairs, BRIDGE_DIAGNOSIS.key))


def restate_diagnoses(
    warehouse: Warehouse, diagnoses: DataFrame, admissions: Lookup | None = None
) -> None:
    """Like `link_diagnoses`, but keep existing pairs in sync with their latest source row."""
    with warehouse.load(BRIDGE_DIAGNOSIS, "MERGE") as load:
        group_key = BRIDGE_DIAGNOSIS.key[0]
        scope = admissions and replace(
            admissions, table=admissions.table.toDF(group_key)
        )
        sync_rows_in_scope(
            load, _validate_diagnosis_pairs(warehouse, diagnoses, admissions), scope
        )


def merge_bed_requests(warehouse: Warehouse, callouts: DataFrame) -> None:
    """Upsert bed requests. Unmatched patients and wards map to the unknown member."""
    with warehouse.load(FACT_BED_COORDINATION, "MERGE") as load:
        upsert(load, _build_request_rows(warehouse, callouts), _REQUEST_MERGE_RULE)


def restate_bed_requests(warehouse: Warehouse, callouts: DataFrame) -> None:
    """Like `merge_bed_requests`, but update all columns, including the dimension keys."""
    with warehouse.load(FACT_BED_COORDINATION, "MERGE") as load:
        scope = Lookup.counted(callouts.selectExpr("row_id AS callout_sk"))
        sync_rows_in_scope(load, _build_request_rows(warehouse, callouts), scope)


def union_unresolved_requests(
    warehouse: Warehouse, new_callouts: DataFrame, staged_callouts: DataFrame
) -> DataFrame:
    """Return the new callouts plus staged ones whose fact row has an unknown patient or ward."""
    existing = warehouse.read(FACT_BED_COORDINATION).withColumnRenamed(
        "callout_sk", "row_id"
    )
    unresolved = existing.filter(f"{UNKNOWN_KEY} IN ({', '.join(_REQUEST_KEYS)})")
    return get_affected_keys("row_id", new_callouts, unresolved).matching(
        staged_callouts, "row_id"
    )


def _build_admission_rows(
    warehouse: Warehouse,
    admissions: DataFrame,
    transfers: DataFrame,
    settings: Settings,
) -> DataFrame:
    measures = compute_admission_measures(admissions, keep_last=settings.corrected)
    with_patient_sk = build_patient_key_lookup(warehouse).join(
        measures, "subject_id", origin=admissions
    )
    return with_transfer_counts(with_patient_sk, "admission_id", transfers)


def _validate_diagnosis_pairs(
    warehouse: Warehouse, diagnoses: DataFrame, admissions: Lookup | None
) -> DataFrame:
    """Return the pairs that have a sequence number and quarantine the rest."""
    if admissions:
        diagnoses = admissions.matching(diagnoses, "hadm_id")
    ranked = rank_diagnoses(with_normalized_codes(diagnoses))
    pairs = materialize(
        _build_diagnosis_key_lookup(warehouse).join(ranked, "icd9_code")
    )
    with warehouse.load(UNRANKED_DIAGNOSES, "QUARANTINE") as quarantine_load:
        insert_missing(quarantine_load, pairs.filter("sequence_number IS NULL"))
    return pairs.filter("sequence_number IS NOT NULL")


def _build_request_rows(warehouse: Warehouse, callouts: DataFrame) -> DataFrame:
    rows = compute_bed_request_measures(callouts)
    for foreign_key, (source_column, dimension) in _REQUEST_KEYS.items():
        key_lookup = build_key_lookup(warehouse, dimension, *dimension.key)
        rows = key_lookup.join(rows, source_column, how="left", origin=callouts)
        rows = rows.withColumnRenamed(dimension.surrogate_key, foreign_key)
    return rows.fillna(UNKNOWN_KEY, list(_REQUEST_KEYS))


def _build_diagnosis_key_lookup(warehouse: Warehouse) -> Lookup:
    """Map each normalized code to its lowest `diagnosis_sk`, as stray CRs can duplicate members."""
    key_lookup = build_key_lookup(warehouse, DIM_DIAGNOSIS, "icd9_code")
    by_code = with_normalized_codes(key_lookup.table).groupBy("icd9_code")
    return replace(
        key_lookup, table=by_code.agg(*alias_columns(diagnosis_sk="min(diagnosis_sk)"))
    )
