"""Admission rules: per-patient ordering, length of stay, mortality and readmission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.times import (
    date_key,
    days_between,
    duration_decimal,
    hours_between,
    minutes_between,
)
from caremart.operators.incremental import get_affected_keys
from caremart.operators.merge import ACTION, INSERT, KEEP, UPDATE
from caremart.operators.ordered import lead_value, with_window_columns
from caremart.operators.relational import get_latest_rows
from caremart.scratch import materialize
from caremart.settings import READMISSION_DAYS

ADMISSION_ORDER = ("admit_time", "row_id")
MINUTES_PER_DAY, HOURS_PER_DAY = 1440, 24


def with_next_admission(admissions: DataFrame) -> DataFrame:
    """Add `next_hadm_id` and `next_admit_time`, null on each patient's last admission."""
    return with_window_columns(
        admissions,
        ["subject_id"],
        ADMISSION_ORDER,
        {
            "next_hadm_id": lead_value("hadm_id"),
            "next_admit_time": lead_value("admit_time"),
        },
    )


def overlaps_next() -> Column:
    """Return whether the next admission starts before this one ends, or null if there is none."""
    return F.expr("next_admit_time < disch_time")


def is_readmitted() -> Column:
    """Return whether the next admission starts within `READMISSION_DAYS` after discharge."""
    within_window = days_between("disch_time", "next_admit_time") <= READMISSION_DAYS
    return F.coalesce(~overlaps_next() & within_window, F.lit(False))


def died_in_hospital() -> Column:
    """Return whether the admission ended in death, treating a null flag as false."""
    return F.expr("hospital_expire_flag <=> 1")


def counted_admissions(admissions: DataFrame, keep_last: bool = True) -> DataFrame:
    """Add next-admission columns and drop admissions that overlap the patient's next one."""
    return with_next_admission(admissions).filter(
        F.coalesce(~overlaps_next(), F.lit(keep_last))
    )


def compute_admission_measures(
    admissions: DataFrame, keep_last: bool = True
) -> DataFrame:
    """Compute date keys, length of stay, mortality and readmission for `counted_admissions`."""
    durations = {
        "stay_minutes": minutes_between("admit_time", "disch_time"),
        "gap_hours": hours_between("disch_time", "next_admit_time"),
    }
    measures = alias_columns(
        admission_id="hadm_id",
        admit_date_sk=date_key("admit_time"),
        disch_date_sk=date_key("disch_time"),
        diagnosis_group_sk="hadm_id",
        length_of_stay_days=duration_decimal("stay_minutes", MINUTES_PER_DAY),
        is_hospital_mortality=died_in_hospital(),
        is_readmission_30_days=is_readmitted(),
        days_until_next_admission=duration_decimal("gap_hours", HOURS_PER_DAY),
    )
    eligible_admissions = counted_admissions(admissions, keep_last)
    return eligible_admissions.withColumns(durations).select(
        "row_id", "subject_id", *measures
    )


def with_transfer_counts(
    rows: DataFrame, join_key: str, transfers: DataFrame
) -> DataFrame:
    """Add ICU stay and transfer counts per admission. `join_key` is the admission ID column."""
    count_exprs = {
        "total_icu_stays_count": "count(DISTINCT icu_stay_id)",
        "total_ward_transfers_count": "count(*)",
    }
    counts_by_admission = transfers.groupBy(F.col("hadm_id").alias(join_key)).agg(
        *alias_columns(**count_exprs)
    )
    return rows.join(counts_by_admission, join_key, "left").fillna(0, list(count_exprs))


def get_latest_coverage(admissions: DataFrame) -> DataFrame:
    """Return `patient_id`, `insurance` and `ethnicity` from each patient's latest admission."""
    coverage = admissions.selectExpr(
        "subject_id AS patient_id", "insurance", "ethnicity", *ADMISSION_ORDER
    )
    return get_latest_rows(coverage, ["patient_id"], ADMISSION_ORDER).drop(
        *ADMISSION_ORDER
    )


def get_admission_changes(admissions: DataFrame, high_water_mark: int) -> DataFrame:
    """Assign a merge action to every admission of patients with a `row_id` above `high_water_mark`.

    `action` is INSERT for new rows, UPDATE for existing rows whose `next_admit_time` differs from
    `old_next_admit_time`, and KEEP for unchanged rows.
    """
    flagged_admissions = admissions.selectExpr(
        "hadm_id",
        "subject_id",
        *ADMISSION_ORDER,
        f"row_id > {high_water_mark} AS is_new",
    )
    affected_patients = get_affected_keys(
        "subject_id", flagged_admissions.filter("is_new")
    )
    admission_history = with_window_columns(
        materialize(affected_patients.matching(flagged_admissions, "subject_id")),
        ["subject_id", "is_new"],
        ADMISSION_ORDER,
        {"was_next": lead_value("admit_time")},
    )
    return with_next_admission(admission_history).selectExpr(
        "hadm_id",
        "subject_id",
        f"""CASE
            WHEN is_new THEN '{INSERT}'
            WHEN was_next <=> next_admit_time THEN '{KEEP}'
            ELSE '{UPDATE}'
        END AS {ACTION}""",
        "if(is_new, NULL, was_next) AS old_next_admit_time",
        "next_admit_time",
    )
