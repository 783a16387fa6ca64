"""Feature engineering using only data available at prediction time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.domain.admissions import (
    ADMISSION_ORDER,
    counted_admissions,
    died_in_hospital,
    is_readmitted,
    with_transfer_counts,
)
from caremart.domain.treatments import TREATMENTS
from caremart.functions.text import (
    care_unit,
    diagnosis_code,
    folded,
    is_abnormal,
    contains_ignore_case,
)
from caremart.functions.times import DAY, days_between, hours_between, add_seconds
from caremart.operators.ordered import lag_value, running_sum, with_window_columns
from caremart.operators.temporal import Measure, aggregate_event_windows
from caremart.settings import READMISSION_DAYS
from caremart.sources.tables import Sources

FIRST_DAY_NUMERIC_FEATURES = (
    "age",
    "age_is_unknown",
    "log_hours_before_icu",
    "log_result_count",
    "abnormal_share",
    "log_event_count",
    "log_mean_urine",
    "has_urine",
    *TREATMENTS,
)
FIRST_DAY_CATEGORICAL_FEATURES = ("gender", "admission_type", "care_unit")

DISCHARGE_NUMERIC_FEATURES = (
    "age",
    "age_is_unknown",
    "log_stay_hours",
    "log_earlier_admissions",
    "log_earlier_returns",
    "is_return",
    "log_diagnoses",
    "log_transfers",
    "log_icu_stays",
)
DISCHARGE_CATEGORICAL_FEATURES = (
    "gender",
    "admission_type",
    "insurance",
    "discharge_location",
)

# Lookback window for lab results, measured from the end of the first ICU day.
_LAB_LOOKBACK_DAYS = 7
# Smooth the abnormal result rate with a 1-in-4 prior to avoid extreme values for small samples.
_PRIOR_ABNORMAL, _PRIOR_RESULTS = 1, 4
# Placeholder birth dates produce ages above this threshold.
_MAX_AGE = 100


def build_first_day_features(sources: Sources) -> DataFrame:
    """Build one feature row per ICU stay with a known patient and admission, as of hour 24.

    `hospital_expire_flag` and `actual_hours` are labels and must not be used as features.
    """
    stays = sources.read("icu_stays")
    admissions = sources.lookup(
        "admissions", "hadm_id", "admit_time", "admission_type", "hospital_expire_flag"
    )
    lab_features = _aggregate_lookback_events(
        stays,
        sources.read("lab_events").withColumnRenamed("chart_time", "time"),
        days=_LAB_LOOKBACK_DAYS,
        results=(F.sum, "1"),
        abnormal=(F.sum, is_abnormal("flag").cast("int")),
    )
    urine = F.when(
        (F.col("feed") == "output") & contains_ignore_case("category", "urine"),
        F.col("value"),
    )
    items = sources.lookup("d_items", "item_id", "label", "category")
    icu_events = items.join(sources.read("icu_events"), "item_id", how="left")
    icu_features = _aggregate_lookback_events(
        stays,
        icu_events.withColumnsRenamed(
            {"subject_id": "patient_id", "event_time": "time"}
        ),
        days=1,
        events=(F.sum, "1"),
        urine=(F.sum, urine),
        urine_events=(F.sum, urine.isNotNull().cast("int")),
        **{
            treatment: (
                F.max,
                ((F.col("feed") == feed) & contains_ignore_case(column, keyword)).cast(
                    "int"
                ),
            )
            for treatment, (feed, column, keyword) in TREATMENTS.items()
        },
    )
    return (
        _with_demographics(
            admissions.join(stays, "hadm_id"), sources, "in_time", origin=stays
        )
        .join(lab_features, "icu_stay_id", "left")
        .join(icu_features, "icu_stay_id", "left")
        .fillna(0, [*lab_features.columns, *icu_features.columns])
        .withColumns(
            {
                "admission_type": folded("admission_type"),
                "care_unit": care_unit("first_care_unit"),
                "log_hours_before_icu": _log_transform(
                    hours_between("admit_time", "in_time")
                ),
                "log_result_count": _log_transform(F.col("results")),
                "abnormal_share": (F.col("abnormal") + _PRIOR_ABNORMAL)
                / (F.col("results") + _PRIOR_RESULTS),
                "log_event_count": _log_transform(F.col("events")),
                "log_mean_urine": _log_transform(F.try_divide("urine", "urine_events")),
                "has_urine": F.col("urine_events") > 0,
                "actual_hours": hours_between("in_time", "out_time"),
            }
        )
    )


def build_discharge_features(sources: Sources) -> DataFrame:
    """Build one feature row per eligible admission discharged alive; `readmitted` is the label."""
    within_window = days_between("left_before", "admit_time") <= READMISSION_DAYS
    is_readmission = F.coalesce(within_window, F.lit(False)).cast("int")
    admissions = sources.read("admissions")
    admission_history = with_window_columns(
        admissions,
        ["subject_id"],
        ADMISSION_ORDER,
        {"admission_no": running_sum(F.lit(1)), "left_before": lag_value("disch_time")},
        {"returns": running_sum(is_readmission)},
    )
    diagnosis_counts = (
        sources.read("diagnoses_icd")
        .groupBy("hadm_id")
        .agg(F.count_distinct(diagnosis_code("icd9_code")).alias("diagnoses"))
    )
    live_discharges = counted_admissions(admission_history).filter(~died_in_hospital())
    cohort = _with_demographics(
        live_discharges, sources, "admit_time", origin=admissions
    )
    return (
        with_transfer_counts(cohort, "hadm_id", sources.read("transfers"))
        .join(diagnosis_counts, "hadm_id", "left")
        .withColumns(
            {
                **{name: folded(name) for name in DISCHARGE_CATEGORICAL_FEATURES},
                "log_stay_hours": _log_transform(
                    hours_between("admit_time", "disch_time")
                ),
                "log_earlier_admissions": F.log("admission_no"),
                "log_earlier_returns": _log_transform(F.col("returns")),
                "is_return": is_readmission,
                "log_diagnoses": _log_transform(F.col("diagnoses")),
                "log_transfers": _log_transform(F.col("total_ward_transfers_count")),
                "log_icu_stays": _log_transform(F.col("total_icu_stays_count")),
                "readmitted": is_readmitted().cast("int"),
            }
        )
    )


def _aggregate_lookback_events(
    stays: DataFrame, patient_events: DataFrame, days: int, **measures: Measure
) -> DataFrame:
    """Aggregate patient events over a `days`-day window ending 24 hours into each stay."""
    windows = stays.select(
        F.col("subject_id").alias("patient_id"),
        F.col("icu_stay_id").alias("window_id"),
        add_seconds("in_time", (1 - days) * DAY).alias("time"),
    )
    aggregates = aggregate_event_windows(
        windows, patient_events, "patient_id", [], days * DAY, measures
    )
    return aggregates.withColumnRenamed("window_id", "icu_stay_id")


def _with_demographics(
    rows: DataFrame, sources: Sources, as_of_column: str, origin: DataFrame
) -> DataFrame:
    years = days_between("dob", as_of_column) / 365.25
    age = F.when(years.between(0, _MAX_AGE), years)
    patients = sources.lookup("patients", "subject_id", "gender", "dob")
    return patients.join(rows, "subject_id", origin=origin).withColumns(
        {
            "gender": folded("gender"),
            "age": F.zeroifnull(age),
            "age_is_unknown": age.isNull(),
        }
    )


def _log_transform(value: Column) -> Column:
    """Apply log1p to limit outlier influence on linear models. Nulls and negatives map to 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
