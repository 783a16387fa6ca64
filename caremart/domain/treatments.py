"""Ventilation, dialysis and antibiotic events, and their milestones within an ICU stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.text import contains_ignore_case
from caremart.functions.times import DayRange, date_key, hours_between
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all

VENTILATION = "ventilation"
DIALYSIS = "dialysis"
ANTIBIOTIC = "antibiotic"

# Maps each treatment to its feed, the item column to search and the keyword to match.
TREATMENTS = {
    VENTILATION: ("procedure", "category", "respiratory"),
    DIALYSIS: ("procedure", "label", "dialysis"),
    ANTIBIOTIC: ("input_mv", "label", "antibiotic"),
}

_FLAGS = {
    "ventilated_flag": VENTILATION,
    "sepsis_suspected_flag": ANTIBIOTIC,
    "dialysis_flag": DIALYSIS,
}


def filter_treatment_events(
    events: DataFrame, items: DataFrame, *treatments: str
) -> DataFrame:
    """Return events for the given treatments, with one row per event and matching `treatment`."""
    rules = {treatment: TREATMENTS[treatment] for treatment in treatments}
    treatment_items = union_all(
        items.filter(contains_ignore_case(column, keyword)).selectExpr(
            "item_id", f"'{feed}' AS feed", f"'{treatment}' AS treatment"
        )
        for treatment, (feed, column, keyword) in rules.items()
    )
    feeds = sorted({feed for feed, _, _ in rules.values()})
    candidates = events.filter(F.col("feed").isin(feeds))
    return Lookup.counted(treatment_items).join(candidates, "item_id", "feed")


def compute_treatment_milestones(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute first and last treatment times per stay in a single pass over the events.

    Any matching event sets the treatment's flag, even if it has no timestamp.
    """

    def agg_for(treatment: str, aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE treatment = '{treatment}')"

    measures = alias_columns(
        vent_start_time=agg_for(VENTILATION, "min(event_time)"),
        vent_end_time=agg_for(VENTILATION, "max(end_time)"),
        first_antibiotic_time=agg_for(ANTIBIOTIC, "min(event_time)"),
        dialysis_start_time=agg_for(DIALYSIS, "min(event_time)"),
        **{
            flag: f"max(int(treatment = '{treatment}'))"
            for flag, treatment in _FLAGS.items()
        },
    )
    stay_events = events.filter("icu_stay_id IS NOT NULL")
    return (
        filter_treatment_events(stay_events, items, *TREATMENTS)
        .groupBy("icu_stay_id")
        .agg(*measures)
    )


def build_icu_journeys(
    stays: DataFrame,
    admissions: DataFrame,
    milestones: DataFrame,
    patients: Lookup,
    calendar: DayRange,
) -> DataFrame:
    """Add durations and outcome to stays starting in `calendar` with a known admission and patient.

    `milestones` is the output of `compute_treatment_milestones`.
    """

    def duration_hours(start: str, end: str) -> Column:
        return hours_between(start, end).cast("double")

    stays = stays.filter(calendar.holds("in_time"))
    outcomes = Lookup.counted(admissions.select("hadm_id", "hospital_expire_flag"))
    matched = patients.join(outcomes.join(stays, "hadm_id"), "subject_id", origin=stays)
    measures = alias_columns(
        admit_date_sk=date_key("in_time"),
        icu_admit_time="in_time",
        icu_discharge_time="out_time",
        time_to_vent_hours=duration_hours("in_time", "vent_start_time"),
        vent_duration_hours=duration_hours("vent_start_time", "vent_end_time"),
        time_to_antibiotic_hours=duration_hours("in_time", "first_antibiotic_time"),
        los_icu_hours=duration_hours("in_time", "out_time"),
        mortality_flag="hospital_expire_flag",
    )
    return (
        matched.join(milestones, "icu_stay_id", "left")
        .fillna(0, list(_FLAGS))
        .select("*", *measures)
    )


def get_antibiotic_doses(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return `dose_row_id`, `patient_id` and `dose_time` for every antibiotic dose."""
    return filter_treatment_events(events, items, ANTIBIOTIC).selectExpr(
        "row_id AS dose_row_id", "subject_id AS patient_id", "event_time AS dose_time"
    )
