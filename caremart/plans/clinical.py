"""The clinical mart: lab results, the daily ICU fluid snapshot and each stay's journey."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.domain.fluids import aggregate_daily_fluids
from caremart.domain.labs import compute_lab_measures
from caremart.domain.treatments import build_icu_journeys, compute_treatment_milestones
from caremart.functions.times import DayRange, key_to_date
from caremart.operators.incremental import (
    filter_active_since,
    get_high_water_mark,
    lookback_days,
    filter_new_rows,
)
from caremart.operators.lookup import Lookup
from caremart.operators.merge import MergeRule
from caremart.plans.dimensions import (
    DIM_LAB_ITEMS,
    DIM_PATIENT,
    build_key_lookup,
    build_patient_key_lookup,
)
from caremart.plans.staging import STAGING_TABLES
from caremart.settings import CLASSIC, Settings
from caremart.storage.backlog import Backlog
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse
from caremart.storage.writes import (
    overwrite_days,
    sync_rows_in_scope,
    take_new_ids,
    upsert,
)

# Reads a source table by name. It is called inside a load, so an unreadable input is recorded
# as a load failure.
type Reader = Callable[[str], DataFrame]

# Source ids are stored alongside the surrogate keys for lineage, and so that queries on this
# table, the largest, avoid a shuffle join with the patient dimension.
FACT_LAB_EVENT = Table(
    "fact_lab_event",
    {
        "lab_event_sk": "bigint",
        "row_id": "bigint",
        "date_sk": "int",
        "patient_sk": "bigint",
        "patient_id": "bigint",
        "lab_test_sk": "bigint",
        "admission_id": "bigint",
        "value_num": "double",
        "value_text": "string",
        "value_unit": "string",
        "flag": "string",
    },
    key=("row_id", "lab_test_sk"),
    surrogate_key="lab_event_sk",
    dated_by="date_sk",
)

FACT_DAILY_ICU = Table(
    "fact_daily_icu",
    {
        "snapshot_sk": "bigint",
        "patient_sk": "bigint",
        "icu_stay_id": "bigint",
        "date_sk": "int",
        "fluid_input_ml": "double",
        "blood_input_ml": "double",
        "urine_output_ml": "double",
        "drain_output_ml": "double",
        "total_input_ml": "double",
        "total_output_ml": "double",
        "net_fluid_ml": "double",
        "los_icu_day": "int",
        "loaded_on": "date",
    },
    key=("patient_sk", "icu_stay_id", "date_sk"),
    surrogate_key="snapshot_sk",
    dated_by="date_sk",
)

FACT_ICU_JOURNEY = Table(
    "fact_icu_journey",
    {
        "icu_stay_id": "bigint",
        "patient_sk": "bigint",
        "admit_date_sk": "int",
        "icu_admit_time": "timestamp_ntz",
        "vent_start_time": "timestamp_ntz",
        "vent_end_time": "timestamp_ntz",
        "first_antibiotic_time": "timestamp_ntz",
        "dialysis_start_time": "timestamp_ntz",
        "icu_discharge_time": "timestamp_ntz",
        "time_to_vent_hours": "double",
        "vent_duration_hours": "double",
        "time_to_antibiotic_hours": "double",
        "los_icu_hours": "double",
        "ventilated_flag": "int",
        "sepsis_suspected_flag": "int",
        "dialysis_flag": "int",
        "mortality_flag": "int",
    },
    key=("icu_stay_id",),
    dated_by="admit_date_sk",
)

CLINICAL_MART = (FACT_LAB_EVENT, FACT_DAILY_ICU, FACT_ICU_JOURNEY)

_STAGED_RESULTS = STAGING_TABLES["lab_events"]

# Staged results whose patient or test was missing from its dimension on arrival.
UNMATCHED_LAB_RESULTS = Table("unmatched_lab_results", _STAGED_RESULTS.columns)

_JOURNEY_MERGE_RULE = MergeRule(
    FACT_ICU_JOURNEY.key,
    updated=FACT_ICU_JOURNEY.columns_except(
        "icu_stay_id", "patient_sk", "admit_date_sk", "icu_admit_time"
    ),
)


def append_lab_results(
    warehouse: Warehouse, results: DataFrame, settings: Settings = CLASSIC
) -> None:
    """Append new results to the lab fact table.

    The classic rules load ids above the table's high-water mark. The corrected rules load all
    results missing from the table, including late-arriving and previously unmatched ones.
    """
    with warehouse.load(FACT_LAB_EVENT, "INSERT") as load:
        if settings.corrected:
            results = filter_new_rows(results, load.read(), "row_id")
        else:
            results = take_new_ids(load, results, "row_id", settings.id_floor)
        _append_lab_facts(load, _with_lab_keys(warehouse, results, settings))


def append_staged_lab_results(
    warehouse: Warehouse, settings: Settings = CLASSIC
) -> None:
    """Load staged results incrementally, with the same outcome as `append_lab_results`.

    Under the corrected rules, results that fail a dimension lookup are quarantined. The first run
    in which both their patient and test exist loads them, which avoids scanning the fact table.
    """
    inputs = (_STAGED_RESULTS, DIM_PATIENT, DIM_LAB_ITEMS)
    backlog = Backlog(
        warehouse, FACT_LAB_EVENT, *inputs, scope=settings.calendar.isoformat()
    )
    if settings.corrected:
        _quarantine_unmatched(warehouse, settings)
    if backlog.is_everything or not settings.corrected:
        append_lab_results(backlog.warehouse, backlog.added(_STAGED_RESULTS), settings)
        return

    last_run_no, last_patient_sk, last_test_sk = map(backlog.seen, inputs)
    with backlog.warehouse.load(FACT_LAB_EVENT, "INSERT") as load:
        quarantined = warehouse.read(UNMATCHED_LAB_RESULTS).filter(
            f"run_no <= {last_run_no}"
        )
        newly_matched = _with_lab_keys(warehouse, quarantined, settings).filter(
            f"patient_sk > {last_patient_sk} OR first_test_sk > {last_test_sk}"
        )
        new_results = _with_lab_keys(
            warehouse, backlog.added(_STAGED_RESULTS), settings
        )
        _append_lab_facts(load, new_results.unionByName(newly_matched))


def get_due_snapshot_days(
    warehouse: Warehouse, run_time: datetime, settings: Settings = CLASSIC
) -> DayRange:
    """Return the days to recompute, looking back from the high-water mark and ending yesterday.

    The mark advances only when a run succeeds, so the range grows to cover missed nightly runs.
    """
    mark = warehouse.state(FACT_DAILY_ICU).mark
    last_loaded = date.fromisoformat(mark) if mark else None
    return (
        lookback_days(last_loaded, run_time, settings.lookback_days) & settings.calendar
    )


def snapshot_icu_days(
    warehouse: Warehouse, read: Reader, run_time: datetime, settings: Settings = CLASSIC
) -> None:
    """Overwrite the due snapshot days and set the high-water mark to the last one with data."""
    with warehouse.load(FACT_DAILY_ICU, "INSERT") as load:
        days = get_due_snapshot_days(warehouse, run_time, settings)
        rows = _build_daily_icu_rows(warehouse, read, days, run_time, settings)
        if last_day := overwrite_days(load, rows, days):
            load.mark = key_to_date(last_day).isoformat()
        load.progress = {
            "replaced_from": str(min(days.first, get_first_replaced_day(warehouse)))
        }


def get_first_replaced_day(warehouse: Warehouse) -> date:
    """Return the earliest day `snapshot_icu_days` overwrote since `restate_icu_days` last ran."""
    progress = warehouse.state(FACT_DAILY_ICU).progress
    return date.fromisoformat(progress["replaced_from"]) if progress else date.max


def restate_icu_days(
    warehouse: Warehouse,
    read: Reader,
    stays: Lookup | None,
    days: DayRange,
    run_time: datetime,
    settings: Settings,
) -> None:
    """Recompute the snapshot for the given stays, or for all stays if `stays` is None.

    The high-water mark is set to the latest day in the table.
    """
    with warehouse.load(FACT_DAILY_ICU, "INSERT") as load:
        rows = _build_daily_icu_rows(warehouse, read, days, run_time, settings)
        sync_rows_in_scope(load, rows, stays, stamps=["loaded_on"])
        last_day = get_high_water_mark(load.read(), "date_sk", None)
        load.mark, load.progress = last_day and key_to_date(last_day).isoformat(), None


def merge_icu_journeys(
    warehouse: Warehouse, read: Reader, run_time: datetime, settings: Settings = CLASSIC
) -> None:
    """Upsert the stays that began or ended since the high-water mark, the last run's time.

    Updates preserve the patient key and the ICU admission date and time.
    """
    with warehouse.load(FACT_ICU_JOURNEY, "INSERT") as load:
        since = datetime.fromisoformat(load.mark) if load.mark else None
        upsert(
            load,
            build_journey_rows(warehouse, read, settings, since),
            _JOURNEY_MERGE_RULE,
        )
        load.mark = run_time.isoformat()


def restate_icu_journeys(
    warehouse: Warehouse,
    read: Reader,
    stays: Lookup | None,
    run_time: datetime,
    settings: Settings,
) -> None:
    """Recompute the journeys for the given stays, or for all stays if `stays` is None.

    The high-water mark is set to `run_time`.
    """
    with warehouse.load(FACT_ICU_JOURNEY, "INSERT") as load:
        sync_rows_in_scope(load, build_journey_rows(warehouse, read, settings), stays)
        load.mark = run_time.isoformat()


def build_journey_rows(
    warehouse: Warehouse,
    read: Reader,
    settings: Settings,
    since: datetime | None = None,
) -> DataFrame:
    """Build journey rows, optionally using only stays active `since` a time and their events."""
    stays = read("icu_stays")
    events = read("icu_events")
    if since:
        stays = filter_active_since(stays, "in_time", "out_time", since)
        events = Lookup.counted(stays.select("icu_stay_id")).matching(
            events, "icu_stay_id"
        )
    milestones = compute_treatment_milestones(events, read("d_items"))
    return build_icu_journeys(
        stays,
        read("admissions"),
        milestones,
        build_patient_key_lookup(warehouse),
        settings.calendar,
    )


def _with_lab_keys(
    warehouse: Warehouse, results: DataFrame, settings: Settings, how: str = "inner"
) -> DataFrame:
    """Filter results to the calendar range and add the patient and test surrogate keys.

    The classic rules return a row for every version of the test. The corrected rules use only
    the current version.
    """
    first_version_expr = "min(lab_test_sk) OVER (PARTITION BY item_id) AS first_test_sk"
    test_lookup = build_key_lookup(
        warehouse, DIM_LAB_ITEMS, "item_id", "is_current", first_version_expr
    )
    results = results.filter(settings.calendar.holds("chart_time"))
    keyed_results = test_lookup.join(results, "item_id", how=how)
    if settings.corrected:
        keyed_results = keyed_results.filter("is_current IS NOT FALSE")
    return build_patient_key_lookup(warehouse).join(
        keyed_results, "patient_id", how=how, origin=results
    )


def _append_lab_facts(load: Load, keyed_results: DataFrame) -> None:
    last_id = load.append(compute_lab_measures(keyed_results), last_id="max(row_id)")[
        "last_id"
    ]
    load.mark = max(
        (mark for mark in (load.mark, last_id) if mark is not None), default=None
    )


def _quarantine_unmatched(warehouse: Warehouse, settings: Settings) -> None:
    days = settings.calendar.isoformat()
    backlog = Backlog(warehouse, UNMATCHED_LAB_RESULTS, _STAGED_RESULTS, scope=days)
    with backlog.warehouse.load(UNMATCHED_LAB_RESULTS, "QUARANTINE") as load:
        keyed_results = _with_lab_keys(
            warehouse, backlog.added(_STAGED_RESULTS), settings, how="left"
        )
        write = load.replace if backlog.is_everything else load.append
        write(keyed_results.filter("patient_sk IS NULL OR lab_test_sk IS NULL"))


def _build_daily_icu_rows(
    warehouse: Warehouse,
    read: Reader,
    days: DayRange,
    run_time: datetime,
    settings: Settings,
) -> DataFrame:
    events = read("icu_events").filter(days.holds("event_time"))
    rows = aggregate_daily_fluids(
        events,
        read("d_items"),
        read("icu_stays"),
        build_patient_key_lookup(warehouse),
        settings,
    )
    return rows.withColumn("loaded_on", F.lit(run_time.date()))
