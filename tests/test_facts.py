"""Tests for fact table load rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from caremart.functions.times import DayRange
from caremart.plans import clinical, dimensions, operational, staging
from caremart.reports.dashboards import report_mortality_rate
from caremart.settings import CLASSIC, CORRECTED, Settings
from caremart.sources.tables import Extract
from caremart.storage.warehouse import Warehouse
from tests.support import at, collect_sorted_rows, source, write_sources

ITEMS = [
    {"item_id": 1, "category": "Fluid Intake"},
    {"item_id": 2, "category": "Blood products"},
    {"item_id": 3, "category": "Urine"},
    {"item_id": 4, "category": "Drains"},
    {"item_id": 5, "category": "RESPIRATORY"},
    {"item_id": 6, "label": "IV antibiotic"},
]


@pytest.fixture
def hospital(spark, warehouse) -> Warehouse:
    """Return a warehouse whose patient dimension is seeded with patient 1."""
    with warehouse.load(dimensions.DIM_PATIENT, "INSERT") as load:
        patients_df = source(spark, "patients", {})
        admissions_df = source(spark, "admissions")
        load.append(
            dimensions.build_patient_attributes(patients_df, admissions_df).coalesce(1)
        )
    return warehouse


def create_reader(spark, **tables: list[dict]) -> clinical.Reader:
    tables = {"d_items": ITEMS, "admissions": [{}], **tables}
    return lambda name: source(spark, name, *tables[name])


def build_event(feed: str, item_id: int, time: str | None, **values: object) -> dict:
    return dict(
        feed=feed,
        item_id=item_id,
        icu_stay_id=1,
        event_time=time and at(time),
        **values,
    )


def admission(hadm_id: int, admit_time: str, disch_time: str, **values: object) -> dict:
    return {
        "hadm_id": hadm_id,
        "admit_time": at(admit_time),
        "disch_time": at(disch_time),
    } | values


@pytest.mark.parametrize(("settings", "row_count"), [(CLASSIC, 1), (CORRECTED, 2)])
def test_readmission_flags_index_admission(spark, hospital, settings, row_count):
    admissions_df = source(
        spark,
        "admissions",
        admission(9, "01-01 08:00", "01-03 20:00"),
        admission(10, "02-02 23:00", "02-05 11:00", hospital_expire_flag=1),
        admission(11, "01-01", "01-02", subject_id=404),
    )
    stay_ids = (5, 5, None, 6)
    transfers_df = source(
        spark, "transfers", *({"hadm_id": 9, "icu_stay_id": n} for n in stay_ids)
    )
    operational.merge_admissions(hospital, admissions_df, transfers_df, settings)
    expected = [
        (
            9,
            1,
            20050101,
            20050103,
            9,
            Decimal("2.50"),
            False,
            True,
            Decimal("30.13"),
            2,
            4,
        ),
        (10, 1, 20050202, 20050205, 10, Decimal("2.50"), True, False, None, 0, 0),
    ]
    fact_df = hospital.read(operational.FACT_ADMISSIONS)
    assert collect_sorted_rows(fact_df.drop("admission_sk")) == expected[:row_count]


def test_merge_retains_admission_that_no_longer_qualifies(spark, hospital):
    def merge(*admissions: dict) -> list[tuple]:
        admissions_df = source(spark, "admissions", *admissions)
        transfers_df = source(spark, "transfers")
        operational.merge_admissions(hospital, admissions_df, transfers_df)
        return collect_sorted_rows(
            hospital.read(operational.FACT_ADMISSIONS).filter("admission_id = 1")
        )

    history = (admission(1, "01-01", "01-10"), admission(2, "01-20", "01-25"))
    assert merge(*history) == merge(*history, admission(3, "01-05", "01-06")) != []


def test_diagnosis_bridge_inserts_latest_entry_and_never_updates_pairs(
    spark, warehouse
):
    codes_df = source(
        spark, "d_icd_diagnoses", {"icd9_code": "V30"}, {"icd9_code": "250"}
    )
    dimensions.merge_diagnoses(warehouse, Extract(date(2005, 1, 1), codes_df))

    def load_bridge(*entries: tuple) -> list[tuple]:
        rows = ({"icd9_code": code, "seq_num": seq_num} for code, seq_num in entries)
        operational.link_diagnoses(warehouse, source(spark, "diagnoses_icd", *rows))
        return collect_sorted_rows(warehouse.read(operational.BRIDGE_DIAGNOSIS))

    first_batch = (("V30", 1), ("v30 ", 3), ("999", 1), ("250", None))
    assert load_bridge(*first_batch) == [(1, 2, "V30", 3, False)]
    assert load_bridge(*first_batch, ("V30", 1), ("250", 1)) == [
        (1, 1, "250", 1, True),
        (1, 2, "V30", 3, False),
    ]
    assert collect_sorted_rows(warehouse.read(operational.UNRANKED_DIAGNOSES)) == [
        (4, 1, "250")
    ]


def test_code_with_trailing_cr_is_reported_once_with_latest_title(spark, tmp_path):
    # The malformed code is synthetic test data.
    codes = [
        {"icd9_code": "4019", "short_title": "Old", "extract_date": date(2004, 1, 1)},
        {"icd9_code": "4019\r", "short_title": "New"},
    ]
    diagnosis_tables = {
        "d_icd_diagnoses": codes,
        "diagnoses_icd": [{"icd9_code": "4019", "seq_num": 1}],
    }
    source_dir = write_sources(
        tmp_path, patients=[{}], admissions=[{}], **diagnosis_tables
    )
    assert collect_sorted_rows(report_mortality_rate(spark, source_dir)) == [
        (2005, "4019", "NEW", 1, 0, 0.0)
    ]


def test_bed_request_is_severe_after_six_hours_and_updates_only_on_progress(
    spark, hospital
):
    def merge(*requests: tuple[int, int]) -> list[tuple]:
        rows = (
            {
                "subject_id": subject_id,
                "outcome_time": at("01-01") + timedelta(minutes=minutes),
            }
            for subject_id, minutes in requests
        )
        operational.merge_bed_requests(hospital, source(spark, "callout", *rows))
        columns = (
            "submit_ward_sk",
            "bed_placement_delay_hours",
            "is_severe_bed_block_flag",
        )
        fact_df = hospital.read(operational.FACT_BED_COORDINATION)
        return collect_sorted_rows(fact_df, "callout_sk", "patient_sk", *columns)

    merge((404, 360), (404, 360))
    assert merge((1, 360), (1, 361)) == [
        (1, -1, -1, Decimal("6.00"), False),
        (2, 1, -1, Decimal("6.02"), True),
    ]


@pytest.mark.parametrize(
    ("settings", "loaded"), [(CLASSIC, [(5, 1), (5, 2)]), (CORRECTED, [(3, 2), (5, 2)])]
)
def test_lab_load_with_multiple_item_versions_and_late_arriving_ids(
    spark, hospital, settings, loaded
):
    for month, label in enumerate(("Sodium", "Sodium, whole blood"), start=1):
        items_df = source(spark, "d_lab_items", {"label": label})
        dimensions.merge_lab_items(hospital, Extract(date(2005, month, 1), items_df))
    for ids in ([5], [3, 5], [3, 5]):
        results = ({"row_id": row_id, "chart_time": at("03-01")} for row_id in ids)
        clinical.append_lab_results(
            hospital, source(spark, "lab_events", *results), settings
        )
    assert (
        collect_sorted_rows(
            hospital.read(clinical.FACT_LAB_EVENT), "row_id", "lab_test_sk"
        )
        == loaded
    )
    state = hospital.state(clinical.FACT_LAB_EVENT)
    assert (state.mark, state.affected_rows) == (5, 0)


def test_staged_lab_results_are_deferred_until_dimension_rows_exist(spark, hospital):
    def run_load(
        num_patients: int, num_items: int, day: date, settings: Settings = CORRECTED
    ) -> list[int]:
        patients_df = source(
            spark, "patients", *({"subject_id": n + 1} for n in range(num_patients))
        )
        dimensions.merge_patients(hospital, patients_df, source(spark, "admissions"))
        items = ({"item_id": n + 1, "label": str(day)} for n in range(num_items))
        dimensions.merge_lab_items(
            hospital, Extract(day, source(spark, "d_lab_items", *items))
        )
        clinical.append_staged_lab_results(hospital, settings)
        return [
            row_id
            for (row_id,) in collect_sorted_rows(
                hospital.read(clinical.FACT_LAB_EVENT), "row_id"
            )
        ]

    staged_rows = (
        (1, 1, "03-01"),
        (2, 1, "03-01"),
        (2, 2, "03-01"),
        (1, 1, "2020-03-01"),
    )
    results = (
        {"patient_id": p, "item_id": i, "chart_time": at(day)}
        for p, i, day in staged_rows
    )
    with hospital.load(staging.STAGING_TABLES["lab_events"], "INSERT") as load:
        staging.append_staged(load, "lab_events", source(spark, "lab_events", *results))
    extended_settings = replace(
        CORRECTED, calendar=DayRange(date(2001, 1, 1), date(2020, 12, 31))
    )

    assert run_load(num_patients=1, num_items=1, day=date(2005, 1, 1)) == [1]
    assert run_load(num_patients=2, num_items=1, day=date(2005, 1, 2)) == [1, 2]
    assert run_load(num_patients=2, num_items=2, day=date(2005, 1, 3)) == [1, 2, 3]
    assert run_load(
        num_patients=2, num_items=2, day=date(2005, 1, 3), settings=extended_settings
    ) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("settings", "totals"), [(CLASSIC, (450, 80, 370)), (CORRECTED, (150, 40, 110))]
)
def test_only_classic_rules_inflate_fluid_totals(spark, hospital, settings, totals):
    events = [
        build_event("input_cv", 1, "03-01 08:00", amount=100.0),
        build_event("input_mv", 2, "03-01 09:00", amount=7.0, total_amount=50.0),
        build_event("output", 3, "03-01 10:00", value=30.0),
        build_event("output", 4, "03-01 11:00", value=10.0),
        build_event("output", 404, "03-01 12:00", value=5.0),
    ]
    reader = create_reader(spark, icu_events=events, icu_stays=[{}])
    clinical.snapshot_icu_days(hospital, reader, at("04-01"), settings)
    fact_df = hospital.read(clinical.FACT_DAILY_ICU)
    assert collect_sorted_rows(
        fact_df, "total_input_ml", "total_output_ml", "net_fluid_ml"
    ) == [totals]


def test_icu_snapshot_uses_two_day_lookback_and_excludes_current_day(spark, hospital):
    stay = {"in_time": at("03-08 14:00"), "out_time": at("03-11 09:00")}

    def run_snapshot(run_date: str, *event_days: int) -> None:
        events = [build_event("output", 3, f"03-{day:02} 18:00") for day in event_days]
        reader = create_reader(spark, icu_events=events, icu_stays=[stay])
        clinical.snapshot_icu_days(hospital, reader, at(f"{run_date} 02:00"))

    run_snapshot("03-11", 10)
    run_snapshot("03-13", 10, 7, 8, 12, 13)
    assert collect_sorted_rows(
        hospital.read(clinical.FACT_DAILY_ICU), "date_sk", "los_icu_day"
    ) == [
        (20050308, None),
        (20050310, 2),
        (20050312, None),
    ]
    assert hospital.state(clinical.FACT_DAILY_ICU).mark == "2005-03-12"

    with pytest.raises(KeyError):
        clinical.snapshot_icu_days(hospital, create_reader(spark), at("03-20"))
    state = hospital.state(clinical.FACT_DAILY_ICU)
    assert (state.status, state.mark) == ("FAILED", "2005-03-12")


def test_icu_journey_spans_ventilation_events_and_is_recomputed_only_while_active(
    spark, hospital
):
    stay = {"in_time": at("03-01 10:59"), "out_time": at("03-03 00:00")}

    def merge_journeys(run_date: str, *events: dict) -> list[tuple]:
        reader = create_reader(spark, icu_events=list(events), icu_stays=[stay])
        clinical.merge_icu_journeys(hospital, reader, at(run_date))
        duration_cols = (
            "time_to_vent_hours",
            "vent_duration_hours",
            "time_to_antibiotic_hours",
        )
        return collect_sorted_rows(
            hospital.read(clinical.FACT_ICU_JOURNEY),
            *duration_cols,
            "sepsis_suspected_flag",
        )

    events = (
        build_event("procedure", 5, "03-01 11:01", end_time=at("03-01 12:00")),
        build_event("procedure", 5, "03-01 18:00", end_time=at("03-01 20:30")),
        build_event("input_mv", 6, None),
    )
    assert merge_journeys("03-03") == [(None, None, None, 0)]
    assert merge_journeys("03-04", *events) == [(1, 9, None, 1)]
    assert merge_journeys(
        "03-05", *events, build_event("input_mv", 6, "03-01 13:00")
    ) == [(1, 9, None, 1)]
