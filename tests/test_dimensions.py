from __future__ import annotations

from datetime import date

from caremart.functions.times import DayRange
from caremart.operators.merge import END_OF_TIME, START_OF_TIME
from caremart.plans import dimensions
from caremart.settings import CALENDAR
from caremart.sources.tables import Extract
from tests.support import at, create_df, collect_sorted_rows, source


def test_load_calendar_extends_date_range_without_duplicates(warehouse):
    dimensions.load_calendar(warehouse, DayRange(date(2001, 1, 1), date(2001, 12, 31)))
    for _ in range(2):
        dimensions.load_calendar(warehouse, CALENDAR)
    days = collect_sorted_rows(warehouse.read(dimensions.DIM_DATE))
    assert (len(days), sum(day[-1] for day in days)) == (4748, 1356)
    assert days[0] == (
        20010101,
        date(2001, 1, 1),
        2001,
        1,
        1,
        "January",
        1,
        2,
        "Monday",
        False,
    )


def test_coverage_change_preserves_patient_surrogate_key_and_gender(spark, warehouse):
    first = {
        "subject_id": 7,
        "admit_time": at("01-01"),
        "insurance": "Private",
        "ethnicity": "A",
    }
    second = first | {"admit_time": at("02-01"), "insurance": "Public"}
    existing = {"subject_id": 7, "gender": "m "}
    new = {"subject_id": 3, "gender": "?"}
    for patients, admissions in (
        ([existing], [first]),
        ([existing, new, new], [second, first]),
    ):
        patients_df = source(spark, "patients", *patients)
        dimensions.merge_patients(
            warehouse, patients_df, source(spark, "admissions", *admissions)
        )
    assert collect_sorted_rows(warehouse.read(dimensions.DIM_PATIENT)) == [
        (-1, -1, "Unk", "Unknown", "Unknown", None, None),
        (1, 7, "Male", "A", "Public", None, None),
        (2, 3, "Unk", None, None, None, None),
    ]
    assert warehouse.state(dimensions.DIM_PATIENT).affected_rows == 2


def test_merge_without_changes_skips_write(spark, warehouse):
    def merge(title: str) -> list[str]:
        codes_df = source(
            spark, "d_icd_diagnoses", {"icd9_code": "V30", "short_title": title}
        )
        dimensions.merge_diagnoses(warehouse, Extract(date(2005, 1, 1), codes_df))
        return warehouse.state(dimensions.DIM_DIAGNOSIS).folders

    assert merge("Fever") == merge("FEVER ")


def test_caregiver_scd2_ignores_unchanged_and_out_of_order_extracts(spark, warehouse):
    extracts = [
        (1, "Nurse", None),
        (2, "NURSE ", ""),
        (3, "Doctor", None),
        (3, "Doctor", None),
        (2, "Out of order", None),
        (4, "Nurse", None),
    ]
    for month, *values in extracts:
        df = create_df(
            spark, "cg_id bigint, label string, description string", (5, *values)
        )
        dimensions.merge_caregivers(warehouse, Extract(date(2005, month, 1), df))
    assert collect_sorted_rows(warehouse.read(dimensions.DIM_CAREGIVER)) == [
        (-1, -1, "Unknown", "Unknown Caregiver", START_OF_TIME, END_OF_TIME, True),
        (1, 5, "Nurse", None, date(2005, 1, 1), date(2005, 3, 1), False),
        (2, 5, "Doctor", None, date(2005, 3, 1), date(2005, 4, 1), False),
        (3, 5, "Nurse", None, date(2005, 4, 1), END_OF_TIME, True),
    ]


def test_out_of_order_extract_only_inserts_new_keys(spark, warehouse):
    for month, item_ids, label in ((6, [1], "New"), (1, [1, 2], "Old")):
        items_df = source(
            spark, "d_lab_items", *({"item_id": n, "label": label} for n in item_ids)
        )
        dimensions.merge_lab_items(warehouse, Extract(date(2005, month, 1), items_df))
    versions_df = warehouse.read(dimensions.DIM_LAB_ITEMS).filter("item_id > 0")
    assert collect_sorted_rows(versions_df, "item_id", "label") == [
        (1, "New"),
        (2, "Old"),
    ]


def test_ward_is_inserted_with_latest_care_unit_and_never_updated(spark, warehouse):
    def add_wards(*unit_entries: tuple[str, str]) -> None:
        transfers = (
            {"curr_ward_id": 7, "curr_careunit": unit, "in_time": at(day)}
            for unit, day in unit_entries
        )
        dimensions.add_new_wards(
            warehouse,
            source(spark, "transfers", *transfers),
            source(spark, "icu_stays"),
        )

    add_wards(("MICU", "01-01"), (" SICU ", "02-01"), ("  ", "03-01"))
    add_wards(("CCU", "04-01"))
    assert collect_sorted_rows(warehouse.read(dimensions.DIM_FACILITY)) == [
        (-1, -1, "Unknown"),
        (1, 7, "SICU"),
    ]
