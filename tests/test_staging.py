from __future__ import annotations

from datetime import date

from caremart.plans import staging
from caremart.plans.ingest import read_quarantine
from caremart.sources.tables import Sources
from tests.support import at, build_csv_lines, collect_sorted_rows, write_sources


def test_watermark_excludes_null_equal_and_earlier_timestamps(
    spark, either_warehouse, tmp_path
):
    def stage_events(first_id: int, *event_times: str | None) -> None:
        events = [
            {
                "row_id": row_id,
                "feed": "output",
                "event_time": event_time and at(event_time),
            }
            for row_id, event_time in enumerate(event_times, start=first_id)
        ]
        sources = Sources(spark, write_sources(tmp_path, icu_events=events))
        staging.stage_increment(either_warehouse, sources, "output")

    stage_events(1, "2001-01-01 00:00", "01-15 08:00", "03-01 10:00")
    stage_events(4)
    stage_events(4, "03-01 09:00", "03-01 10:00", "03-01 10:01", None)
    staged_df = either_warehouse.read(staging.STAGING_TABLES["output"])
    assert collect_sorted_rows(staged_df, "row_id", "run_no") == [
        (2, 1),
        (3, 1),
        (6, 3),
    ]
    assert collect_sorted_rows(
        either_warehouse.audit_log(), "run_no", "action_name", "affected_rows"
    ) == [
        (1, "INCREMENTAL LOAD", 2),
        (2, "INCREMENTAL LOAD", 0),
        (3, "INCREMENTAL LOAD", 1),
    ]


def test_affected_rows_counts_diagnoses_loaded_rather_than_cleaned(
    spark, warehouse, tmp_path
):
    # The corrupted codes are synthetic test data.
    diagnoses = [{"icd9_code": code} for code in ("40\r19\r", "40\r19", None)]
    sources = Sources(spark, write_sources(tmp_path, diagnoses_icd=diagnoses))
    staging.stage_increment(warehouse, sources, "diagnoses_icd")
    table = staging.STAGING_TABLES["diagnoses_icd"]
    assert collect_sorted_rows(warehouse.read(table), "icd9_code") == [
        (None,),
        ("40\r19",),
        ("4019",),
    ]
    assert warehouse.state(table).affected_rows == 3


def test_full_load_overwrites_previous_extract(spark, warehouse, tmp_path):
    def stage_extract(extract_date: date, first_id: int, *records: str) -> None:
        lines = build_csv_lines(
            "CAREGIVERS.csv", extract_date, *records, first_id=first_id
        )
        sources = Sources(spark, write_sources(tmp_path, csv_lines=lines))
        staging.stage_full(warehouse, sources, "caregivers")

    # The truncated record is synthetic test data.
    stage_extract(date(2005, 1, 1), 1, "1,1,Nurse,", "2,2,Nurse,")
    stage_extract(date(2005, 2, 1), 11, "1,1,Nurse,", "3,1,Doctor,", "2,2,Nur")
    extract = staging.read_staged_extract(warehouse, "caregivers")
    assert (extract.day, collect_sorted_rows(extract.rows)) == (
        date(2005, 2, 1),
        [(3, 1, "Doctor", None)],
    )
    assert collect_sorted_rows(read_quarantine(warehouse), "line", "reason") == [
        ("2,2,Nur", "shape")
    ]
    state = warehouse.state(staging.STAGING_TABLES["caregivers"])
    assert (state.action_name, state.affected_rows) == ("FULL LOAD", 1)
