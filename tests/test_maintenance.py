from __future__ import annotations

from datetime import date

import pytest

from caremart.functions.times import DayRange
from caremart.plans import dimensions, maintenance, operational, revisions
from caremart.replays.common import DrillError, fail_before_commit, register_patients
from caremart.sources.tables import Sources
from tests.support import at, collect_sorted_rows, source, write_sources


def test_lab_corrections_are_independent_of_batching(spark, either_warehouse):
    def build_lab_event(row_id: int, day: str | None, value: str | None) -> dict:
        return {"row_id": row_id, "chart_time": day and at(day), "value": value}

    batches = [
        (
            1,
            [
                build_lab_event(1, "01-05", "wrong"),
                build_lab_event(7, "02-05", "right"),
            ],
        ),
        (
            2,
            [
                build_lab_event(2, "01-05", None),
                build_lab_event(6, "02-05", "stale"),
                build_lab_event(9, None, "untimed"),
            ],
        ),
        (2, [build_lab_event(2, "01-05", None)]),
        (3, [build_lab_event(3, "03-05", "new")]),
    ]
    for batch_no, rows in batches:
        results_df = source(spark, "lab_events", *rows)
        maintenance.merge_lab_corrections(either_warehouse, results_df, batch_no)
    current_df = either_warehouse.read(maintenance.CURRENT_LAB_RESULTS)
    assert collect_sorted_rows(current_df, "row_id", "value", "send_count") == [
        (2, None, 2),
        (3, "new", 1),
        (7, "right", 2),
    ]


def test_key_map_assigns_next_surrogate_keys_to_late_arriving_ids(spark, warehouse):
    for ids in ([50, 30], [50, 30, 10, 60], [50, 30, 10, 60]):
        results_df = source(
            spark, "lab_events", *({"row_id": row_id} for row_id in ids)
        )
        maintenance.extend_lab_key_map(warehouse, results_df)
    key_map_df = warehouse.read(maintenance.LAB_KEY_MAP)
    assert collect_sorted_rows(key_map_df) == [
        (10, 3, 2),
        (30, 1, 1),
        (50, 2, 1),
        (60, 4, 2),
    ]


def test_restatement_deletes_days_with_only_voided_events(spark, either_warehouse):
    error_flags = (("01-31", 1), ("02-01", 1), ("03-01", 1), ("03-01", None))
    rows = (
        dict(
            feed="output",
            icu_stay_id=1,
            event_time=at(day),
            value=5.0,
            is_error=is_error,
        )
        for day, is_error in error_flags
    )
    events_df = source(spark, "icu_events", *rows)
    maintenance.build_daily_volumes(either_warehouse, events_df, run_no=1)
    for _ in range(2):
        date_range = DayRange(date(2005, 2, 1), date(2005, 3, 1))
        maintenance.restate_daily_volumes(
            either_warehouse, events_df, date_range, run_no=2
        )
    volumes_df = either_warehouse.read(maintenance.DAILY_VOLUMES)
    assert collect_sorted_rows(volumes_df, "event_date", "volume", "run_no") == [
        (date(2005, 1, 31), 5, 1),
        (date(2005, 3, 1), 5, 2),
    ]


def test_coverage_table_and_change_feed_skip_unknown_patients_and_recover_on_retry(
    spark, warehouse
):
    patients_df = source(spark, "patients", {})
    admissions_df = source(
        spark, "admissions", {"insurance": "Private"}, {"subject_id": 404}
    )
    failing_warehouse = warehouse.before_commit(
        fail_before_commit(maintenance.PATIENT_COVERAGE)
    )
    with pytest.raises(DrillError):
        maintenance.publish_coverage_changes(
            failing_warehouse, patients_df, admissions_df, batch_no=1
        )
    for batch_no in (1, 2):
        maintenance.publish_coverage_changes(
            warehouse, patients_df, admissions_df, batch_no
        )
    changes_df = warehouse.read(maintenance.COVERAGE_CHANGES)
    assert collect_sorted_rows(changes_df, "action", "new_insurance", "batch_no") == [
        ("INSERT", "Private", 1)
    ]
    assert collect_sorted_rows(
        warehouse.read(maintenance.PATIENT_COVERAGE), "insurance"
    ) == [("Private",)]


def test_revision_is_audited_exactly_once_after_failure_and_rerun(
    spark, warehouse, tmp_path
):
    revised_rows = [
        {"callout_status": status, "callout_service": "other"}
        for status in ("old", "new")
    ]
    sources = Sources(
        spark, write_sources(tmp_path, callout=[{}], callout_revisions=revised_rows)
    )
    register_patients(warehouse, sources)
    dimensions.seed_unknown_member(warehouse, dimensions.DIM_FACILITY)
    operational.merge_bed_requests(warehouse, sources.read("callout"))
    with pytest.raises(DrillError):
        failure_hook = fail_before_commit(operational.FACT_BED_COORDINATION)
        revisions.merge_revisions(warehouse.before_commit(failure_hook), sources)
    for _ in range(2):
        revisions.merge_revisions(warehouse, sources)
    assert collect_sorted_rows(revisions.read_value_changes(warehouse)) == [
        ("fact_bed_coordination", 1, "callout_status", "UPDATE", "x", "new", 3)
    ]
