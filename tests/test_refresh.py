"""End-to-end tests of the warehouse refresh across multiple runs on edge-case source data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest

from caremart.plans import clinical, dimensions, operational, staging
from caremart.plans.configuration import resolve_settings
from caremart.plans.integrity import IntegrityError, check_integrity
from caremart.plans.refresh import (
    STAR_TABLES,
    Refresh,
    RefreshError,
    nightly_snapshot,
    refresh,
)
from caremart.replays.common import FIRST_RUN, LAST_RUN, fail_before_commit
from caremart.replays.refresh import warehouse_job_log
from caremart.session import run_concurrently
from caremart.settings import CLASSIC, CORRECTED
from caremart.sizing import MONTHLY_FROM_BYTES
from caremart.sources.layouts import FEEDS
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    write_sources,
)

type Contents = dict[Table, list[tuple]]


def snapshot_tables(warehouse: Warehouse) -> Contents:
    """Return each star schema table's rows, excluding nondeterministic fact surrogate keys."""
    fact_key_cols = ("admission_sk", "lab_event_sk", "snapshot_sk")
    return {
        table: collect_sorted_rows(warehouse.read(table).drop(*fact_key_cols))
        for table in STAR_TABLES
    }


def keys(warehouse: Warehouse, table: Table) -> set[tuple]:
    return set(
        collect_sorted_rows(warehouse.read(table), table.surrogate_key, *table.key)
    )


def assert_snapshots_equal(actual: Contents, expected: Contents) -> None:
    for table in STAR_TABLES:
        assert_same_rows(actual[table], expected[table])


class RefreshScenario:
    """Run initial and incremental refreshes on two warehouses, one with an injected failure."""

    KEYED = (
        *dimensions.UNKNOWN_MEMBERS,
        operational.FACT_ADMISSIONS,
        clinical.FACT_LAB_EVENT,
    )

    def __init__(self, spark, source_dir: str, base_dir) -> None:
        self._refresh = partial(refresh, spark, source_dir, settings=CORRECTED)
        baseline_dir = str(base_dir / "smooth")
        failure_dir = str(base_dir / "troubled")
        runs = [
            partial(self._smoothly, baseline_dir),
            partial(self._troubled, failure_dir),
        ]
        runs.append(partial(warehouse_job_log, spark, source_dir))
        *_, self.job_log = run_concurrently(spark, runs)

    def _smoothly(self, warehouse_dir: str) -> None:
        self.warehouse = self._refresh(warehouse_dir, FIRST_RUN, seen_before=FIRST_RUN)
        self.early_keys = {table: keys(self.warehouse, table) for table in self.KEYED}
        self.caught_up = snapshot_tables(self._refresh(warehouse_dir, LAST_RUN))
        self.repeated = snapshot_tables(self._refresh(warehouse_dir, LAST_RUN))

    def _troubled(self, warehouse_dir: str) -> None:
        warehouse = self._refresh(warehouse_dir, FIRST_RUN, seen_before=FIRST_RUN)
        self.before_failure = snapshot_tables(warehouse)
        with pytest.raises(RefreshError) as self.failure:
            self._refresh(
                warehouse_dir,
                LAST_RUN,
                checks=[fail_before_commit(clinical.FACT_LAB_EVENT)],
            )
        self.after_failure = snapshot_tables(warehouse)
        self.restarted = snapshot_tables(self._refresh(warehouse_dir, LAST_RUN))


@pytest.fixture(scope="module")
def history(spark, awkward_dir, tmp_path_factory) -> RefreshScenario:
    return RefreshScenario(spark, awkward_dir, tmp_path_factory.mktemp("history"))


def test_incremental_refresh_preserves_surrogate_keys(history):
    for table, initial_keys in history.early_keys.items():
        current_keys = keys(history.warehouse, table)
        if table is operational.FACT_ADMISSIONS:
            # Admissions overlapped by a later admission have been deleted from the fact table.
            initial_keys = {
                row
                for row in initial_keys
                if row[1] in {admission_id for _, admission_id in current_keys}
            }
        assert initial_keys and initial_keys <= current_keys
        assert len({surrogate_key for surrogate_key, *_ in current_keys}) == len(
            current_keys
        )


def test_refresh_is_idempotent(history):
    assert_snapshots_equal(history.repeated, history.caught_up)


def test_failed_refresh_reports_phase_and_keeps_only_committed_loads(history):
    assert history.failure.value.phase == "clinical mart"
    unchanged_tables = {
        table: history.before_failure[table] for table in clinical.CLINICAL_MART
    }
    assert_snapshots_equal(history.after_failure, history.caught_up | unchanged_tables)


def test_restarted_refresh_matches_uninterrupted_run(history):
    assert_snapshots_equal(history.restarted, history.caught_up)


def test_full_load_after_incremental_refresh_is_noop(history):
    warehouse = history.warehouse
    staged = {
        name: warehouse.read(table) for name, table in staging.STAGING_TABLES.items()
    }
    dimensions.add_new_wards(warehouse, staged["transfers"], staged["icu_stays"])
    operational.merge_admissions(
        warehouse, staged["admissions"], staged["transfers"], CORRECTED
    )
    operational.link_diagnoses(warehouse, staged["diagnoses_icd"])
    operational.merge_bed_requests(warehouse, staged["callout"])
    clinical.append_lab_results(warehouse, staged["lab_events"], CORRECTED)
    tables = (
        dimensions.DIM_FACILITY,
        *operational.OPERATIONAL_MART,
        clinical.FACT_LAB_EVENT,
    )
    assert [warehouse.state(table).affected_rows for table in tables] == [0] * len(
        tables
    )


def test_warehouse_persists_settings_and_rejects_different_rules(
    spark, warehouse, empty_dir
):
    custom_settings = replace(
        CORRECTED, lookback_days=7, time_floor=datetime(1990, 1, 1, 12)
    )
    assert resolve_settings(warehouse, None, default=CORRECTED) == CORRECTED
    assert (
        resolve_settings(warehouse, custom_settings, default=CLASSIC) == custom_settings
    )
    assert (
        resolve_settings(Warehouse(spark, warehouse.root), None, default=CLASSIC)
        == custom_settings
    )
    with pytest.raises(ValueError, match="loaded under the corrected rules"):
        refresh(spark, empty_dir, warehouse.root, LAST_RUN, settings=CLASSIC)


def test_duplicate_business_key_fails_refresh_in_staging(spark, warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", patients=[{"subject_id": 7}, {"subject_id": 7}]
    )
    with pytest.raises(RefreshError, match="'staging'.*stage_patients: repeated key"):
        refresh(spark, source_dir, warehouse.root, datetime(2005, 1, 1))
    assert warehouse.state(staging.STAGING_TABLES["patients"]).status == "FAILED"
    assert warehouse.state(operational.FACT_ADMISSIONS).status == "INITIAL"


def test_duplicate_keys_are_detected_across_loads(spark, either_warehouse):
    table = Table(
        "visits", {"id": "int", "date_sk": "int"}, key=("id",), dated_by="date_sk"
    )

    def append_rows(*rows: tuple) -> None:
        with either_warehouse.before_commit(check_integrity).load(
            table, "INSERT"
        ) as load:
            load.append(create_df(spark, table.schema, *rows))

    append_rows((1, 20050101))
    append_rows((2, 20050101))
    for date_sk in (20050102, 20050201):
        with pytest.raises(IntegrityError, match='"id":1,"row_count":2'):
            append_rows((1, date_sk))


@pytest.mark.parametrize("source", staging.INCREMENTAL_TABLES)
def test_incremental_staging_rejects_duplicate_row_ids(
    spark, warehouse, tmp_path, source
):
    timestamps = dict.fromkeys(("chart_time", "event_time"), at("01-31"))
    rows = [
        {"row_id": 1, "hadm_id": hadm_id, "feed": source, **timestamps}
        for hadm_id in (1, 2)
    ]
    source_dir = write_sources(
        tmp_path, **{"icu_events" if source in FEEDS else source: rows}
    )
    checked_warehouse = warehouse.before_commit(check_integrity)
    with pytest.raises(IntegrityError, match='repeated key {"row_id":1'):
        staging.stage_increment(checked_warehouse, Sources(spark, source_dir), source)


def test_refresh_keeps_late_events_and_reads_only_affected_partitions(spark, tmp_path):
    session = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    session.conf.set(MONTHLY_FROM_BYTES.setting, "0")

    def make_output_event(row_id: int, stay_id: int, day: str, value: float) -> dict:
        measurement = {
            "event_time": at(day),
            "store_time": at(day),
            "item_id": 1,
            "value": value,
        }
        return {
            "feed": "output",
            "row_id": row_id,
            "icu_stay_id": stay_id,
            **measurement,
        }

    def run_job(job: Callable, day: str, **new_rows: list[dict]) -> list[tuple]:
        source_dir = write_sources(tmp_path / "sources", **new_rows)
        warehouse = job(session, source_dir, warehouse_dir, at(day), settings=CORRECTED)
        return collect_sorted_rows(
            warehouse.read(clinical.FACT_DAILY_ICU), "date_sk", "total_output_ml"
        )

    reference_data = {"patients": [{}], "d_items": [{"category": "Urine"}]}
    missed_by_nightly = make_output_event(9, 3, "02-28", 1.0) | {"store_time": None}
    events = [
        make_output_event(1, 1, "01-05", 7.0),
        make_output_event(2, 2, "03-01", 100.0),
        missed_by_nightly,
    ]
    stays = [{"icu_stay_id": stay_id} for stay_id in (1, 2, 3)]
    assert run_job(
        refresh, "03-02", icu_events=events, icu_stays=stays, **reference_data
    )[-1] == (20050301, 100)
    late_events = [make_output_event(0, 2, "03-01", 50.0)]
    assert run_job(nightly_snapshot, "03-03", icu_events=late_events)[-1] == (
        20050301,
        150,
    )
    assert run_job(refresh, "03-04") == [(20050105, 7), (20050228, 1), (20050301, 150)]

    # Corrupt the January partition to verify that a new March event does not cause it to be read.
    (january_file,) = tmp_path.glob("warehouse/stage_output/*/yyyymm=200501/*.parquet")
    january_file.write_bytes(b"unreadable")
    source_dir = write_sources(
        tmp_path / "sources", icu_events=[make_output_event(3, 2, "03-01", 5.0)]
    )
    next_refresh = Refresh(
        Warehouse(session, warehouse_dir),
        Sources(session, source_dir),
        at("03-05"),
        CORRECTED,
    )
    with next_refresh.warehouse.load(
        staging.STAGING_TABLES["output"], "INSERT"
    ) as load:
        staging.append_staged(
            load, "output", next_refresh.sources.read("output").filter("row_id = 3")
        )
    next_refresh.restate_icu_facts()
    daily_df = next_refresh.warehouse.read(clinical.FACT_DAILY_ICU)
    assert collect_sorted_rows(daily_df, "total_output_ml") == [(1,), (7,), (155,)]


def test_refreshes_and_nightly_runs_share_one_log(history, awkward_dir):
    assert_matches_spec(
        history.job_log.drop("affected_rows"), "job_log_totals", awkward_dir
    )
    entries = history.job_log.orderBy("log_id").collect()
    assert [entry.run_no for entry in entries] == [1, 1, 1, 2, 3, 4, 4, 4]
    assert all(entry.affected_rows == entry.row_count for entry in entries[:3])
    assert all(0 < entry.affected_rows < entry.row_count for entry in entries[3:])
    assert entries[5].affected_rows == entries[5].row_count - entries[0].row_count


def test_clinical_fact_rejects_orphan_foreign_key(spark, warehouse):
    fact = clinical.FACT_ICU_JOURNEY
    row = tuple(
        {"icu_stay_id": 1, "patient_sk": 404}.get(name) for name in fact.columns
    )
    with (
        pytest.raises(IntegrityError, match="key not in dim_patient"),
        warehouse.before_commit(check_integrity).load(fact, "INSERT") as load,
    ):
        load.append(create_df(spark, fact.schema, row))
