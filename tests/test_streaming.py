"""Tests that streaming results are independent of row order, batching and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from caremart.catalog import discover_streams
from caremart.plans import clinical, dimensions, operational, staging
from caremart.plans.refresh import FACTS
from caremart.replays.common import (
    DrillError,
    fail_before_commit,
    read_with_business_ids,
)
from caremart.reports.dashboards import DASHBOARDS
from caremart.session import run_concurrently
from caremart.sources.tables import Sources
from caremart.storage.warehouse import Load, Warehouse
from caremart.streaming import admissions, antibiotics, deliveries, icu, labs
from caremart.streaming.sinks import drained
from caremart.streaming.warehouse import (
    start_warehouse_refresh,
    stream_warehouse_refresh,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    at,
    collect_sorted_rows,
    write_sources,
)

RESULT_READERS = {
    "abnormal_alerts": partial(Warehouse.read, table=labs.ALERTS),
    "antibiotic_lab_join": partial(Warehouse.read, table=antibiotics.DOSE_RESULT_PAIRS),
    "csv_deliveries": deliveries.file_tally,
    "daily_fluids": partial(Warehouse.read, table=icu.DAILY_FLUIDS),
    "icu_milestones": partial(Warehouse.read, table=icu.MILESTONES),
    "lab_dedup": partial(Warehouse.read, table=labs.DISTINCT_RESULTS),
    "lab_fact": partial(Warehouse.read, table=labs.LAB_FACT),
    "readmissions": admissions.readmission_flags,
}
STREAM_OPTIONS = dict.fromkeys(
    ("daily_fluids", "icu_milestones"), {"state_partitions": 3}
)
STATIC_TABLES = ("patients", "icu_stays", "d_items", "d_lab_items")


def fail_every_load(load: Load) -> None:
    raise DrillError(load.table.name)


def stream_with_stops(
    spark, start: Callable, folder: Path, failure: Callable, static: Sequence[str] = ()
) -> Warehouse:
    """Stream the edge-case tables in three randomly ordered batches, restarting for each.

    The first batch is replayed to simulate a crash before its checkpoint commit. The second
    fails once. The `static` tables are written in full before the stream starts.
    """
    tables = {
        name: Random(0).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(1).items()
    }
    warehouse = Warehouse(spark, str(folder / "warehouse"), monthly=False)
    write_sources(folder / "sources", **{name: tables.pop(name) for name in static})

    def write_batch(batch_index: int) -> Sources:
        batch = {name: rows[batch_index::3] for name, rows in tables.items()}
        return Sources(spark, write_sources(folder / "sources", **batch))

    sources = write_batch(0)
    start(sources, warehouse).awaitTermination()
    for commit_file in folder.glob("warehouse/checkpoints/*/commits/*"):
        commit_file.unlink()
    start(sources, warehouse).awaitTermination()

    write_batch(1)
    with pytest.raises(StreamingQueryException, match="DrillError"):
        start(sources, warehouse.before_commit(failure)).awaitTermination()

    write_batch(2)
    start(sources, warehouse).awaitTermination()
    return warehouse


@pytest.fixture(scope="module")
def whole_warehouses(spark, awkward_dir, tmp_path_factory) -> list[Warehouse]:
    """Stream edge-case data into two warehouses: in one run, and incrementally with restarts."""
    failure_hook = fail_before_commit(clinical.FACT_LAB_EVENT)
    base_dir = tmp_path_factory.mktemp("whole")
    single_run_job = partial(drained, start_warehouse_refresh, spark, awkward_dir)
    incremental_job = partial(
        stream_with_stops, spark, start_warehouse_refresh, base_dir, failure_hook
    )
    return run_concurrently(spark, [single_run_job, incremental_job])


@pytest.fixture(scope="module")
def streamed(start_cases, spark, tmp_path_factory):
    stream_dirs = {name: tmp_path_factory.mktemp(name) for name in RESULT_READERS}

    def run_stream(name: str) -> Warehouse:
        start_query = partial(discover_streams()[name], **STREAM_OPTIONS.get(name, {}))
        return stream_with_stops(
            spark, start_query, stream_dirs[name], fail_every_load, STATIC_TABLES
        )

    return start_cases(test_order_batching_and_stops_do_not_change_a_result, run_stream)


@pytest.mark.parametrize("name", RESULT_READERS)
def test_order_batching_and_stops_do_not_change_a_result(streamed, awkward_dir, name):
    assert_matches_spec(
        RESULT_READERS[name](streamed[name,].result()), f"stream_{name}", awkward_dir
    )


def test_every_lab_result_is_routed_to_fact_or_unmatched_table(spark, awkward_dir):
    warehouse = drained(labs.start_lab_fact, spark, awkward_dir)
    matched_df, unmatched_df = map(
        warehouse.read, (labs.LAB_FACT, labs.UNMATCHED_RESULTS)
    )
    source_ids = collect_sorted_rows(
        Sources(spark, awkward_dir).read("lab_events"), "row_id"
    )
    assert (
        sorted(
            collect_sorted_rows(matched_df, "row_id")
            + collect_sorted_rows(unmatched_df, "row_id")
        )
        == source_ids
    )
    reasons = {reason for (reason,) in collect_sorted_rows(unmatched_df, "reason")}
    assert reasons == {"no_time", "outside_calendar", "unknown_patient", "unknown_item"}


def test_dose_joins_stored_lab_results_from_previous_month(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    source_dir = tmp_path / "sources"
    chart_times = (
        "01-31 20:59:59.999999",
        "01-31 21:00",
        "02-01 09:00",
        "02-01 09:00:00.000001",
    )
    lab_results = [{"chart_time": at(time), "flag": "abnormal"} for time in chart_times]
    dose = {"feed": "input_mv", "item_id": 1, "event_time": at("02-01 03:00")}
    write_sources(source_dir, d_items=[{"label": "Antibiotic"}])
    for batch in ({"lab_events": lab_results}, {"icu_events": [dose]}):
        sources = Sources(spark, write_sources(source_dir, **batch))
        antibiotics.start_antibiotic_lab_join(sources, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(antibiotics.DOSE_RESULT_PAIRS), "lab_row_id"
    ) == [(2,), (3,)]


def test_running_stream_ingests_new_files(spark, either_warehouse, tmp_path):
    initial_rows = [{"value": "untimed"}, {"value": "old", "chart_time": at("01-01")}]
    sources = Sources(
        spark, write_sources(tmp_path / "sources", lab_events=initial_rows)
    )
    query = labs.start_lab_dedup(sources, either_warehouse, every="1 second")
    try:
        query.processAllAvailable()
        write_sources(
            tmp_path / "sources", lab_events=[*initial_rows, {"value": "new"}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    deduplicated_rows = collect_sorted_rows(
        either_warehouse.read(labs.DISTINCT_RESULTS), "value"
    )
    assert deduplicated_rows == [("new",), ("old",), ("untimed",)]


def test_alert_is_updated_across_month_boundary(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for time, count in (("01-31 06:00", 9), ("02-01 05:59", 1), ("01-31 07:00", 1)):
        lab_results = [{"chart_time": at(time), "flag": "abnormal"}] * count
        sources = Sources(
            spark, write_sources(tmp_path / "sources", lab_events=lab_results)
        )
        labs.start_abnormal_alerts(sources, warehouse).awaitTermination()
    alerts = collect_sorted_rows(
        warehouse.read(labs.ALERTS), "window_start", "abnormal_count"
    )
    assert [count for _, count in alerts] == [10, 10, 10, 11]
    assert alerts[-1][0] == at("01-31 06:00")


def test_late_admission_rewrites_only_affected_patient_bucket(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    dirs_by_run = []
    initial_rows = [{"subject_id": n, "hadm_id": n} for n in range(6)]
    for batch in (initial_rows, [{"row_id": 9, "hadm_id": 9}]):
        sources = Sources(spark, write_sources(tmp_path / "sources", admissions=batch))
        admissions.start_readmissions(sources, warehouse).awaitTermination()
        dirs_by_run.append(set(warehouse.state(admissions.READMISSIONS).folders))
    assert len(dirs_by_run[0]) > len(dirs_by_run[0] - dirs_by_run[1]) == 1
    assert (1, 9) in collect_sorted_rows(
        admissions.readmission_flags(warehouse), "hadm_id", "next_hadm_id"
    )


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboards_from_materialized_marts_match_report_specs(
    whole_warehouses, awkward_dir, name
):
    single_run, _ = whole_warehouses
    assert_matches_spec(DASHBOARDS[name](single_run), f"report_{name}", awkward_dir)


def test_incremental_streaming_does_not_drop_or_duplicate_rows(whole_warehouses):
    single_run, incremental = whole_warehouses
    columns_by_table = {
        **{
            table: table.columns_except("run_no")
            for table in staging.STAGING_TABLES.values()
        },
        dimensions.DIM_PATIENT: ["patient_id", "gender"],
        dimensions.DIM_FACILITY: ["ward_id"],
    }
    for table, columns in columns_by_table.items():
        expected = collect_sorted_rows(single_run.read(table), *columns)
        assert (
            collect_sorted_rows(incremental.read(table), *columns) == expected != []
        ), table.name


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_fact_tables_are_independent_of_batching(whole_warehouses, fact):
    # Exclude surrogate keys, the load date, and the lab test version current at load time.
    excluded_cols = (
        "admission_sk",
        "lab_event_sk",
        "snapshot_sk",
        "diagnosis_sk",
        "loaded_on",
    )
    single_run_rows, incremental_rows = (
        collect_sorted_rows(
            read_with_business_ids(warehouse, fact).drop(*excluded_cols, "lab_test_sk")
        )
        for warehouse in whole_warehouses
    )
    assert single_run_rows
    assert_same_rows(incremental_rows, single_run_rows)


def test_incremental_streaming_matches_full_load(whole_warehouses, awkward_dir):
    read_fact = partial(read_with_business_ids, whole_warehouses[1])
    daily_icu_df = read_fact(clinical.FACT_DAILY_ICU).drop("snapshot_sk", "loaded_on")
    assert_matches_spec(daily_icu_df, "load_fact_daily_icu_corrected", awkward_dir)
    admissions_df, bed_requests_df = map(
        read_fact, (operational.FACT_ADMISSIONS, operational.FACT_BED_COORDINATION)
    )
    assert_matches_spec(admissions_df, "load_fact_admissions_corrected", awkward_dir)
    assert_matches_spec(bed_requests_df, "load_fact_bed_coordination", awkward_dir)


def test_stream_and_batch_loads_cannot_share_a_warehouse(
    warehouse, whole_warehouses, awkward_dir
):
    sources = Sources(warehouse.spark, awkward_dir)
    staging.stage_increment(warehouse, sources, "callout")
    with pytest.raises(ValueError, match="loaded in batches"):
        start_warehouse_refresh(sources, warehouse)
    with pytest.raises(ValueError, match="loaded by a stream"):
        staging.stage_increment(whole_warehouses[0], sources, "callout")


def test_single_file_with_special_characters_in_name_loads_into_dimension(
    spark, tmp_path
):
    source_dir = write_sources(tmp_path, patients=[{}])
    (part_file,) = tmp_path.glob("patients.parquet/*")
    part_file.rename(part_file.with_name("new [1] é 100%.parquet"))
    row_counts_df = stream_warehouse_refresh(spark, source_dir).filter("row_count > 0")
    seed_counts = {"dim_date": 4748} | {
        dimension.name: 1 for dimension in dimensions.UNKNOWN_MEMBERS
    }
    assert dict(collect_sorted_rows(row_counts_df)) == seed_counts | {
        "stage_patients": 1,
        "dim_patient": 2,
    }
