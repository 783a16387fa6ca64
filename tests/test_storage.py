from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from caremart.functions.times import DayRange
from caremart.operators.lookup import Lookup
from caremart.operators.merge import MergeRule
from caremart.scratch import (
    SCRATCH_SETTING,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from caremart.session import run_concurrently
from caremart.storage.backlog import Backlog
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import (
    append_once,
    compact,
    overwrite_days,
    sync_rows_in_scope,
    upsert,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

VISITS = Table(
    "visits",
    {"visit_sk": "bigint", "id": "int", "date_sk": "int", "note": "string"},
    key=("id",),
    surrogate_key="visit_sk",
    dated_by="date_sk",
)
STAGED_IDS = Table("staged_ids", {"id": "bigint", "run_no": "int"})


def visits(spark, *rows: tuple):
    return create_df(spark, "id int, date_sk int, note string", *rows)


def append_visits(warehouse: Warehouse, *rows: tuple) -> None:
    with warehouse.load(VISITS, "INSERT") as load:
        load.append(visits(warehouse.spark, *rows))
        load.mark = load.run_no


def stage_ids(warehouse: Warehouse, *ids: int) -> None:
    with warehouse.load(STAGED_IDS, "INSERT") as load:
        load.append(
            create_df(
                warehouse.spark, STAGED_IDS.schema, *((n, load.run_no) for n in ids)
            )
        )


def test_failed_load_is_logged_and_leaves_rows_and_watermark_unchanged(
    spark, either_warehouse
):
    append_visits(either_warehouse, (1, 20050101, "kept"))
    with pytest.raises(PySparkException), either_warehouse.load(
        VISITS, "REPLACE"
    ) as load:
        load.mark = 99
        load.replace(visits(spark, (2, 20050101, "written")))
        load.append(visits(spark, (3, 20050101, "x")).filter("int(note) > 0"))

    reopened = Warehouse(spark, either_warehouse.root)
    state = reopened.state(VISITS)
    assert (state.status, state.mark, state.affected_rows) == ("FAILED", 1, 0)
    assert "CAST_INVALID_INPUT" in state.error_message
    assert collect_sorted_rows(reopened.read(VISITS), "note") == [("kept",)]

    append_visits(reopened, (4, 20050101, "next"))
    assert either_warehouse.state(VISITS).error_message is None
    log_df = (
        reopened.audit_log()
        .orderBy("log_id")
        .select("run_no", "status", "affected_rows")
    )
    assert log_df.collect() == [(1, "SUCCESS", 1), (2, "FAILED", 0), (3, "SUCCESS", 1)]


def test_error_is_logged_untruncated_with_job_name(warehouse):
    with pytest.raises(OSError), warehouse.for_job("nightly").load(VISITS, "INSERT"):
        raise OSError("noise " * 5000 + "root cause")
    ((job_name, message),) = collect_sorted_rows(
        warehouse.audit_log(), "job_name", "error_message"
    )
    assert (job_name, message[-10:]) == ("nightly", "root cause")


def test_task_retries_do_not_duplicate_rows_keys_or_counts(spark, either_warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "20050101 date_sk", "'' note"
    )
    with either_warehouse.load(VISITS, "INSERT") as load:
        load.append(df.mapInArrow(fail_on_first_attempt, df.schema))
    count_exprs = ("count(*)", "count(DISTINCT id)", "count(DISTINCT visit_sk)")
    assert collect_sorted_rows(
        either_warehouse.read(VISITS).selectExpr(*count_exprs)
    ) == [(50_000,) * 3]
    assert either_warehouse.state(VISITS).affected_rows == 50_000


def test_concurrent_loads_allow_only_first_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.load(
        VISITS, "INSERT"
    ) as slower_load:
        slower_load.append(visits(spark, (1, 20050101, "slower")))
        append_visits(Warehouse(spark, warehouse.root), (1, 20050101, "faster"))
    assert collect_sorted_rows(warehouse.read(VISITS), "note") == [("faster",)]


def test_upsert_preserves_surrogate_keys_and_counts_only_changed_rows(
    spark, either_warehouse
):
    append_visits(
        either_warehouse, (1, 20050101, "a"), (2, 20050102, "a"), (3, 20050301, "a")
    )
    before_df = either_warehouse.read(VISITS)
    updates_df = visits(
        spark, (1, 20050901, "b"), (2, 20050102, "A"), (4, 20050301, "b")
    )
    for expected_changes in (2, 0):
        with either_warehouse.load(VISITS, "MERGE") as load:
            upsert(load, updates_df, MergeRule(["id"], ["note"], ["note"]))
        assert either_warehouse.state(VISITS).affected_rows == expected_changes

    after_df = either_warehouse.read(VISITS)
    assert collect_sorted_rows(after_df, "id", "date_sk", "note") == [
        (1, 20050101, "b"),
        (2, 20050102, "a"),
        (3, 20050301, "a"),
        (4, 20050301, "b"),
    ]
    keys = collect_sorted_rows(after_df, "id", "visit_sk")
    assert keys[:3] == collect_sorted_rows(before_df, "id", "visit_sk")
    assert len({key for _, key in keys}) == 4


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), monthly=True)
    append_visits(warehouse, (1, 20050101, "a"), (2, 20050201, "a"))
    january_dir, february_dir = warehouse.state(VISITS).folders
    with warehouse.load(VISITS, "MERGE") as load:
        updates_df = visits(spark, (1, 20050101, "b"), (3, 20050201, "b"))
        upsert(load, updates_df, MergeRule(["id"], ["note"]))
    assert february_dir in warehouse.state(VISITS).folders
    assert list(warehouse.unused_folders()) == [f"{tmp_path}/visits/{january_dir}"]


def test_sync_inserts_updates_and_deletes_within_scope(spark, either_warehouse):
    append_visits(
        either_warehouse, *((n, 20050001 + 100 * n, "a") for n in range(1, 6))
    )
    keys = dict(collect_sorted_rows(either_warehouse.read(VISITS), "id", "visit_sk"))
    rows = [(1, 20050101, "a"), (2, 20050901, "a"), (3, 20050301, "A"), (6, None, None)]
    scope = Lookup.counted(create_df(spark, "id int", (1,), (2,), (3,), (4,), (6,)))
    for expected_changes in (3, 0):
        with either_warehouse.load(VISITS, "MERGE") as load:
            sync_rows_in_scope(load, visits(spark, *rows), scope)
        assert either_warehouse.state(VISITS).affected_rows == expected_changes
    stored_df = either_warehouse.read(VISITS)
    assert collect_sorted_rows(stored_df, "id", "date_sk", "note") == [
        *rows[:3],
        (5, 20050501, "a"),
        rows[3],
    ]
    assert collect_sorted_rows(stored_df, "id", "visit_sk")[:4] == [
        (n, keys[n]) for n in (1, 2, 3, 5)
    ]


def test_date_filter_prunes_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), monthly=True)
    append_visits(warehouse, (1, 20050101, "a"), (2, 20050201, "a"))
    append_visits(warehouse, (3, 20050202, "a"))
    day = date(2005, 2, 1)
    for df in (
        warehouse.read(VISITS).filter("date_sk = 20050201"),
        warehouse.read_days(VISITS, DayRange(day, day)),
    ):
        assert re.search(
            r"PartitionFilters: .*yyyymm#\d+ = 200502", get_physical_plan(df)
        )
        assert collect_sorted_rows(df, "id") == [(2,)]


def test_overwrite_days_replaces_entire_range_and_preserves_other_dates(
    spark, either_warehouse
):
    date_sks = (20050130, 20050131, 20050215, 20050301, 20050302)
    append_visits(
        either_warehouse, *((n, date_sk, "old") for n, date_sk in enumerate(date_sks))
    )
    recomputed_df = visits(spark, (8, 20050131, "new"), (9, 20050302, "outside"))
    with either_warehouse.load(VISITS, "REPLACE") as load:
        max_date_sk = overwrite_days(
            load, recomputed_df, DayRange(date(2005, 1, 31), date(2005, 3, 1))
        )
    assert (max_date_sk, either_warehouse.state(VISITS).affected_rows) == (20050131, 1)
    assert collect_sorted_rows(either_warehouse.read(VISITS), "date_sk", "note") == [
        (20050130, "old"),
        (20050131, "new"),
        (20050302, "old"),
    ]


def test_table_partitioning_can_change_between_runs(spark, warehouse):
    append_visits(warehouse, (1, 20050101, "a"), (2, 20050201, "a"), (3, None, "a"))
    partitioned_warehouse = Warehouse(spark, warehouse.root, monthly=True)
    with partitioned_warehouse.load(VISITS, "MERGE") as load:
        upsert(load, visits(spark, (1, 20050101, "b")), MergeRule(["id"], ["note"]))
    assert collect_sorted_rows(warehouse.read(VISITS), "id", "note") == [
        (1, "b"),
        (2, "a"),
        (3, "a"),
    ]
    assert collect_sorted_rows(warehouse.read(VISITS, parts=[200502]), "id") == [(2,)]


def test_append_once_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id in (0, 0, 1, 0):
        append_once(
            warehouse, VISITS, batch_id, visits(spark, (batch_id, 20050101, "a"))
        )
    assert collect_sorted_rows(warehouse.read(VISITS), "id") == [(0,), (1,)]


def test_compaction_merges_folders_and_preserves_rows_keys_and_watermark(
    either_warehouse,
):
    for visit_id in range(3):
        append_visits(either_warehouse, (visit_id, 20050101, "a"))
    rows_before = collect_sorted_rows(either_warehouse.read(VISITS))
    compact(either_warehouse, VISITS, most_folders=2)
    state = either_warehouse.state(VISITS)
    assert (len(state.folders), state.mark, state.affected_rows) == (1, 3, 0)
    assert collect_sorted_rows(either_warehouse.read(VISITS)) == rows_before


def test_backlog_is_cleared_only_by_successful_load(warehouse):
    def make_backlog(scope: str = "same") -> Backlog:
        return Backlog(warehouse, VISITS, STAGED_IDS, scope=scope)

    stage_ids(warehouse, 5, 6)
    with make_backlog().warehouse.load(VISITS, "INSERT"):
        pass
    stage_ids(warehouse, 1)
    with pytest.raises(OSError), make_backlog().warehouse.load(VISITS, "INSERT"):
        raise OSError("disk full")

    assert len(make_backlog().added(STAGED_IDS).inputFiles()) == 1
    compact(warehouse, STAGED_IDS, most_folders=1)
    assert collect_sorted_rows(make_backlog().added(STAGED_IDS), "id") == [(1,)]
    assert make_backlog("changed").added(STAGED_IDS).count() == 3


def test_temporary_steps_deletes_only_files_materialized_in_its_scope(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    retained_file = create_scratch_file()
    with temporary_steps(spark):
        (temp_file,) = run_concurrently(spark, [create_scratch_file])
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()


def test_cluster_requires_and_uses_shared_scratch_directory():
    def stub_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", applicationId="a", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        stub_cluster_session({SCRATCH_SETTING: "hdfs:/s/"}), "x"
    ).startswith("hdfs:/s/")
    with pytest.raises(RuntimeError, match=SCRATCH_SETTING):
        new_scratch_path(stub_cluster_session({}), "x")
