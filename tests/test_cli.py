"""End-to-end CLI tests. The patient and all other records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from caremart.catalog import discover_queries
from caremart.cli import main
from caremart.plans import clinical, dimensions
from caremart.plans.configuration import resolve_settings
from caremart.replays.common import register_patients
from caremart.settings import CLASSIC
from caremart.sources.dump import DUMP_FILES
from caremart.sources.tables import Sources
from caremart.streaming.icu import MILESTONES
from tests.support import assert_matches_spec, at, collect_sorted_rows, write_sources

CSV_DUMP = {
    "PATIENTS.csv": "1,7,F,1950-01-01 00:00:00,,,,0",
    "ADMISSIONS.csv": "1,7,70,2005-03-01 08:00:00,2005-03-03 20:00:00,,A,B,C,Private,,,,E,,,,1",
    "ICU_STAYS.csv": "1,7,70,700,mv,MICU,MICU,5,5,2005-03-01 09:00:00,2005-03-03 09:00:00,2",
    "DIAGNOSES_ICD.csv": "1,7,70,1,0389",
    "D_ICD_DIAGNOSES.csv": '1,0389,Fever,"Fever,\n""mild"""',
    "CAREGIVERS.csv": "1,40,Nurse,",
    "D_ITEMS.csv": "1,1,Antibiotic,,,,Intake,,,\r\n2,2,,,,,Urine,,,\r\n3,3,,,,,Respiratory,,,",
    "D_LAB_ITEMS.csv": "1,50,Sodium,Blood,Chemistry,",
    "LAB_EVENTS.csv": "1,7,70,50,2005-03-02 06:00:00,150,150,mmol/L,abnormal",
    "INPUT_EVENTS_CV.csv": "1,7,70,700,2005-03-02 10:00:00,1,100" + "," * 15,
    "INPUT_EVENTS_MV.csv": "1,7,70,700,2005-03-02 11:00:00,,1,7"
    + "," * 13
    + "50"
    + "," * 10,
    "OUTPUT_EVENTS.csv": "1,7,70,700,2005-03-02 12:00:00,2,30,,,,,y,",
    "PROCEDURE_EVENTS_MV.csv": "1,7,70,700,2005-03-01 10:00:00,2005-03-01 15:00:00,3"
    + "," * 18,
}


def run(*args: object) -> None:
    main([str(arg) for arg in args])


def test_csv_dump_populates_marts_and_report_end_to_end(
    spark, warehouse, tmp_path, capsys
):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    for name in (layout.file_name for layout in DUMP_FILES.values()):
        (dump_dir / name).write_bytes(f"HEADER\r\n{CSV_DUMP.get(name, '')}".encode())
    options = ("--csv", "--multiline", "--rules=corrected", "--at=2005-04-01")
    run("refresh", dump_dir, warehouse.root, *options)

    daily_icu_df = warehouse.read(clinical.FACT_DAILY_ICU)
    assert collect_sorted_rows(
        daily_icu_df, "date_sk", "total_input_ml", "total_output_ml"
    ) == [(20050302, 150, 30)]
    journeys_df = warehouse.read(clinical.FACT_ICU_JOURNEY)
    assert collect_sorted_rows(
        journeys_df, "vent_duration_hours", "time_to_antibiotic_hours"
    ) == [(5, 26)]
    assert collect_sorted_rows(warehouse.read(clinical.FACT_LAB_EVENT), "flag") == [
        ("abnormal",)
    ]
    caregivers_df = warehouse.read(dimensions.DIM_CAREGIVER).filter("caregiver_id = 40")
    assert collect_sorted_rows(caregivers_df, "label", "valid_from") == [
        ("Nurse", at("04-01").date())
    ]

    run("report", "mortality_rate", warehouse.root, "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == [(2005, "0389", "FEVER", 1, 1, 1.0)]

    statement = "SELECT gender FROM fact_lab_event JOIN dim_patient USING (patient_sk)"
    run("sql", warehouse.root, statement)
    assert "|Female|" in capsys.readouterr().out
    run("publish", warehouse.root, tmp_path / "export")
    assert spark.read.parquet(str(tmp_path / "export" / "fact_lab_event")).count() == 1

    run("compact", "fact_lab_event", warehouse.root)
    run("status", warehouse.root)
    assert "COMPACT" in capsys.readouterr().out
    run("unused", warehouse.root)
    for unused_dir in capsys.readouterr().out.split():
        assert spark.read.parquet(unused_dir).isEmpty()


def test_nightly_applies_run_time_and_calendar_options(spark, warehouse, tmp_path):
    days = ("2150-03-01", "2150-03-02")
    events = [
        dict(feed="output", icu_stay_id=1, event_time=at(d), store_time=at(d))
        for d in days
    ]
    source_dir = write_sources(
        tmp_path / "sources", patients=[{}], icu_stays=[{}], icu_events=events
    )
    register_patients(warehouse, Sources(spark, source_dir))
    options = ("--at=2150-03-02 02:00", "--calendar=2100-01-01/2199-12-31")
    run("nightly", source_dir, warehouse.root, *options)
    assert collect_sorted_rows(warehouse.read(clinical.FACT_DAILY_ICU), "date_sk") == [
        (21500301,)
    ]


def test_report_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("report", "icu_usage", tmp_path / "mistyped")


def test_mortality_report_rejects_classic_warehouse(warehouse):
    resolve_settings(warehouse, CLASSIC, default=CLASSIC)
    with pytest.raises(SystemExit, match="under the corrected rules"):
        run("report", "mortality_rate", warehouse.root)


def test_ingest_prints_quarantine_summary(warehouse, tmp_path, capsys):
    delivery_dir = tmp_path / "deliveries" / "2005-01-01"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "CAREGIVERS.csv").write_text("HEADER\n1,1,Nurse,\n2,,Nurse,\n")
    run("ingest", delivery_dir.parent, warehouse.root)
    assert "|CAREGIVERS.csv|required|1 " in capsys.readouterr().out


def test_stream_processes_all_available_input(warehouse, awkward_dir):
    run(
        "stream",
        "icu_milestones",
        awkward_dir,
        warehouse.root,
        "--set=state_partitions=3",
    )
    assert len(list(Path(warehouse.root).glob("checkpoints/*/state/0/[0-9]*"))) == 3
    assert_matches_spec(
        warehouse.read(MILESTONES), "stream_icu_milestones", awkward_dir
    )


def test_query_parameters_are_cast_to_type_of_default(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "result"
    run(
        "query",
        "stage_transfers",
        awkward_dir,
        "--set=first_run=1990-01-01",
        "--output",
        output_dir,
    )
    assert set(collect_sorted_rows(spark.read.parquet(str(output_dir)), "run_no")) == {
        (2,)
    }
    with pytest.raises(SystemExit, match="no parameter 'spark'"):
        run("query", "stage_transfers", awkward_dir, "--set=spark=1")


def test_lists_every_query_with_summary(capsys):
    run("queries")
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == discover_queries().keys()
    assert all(summary.endswith(".") for summary in summaries.values())
