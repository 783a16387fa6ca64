"""Tests for CSV parsing and delivery ingestion. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from caremart.plans.ingest import (
    define_delivery_table,
    ingest_deliveries,
    read_quarantine,
)
from caremart.plans.refresh import refresh_from_dump
from caremart.sources.csv_files import (
    CsvFormat,
    load_csv_folder,
    read_csv,
    define_source_table,
)
from caremart.sources.delivered_files import read_delivered_lines
from caremart.sources.deliveries import validate_records, filter_valid
from caremart.sources.dump import DUMP_FILES
from caremart.sources.layouts import CAREGIVERS, CSV_LINES, LAB_RESULTS, SERVICES
from caremart.storage.warehouse import Warehouse
from tests.support import (
    at,
    build_csv_lines,
    get_physical_plan,
    collect_sorted_rows,
    source,
)

DAY = date(2005, 1, 1)


def validate_csv_lines(spark, layout, *lines: str):
    lines_df = source(
        spark, "csv_lines", *build_csv_lines(layout.file_name, DAY, *lines)
    )
    return validate_records(lines_df, layout)


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def session_with_block_size(spark, block_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


def test_fields_are_unquoted_but_not_trimmed(spark):
    lines = ('1,007," a,""b""",c\\ \r', '"2",-3,"",\r', "3,4,é,in\rside")
    assert collect_sorted_rows(
        filter_valid(validate_csv_lines(spark, CAREGIVERS, *lines)), *CAREGIVERS.columns
    ) == [
        (1, 7, ' a,"b"', "c\\ "),
        (2, -3, None, None),
        (3, 4, "é", "in\rside"),
    ]


def test_validation_reports_first_failed_check_and_leftmost_column(strained):
    expected_errors = {
        "1,2,,3,2005-04-03 02:30:00,a,1.5,u,f": (None, None),
        "": ("shape", None),
        "1,2,,3,,,,": ("shape", None),
        "1,2,,3,,,,,,": ("shape", None),
        '1,2,,3,,"open,,,': ("shape", None),
        '1,2,,3,,a"b,,,': ("shape", None),
        '1,2,,3,,"a"b,,,': ("shape", None),
        ",x,,y,,,,,": ("type", "patient_id"),
        "9223372036854775808,2,,3,,,,,": ("type", "row_id"),
        "1, 2,,3,,,,,": ("type", "patient_id"),
        "1,2,,3,2005-02-30 00:00:00,,,,": ("type", "chart_time"),
        "1,2,,3,2005-02-03,,,,": ("type", "chart_time"),
        "1,2,,3,2005-02-03 23:59:60,,,,": ("type", "chart_time"),
        "1,2,,3,,,NaN,,": ("type", "value_num"),
        "1,2,,3,,,1e999,,": ("type", "value_num"),
        f'1,"",,,,{"w" * 201},,,': ("required", "patient_id"),
        f"1,2,,3,,{'é' * 200},,{' ' * 21},{'w' * 21}": ("width", "value_uom"),
        '1,2,,3,,"' + 'a"",' * 100_000 + '",,,': ("width", "value"),
    }
    actual = collect_sorted_rows(
        validate_csv_lines(strained, LAB_RESULTS, *expected_errors),
        "line",
        "reason",
        "column_name",
    )
    assert {
        line: (reason, column) for line, reason, column in actual
    } == expected_errors


def test_lines_are_split_only_once(spark, awkward_dir):
    lines_df = spark.read.parquet(f"{awkward_dir}/csv_lines.parquet")
    assert (
        get_physical_plan(filter_valid(validate_records(lines_df, SERVICES))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_ingest_is_idempotent_for_valid_and_quarantined_records(spark, warehouse):
    lines_df = source(
        spark,
        "csv_lines",
        *build_csv_lines("CAREGIVERS.csv", DAY, "1,1,,", "1,1,,", "", "x"),
    )
    for _ in range(2):
        ingest_deliveries(warehouse, lines_df)
    assert collect_sorted_rows(
        warehouse.read(define_delivery_table(CAREGIVERS)), "line_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(read_quarantine(warehouse), "line_no", "line") == [
        (4, ""),
        (5, "x"),
    ]


def test_delivered_lines_are_numbered_across_file_splits(spark, tmp_path):
    large_file_lines = [f"{n},{'é' * (n % 7)}\r" for n in range(400)]
    files = {
        "2005-01-01/CAREGIVERS.csv": ["head", "", "a\rb"],
        "2005-01-01/SERVICES.csv/part 1": large_file_lines,
        "2005-01-01/SERVICES.csv/part 2": ["head"],
        "2005-02-01/CAREGIVERS.csv": ["head", "z"],
    }
    for name, lines in {**files, "notes.txt": ["no delivery"]}.items():
        write(tmp_path / name, "\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    lines = read_delivered_lines(
        Warehouse(session, str(tmp_path / "warehouse")), str(tmp_path)
    )
    expected = (
        (file_id, name.split("/")[1], date.fromisoformat(name[:10]), line_no, line)
        for file_id, (name, file_lines) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(file_lines, start=1)
    )
    assert dict(lines.dtypes) == CSV_LINES.columns
    by_line_id = {line_id: tuple(row) for line_id, *row in collect_sorted_rows(lines)}
    assert list(by_line_id.values()) == list(expected)


def test_backdated_added_and_archived_files_are_ingested_exactly_once(
    warehouse, tmp_path
):
    deliveries_dir = tmp_path / "deliveries"

    def write_and_ingest(name: str, row_id: int) -> list[int]:
        write(deliveries_dir / name, f"head\n{row_id},1,Nurse,\n")
        ingest_deliveries(
            warehouse, read_delivered_lines(warehouse, str(deliveries_dir))
        )
        return [
            key
            for (key,) in collect_sorted_rows(
                warehouse.read(define_delivery_table(CAREGIVERS)), "row_id"
            )
        ]

    assert write_and_ingest("2005-02-01/CAREGIVERS.csv/second", 1) == [1]
    assert write_and_ingest("2005-01-01/CAREGIVERS.csv", 2) == [1, 2]
    assert write_and_ingest("2005-02-01/CAREGIVERS.csv/first", 3) == [1, 2, 3]
    (deliveries_dir / "2005-01-01").rename(tmp_path / "archive")
    assert write_and_ingest("2005-03-01/CAREGIVERS.csv", 4) == [1, 2, 3, 4]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_columns_are_mapped_by_position_ignoring_header(strained, tmp_path, line_end):
    lines = ("f,e,d,c,b,a", '1,2,3,2005-04-03 02:30:00.25," a,""b""\\",', "")
    write(tmp_path / "SERVICES.csv", line_end.join(lines))
    assert collect_sorted_rows(
        read_csv(strained, str(tmp_path / "SERVICES.csv"), SERVICES)
    ) == [(1, 2, 3, at("04-03 02:30:00.25"), ' a,"b"\\', None)]


@pytest.mark.parametrize(
    "bad_line",
    [
        "x,2,,3,,,,,",
        "1,2,,3,,,,",
        "1,2,,3,,,,,,",
        '1,2,,3,,"a"b,,,',
        '1,2,,3,,a"b,,,',
        '1,2,,3,,,,,"open',
        "1,2,,3,,,NaN,,",
        "1,2,,3,,,1e999,,",
        "1,2,,3,2005,,,,",
        "",
    ],
)
def test_malformed_line_fails_only_its_own_source(warehouse, tmp_path, bad_line):
    write(tmp_path / "LAB_EVENTS.csv", f"head\n1,2,,3,,,,,\n{bad_line}\n")
    write(tmp_path / "SERVICES.csv", "head\n1,2,3,2005-01-01 00:00:00,,\n")
    with pytest.raises(SparkRuntimeException, match="Bad record in .*LAB_EVENTS.csv"):
        load_csv_folder(warehouse, str(tmp_path), [LAB_RESULTS, SERVICES])
    assert collect_sorted_rows(
        warehouse.status(), "table_name", "status", "affected_rows"
    ) == [
        ("source_lab_events", "FAILED", 0),
        ("source_services", "SUCCESS", 1),
    ]
    assert warehouse.read(define_source_table(LAB_RESULTS)).isEmpty()


def test_multiline_records_are_preserved_across_file_splits(spark, tmp_path):
    texts = ["a\nb", "\r\n", '"\n\n"', "plain", "1,2,\n3,4,x,y\r"]
    expected = [(n, n, texts[n % 5], texts[n % 4 + 1]) for n in range(60)]
    quoted = [
        ",".join('"' + str(v).replace('"', '""') + '"' for v in row) for row in expected
    ]
    write(tmp_path / "unix", "\n".join(['"two\nlines"', *quoted[:30]]))
    write(tmp_path / "windows", "\r\n".join(["head", *quoted[30:], ""]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    records_df = read_csv(session, str(tmp_path), CAREGIVERS, CsvFormat(multiline=True))
    assert collect_sorted_rows(records_df) == expected


@pytest.mark.parametrize("rest", ["", "3,3,,\n" * 5])
def test_unclosed_quote_leaves_existing_table_unchanged(warehouse, tmp_path, rest):
    def load_records(records: str) -> None:
        write(tmp_path / "CAREGIVERS.csv", f"head\n{records}")
        csv_format = CsvFormat(multiline=True, most_lines=3)
        load_csv_folder(warehouse, str(tmp_path), [CAREGIVERS], csv_format)

    load_records("1,1,,\n")
    with pytest.raises(SparkRuntimeException, match="Bad record"):
        load_records(f'2,2,,"open\n{rest}')
    assert collect_sorted_rows(warehouse.read(define_source_table(CAREGIVERS))) == [
        (1, 1, None, None)
    ]


def test_multiline_read_does_not_materialize_copy_of_input(spark, tmp_path):
    expected = [(n, n, f"{n}\n{n}", None) for n in range(20_000)]
    text = "head\n" + "".join(f'{n},{n},"{label}",\n' for n, _, label, _ in expected)
    write(tmp_path / "file", text)
    session = session_with_block_size(spark, 50_000)
    records_df = read_csv(
        session, str(tmp_path / "file"), CAREGIVERS, CsvFormat(multiline=True)
    )
    assert collect_sorted_rows(records_df) == expected
    files = [Path(urlparse(file).path) for file in records_df.inputFiles()]
    assert (
        sum(file.stat().st_size for file in files if file.name != "file")
        < len(text) / 50
    )


@pytest.mark.parametrize(
    ("block_bytes", "batch_rows"), [(19, 1), (97, 3), (1 << 27, 7)]
)
def test_records_are_independent_of_split_and_batch_boundaries(
    spark, tmp_path, block_bytes, batch_rows
):
    rng = Random(block_bytes)
    fragments = ["\n", "\r\n", '"', ",", "é", "a longer stretch of text"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(90)]
    records = [
        f'{n},{n},,"' + text.replace('"', '""') + '"' for n, text in enumerate(texts)
    ]
    header = '"' + "a long\n" * 20 + 'header"'
    write(tmp_path / "unix", "\n".join([header, *records[:20]]))
    write(tmp_path / "windows", "\r\n".join([header, *records[20:40], ""]))
    write(tmp_path / "empty", "")
    for n in range(40, 90, 10):
        gzipped = gzip.compress("\n".join([header, *records[n : n + 10]]).encode())
        (tmp_path / f"{n}.gz").write_bytes(gzipped)
    session = session_with_block_size(spark, block_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.maxPartitionNum", 4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    records_df = read_csv(session, str(tmp_path), CAREGIVERS, CsvFormat(multiline=True))
    assert collect_sorted_rows(records_df) == [
        (n, n, None, text) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("block_bytes", [12, 1000])
def test_max_lines_per_record_is_inclusive(spark, tmp_path, block_bytes):
    text = "\n".join(["line"] * 9)
    write(tmp_path / "file", f'head\n1,1,,"{text}"\n2,2,,\n')
    session = session_with_block_size(spark, block_bytes)

    def read_records(max_lines: int) -> list[tuple]:
        csv_format = CsvFormat(multiline=True, most_lines=max_lines)
        return collect_sorted_rows(
            read_csv(session, str(tmp_path), CAREGIVERS, csv_format)
        )

    assert read_records(9) == [(1, 1, None, text), (2, 2, None, None)]
    with pytest.raises(SparkRuntimeException, match="unclosed quote"):
        read_records(8)


def test_unclosed_quote_in_header_raises_instead_of_dropping_records(spark, tmp_path):
    write(tmp_path / "file", '"head\n' + "1,1,,\n" * 5)
    with pytest.raises(SparkRuntimeException, match="Bad record"):
        collect_sorted_rows(
            read_csv(spark, str(tmp_path), CAREGIVERS, CsvFormat(multiline=True))
        )


def test_raises_if_file_splits_change_between_passes(spark, tmp_path):
    write(tmp_path / "file", "head\n" + '1,1,,"a\nb"\n' * 9)
    session = session_with_block_size(spark, 50)
    records_df = read_csv(session, str(tmp_path), CAREGIVERS, CsvFormat(multiline=True))
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    with pytest.raises(SparkRuntimeException, match="other blocks"):
        collect_sorted_rows(records_df)


@pytest.mark.parametrize(("chosen", "stored"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_codec_is_set(
    spark, tmp_path, chosen, stored
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    write(tmp_path / "CAREGIVERS.csv", "head\n1,1,,\n")
    load_csv_folder(
        Warehouse(session, str(tmp_path / "warehouse")), str(tmp_path), [CAREGIVERS]
    )
    (file,) = tmp_path.glob("warehouse/source_caregivers/*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == stored


def test_parses_custom_timestamp_format(spark, tmp_path):
    write(tmp_path / "SERVICES.csv", "head\n1,2,3,31.01.2005 08:15,,\n")
    records_df = read_csv(
        spark, str(tmp_path), SERVICES, CsvFormat(time_format="dd.MM.yyyy HH:mm")
    )
    assert collect_sorted_rows(records_df, "transfer_time") == [(at("01-31 08:15"),)]


def test_constraint_violation_aborts_refresh_before_staging(warehouse, tmp_path):
    records = {"LAB_EVENTS.csv": ",,,,,,,,\n", "CAREGIVERS.csv": f"1,1,{'w' * 16},\n"}
    for name in (layout.file_name for layout in DUMP_FILES.values()):
        write(tmp_path / "dump" / name, f"head\n{records.get(name, '')}")
    with pytest.raises(SparkRuntimeException, match="required row_id"):
        refresh_from_dump(
            warehouse.spark, str(tmp_path / "dump"), warehouse.root, at("04-01")
        )
    assert (
        "width label" in warehouse.state(define_source_table(CAREGIVERS)).error_message
    )
    assert not [
        name for name in warehouse.control.table_names() if name.startswith("stage")
    ]


def test_dump_has_sixteen_files_with_expected_column_counts():
    assert {
        layout.file_name: len(layout.columns) for layout in DUMP_FILES.values()
    } == {
        "ADMISSIONS.csv": 18,
        "CALLOUT.csv": 24,
        "CAREGIVERS.csv": 4,
        "DIAGNOSES_ICD.csv": 5,
        "D_ICD_DIAGNOSES.csv": 4,
        "D_ITEMS.csv": 10,
        "D_LAB_ITEMS.csv": 6,
        "ICU_STAYS.csv": 12,
        "INPUT_EVENTS_CV.csv": 22,
        "INPUT_EVENTS_MV.csv": 31,
        "LAB_EVENTS.csv": 9,
        "OUTPUT_EVENTS.csv": 13,
        "PATIENTS.csv": 8,
        "PROCEDURE_EVENTS_MV.csv": 25,
        "SERVICES.csv": 6,
        "TRANSFERS.csv": 13,
    }
