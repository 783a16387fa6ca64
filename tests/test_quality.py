from __future__ import annotations

from caremart.quality.columns import check_source_columns
from caremart.quality.foreign_keys import ORPHAN_ROWS, audit_foreign_keys
from caremart.quality.keys import check_source_keys
from caremart.sources.layouts import TABLES, TEXT
from caremart.sources.tables import Sources
from tests.support import collect_sorted_rows, fetch_duckdb_rows, write_sources


def test_orphan_rows_are_stored_with_violated_foreign_key(
    either_session, warehouse, tmp_path
):
    # The code with a carriage return is synthetic test data.
    codes = ("v30 \r", "030", None)
    source_dir = write_sources(
        tmp_path / "sources",
        patients=[{"subject_id": 1}],
        admissions=[{"hadm_id": 1}],
        d_icd_diagnoses=[{"icd9_code": "V30"}, {"icd9_code": "30"}],
        diagnoses_icd=[{"icd9_code": code} for code in codes],
        icu_events=[{"feed": "output", "subject_id": 0}] * 7
        + [{"feed": "input_cv", "item_id": 9}],
    )
    counts_df = audit_foreign_keys(Sources(either_session, source_dir), warehouse)
    assert collect_sorted_rows(counts_df.filter("orphan_rows > 0")) == [
        ("diagnoses_icd", "icd9_code", "d_icd_diagnoses", 2, 1, 1),
        ("output", "subject_id", "patients", 7, 7, 1),
    ]
    assert collect_sorted_rows(warehouse.read(ORPHAN_ROWS)) == [
        ("diagnoses_icd", "icd9_code", "d_icd_diagnoses", "030", 2),
        *(("output", "subject_id", "patients", "0", row_id) for row_id in range(1, 8)),
    ]


def test_duplicate_source_keys_are_counted_within_their_scope(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        patients=[{"subject_id": key} for key in (1, 1, 1, 2, 2, 3)],
        icu_events=[
            {"feed": feed, "row_id": 1} for feed in ("output", "procedure", "procedure")
        ],
    )
    assert collect_sorted_rows(
        check_source_keys(spark, source_dir).filter("repeated_keys > 0")
    ) == [
        ("icu_events", "feed,row_id", 1, 2),
        ("patients", "subject_id", 2, 5),
    ]


def test_column_profiles_match_reference_counts(spark, tmp_path):
    genders = ("F", None, "", "é" * 5, "é" * 6)
    source_dir = write_sources(
        tmp_path, patients=[{"gender": gender} for gender in genders]
    )
    expected = []
    for name, layout in TABLES.items():
        rows = fetch_duckdb_rows(f"SELECT * FROM {name}", source_dir)
        for position, field in enumerate(layout.fields):
            values = [row[position] for row in rows if row[position] is not None]
            lengths = [len(value) for value in values] if field.type == TEXT else []
            null_count = len(rows) - len(values)
            too_long_count = sum(length > field.width for length in lengths)
            counts = (
                len(rows),
                null_count,
                null_count * field.required,
                too_long_count,
            )
            expected.append((name, field.name, *counts, max(lengths, default=None)))
    assert ("patients", "gender", 5, 1, 1, 1, 6) in expected
    assert collect_sorted_rows(check_source_columns(spark, source_dir)) == sorted(
        expected
    )
