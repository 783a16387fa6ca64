from __future__ import annotations

from datetime import date

from caremart.operators.merge import (
    END_OF_TIME,
    MergeRule,
    merge,
    merge_changes,
    compute_scd2_changes,
)
from tests.support import at, create_df, collect_sorted_rows

TARGET_SCHEMA = "sk int, id int, status string, note string, fixed string"
SOURCE_SCHEMA = "id int, status string, note string, fixed string"
MERGE_RULE = MergeRule(["id"], updated=["status", "note"], compared=["status"])

SCD2_SCHEMA = (
    "sk int, id int, role string, valid_from date, valid_to date, is_current boolean"
)
JANUARY, JUNE = date(2005, 1, 1), date(2005, 6, 1)


def test_merge_upserts_new_and_changed_rows_without_deleting(spark):
    target_df = create_df(
        spark, TARGET_SCHEMA, *((10 + n, n, "open", "old", "a") for n in (1, 2, 3))
    )
    source_df = create_df(
        spark,
        SOURCE_SCHEMA,
        (1, "done", None, "b"),
        (2, "OPEN ", "new", "b"),
        (4, None, "new", "b"),
    )
    assert collect_sorted_rows(
        merge(target_df, source_df, MERGE_RULE),
        "action",
        *target_df.columns,
        "old_status",
    ) == [
        ("INSERT", None, 4, None, "new", "b", None),
        ("KEEP", 12, 2, "open", "old", "a", "open"),
        ("KEEP", 13, 3, "open", "old", "a", "open"),
        ("UPDATE", 11, 1, "done", None, "a", "open"),
    ]
    assert collect_sorted_rows(
        merge_changes(target_df, source_df, MERGE_RULE), "id"
    ) == [(1,), (4,)]


def test_merge_without_compared_columns_overwrites_matches_even_with_null(spark):
    target_df = create_df(spark, TARGET_SCHEMA, (11, 1, "open", "old", "a"))
    source_df = create_df(spark, SOURCE_SCHEMA, (1, "open", None, "b"))
    merged_df = merge(target_df, source_df, MergeRule(["id"], updated=["note"]))
    assert collect_sorted_rows(merged_df, "action", "note", "fixed") == [
        ("UPDATE", None, "a")
    ]


def test_change_detection_treats_null_and_sentinel_as_equal(spark):
    schema = "id int, text string, number int, time timestamp_ntz"
    target_df = create_df(spark, schema, (1, None, None, None), (2, None, None, None))
    source_df = create_df(
        spark, schema, (1, " ", -1, at("1900-01-01")), (2, None, 0, None)
    )
    value_cols = ["text", "number", "time"]
    assert collect_sorted_rows(
        merge_changes(target_df, source_df, MergeRule(["id"], value_cols, value_cols)),
        "id",
    ) == [(2,)]


def test_string_keys_match_case_insensitively_and_preserve_target_value(spark):
    target_df = create_df(
        spark, "code string, title string", ("v30 ", "a"), ("04", "a")
    )
    source_df = create_df(spark, "code string, title string", ("V30", "b"), ("4", "b"))
    merged_df = merge(target_df, source_df, MergeRule(["code"], ["title"], ["title"]))
    assert collect_sorted_rows(merged_df, "code", "title") == [
        ("04", "a"),
        ("4", "b"),
        ("v30 ", "b"),
    ]


def test_scd2_change_expires_current_version_and_inserts_next_on_same_date(spark):
    target_df = create_df(
        spark,
        SCD2_SCHEMA,
        *((n, n, "Nurse", JANUARY, END_OF_TIME, True) for n in (1, 2)),
    )
    source_df = create_df(spark, "id int, role string", (1, "Doctor"), (3, "Nurse"))
    assert collect_sorted_rows(
        compute_scd2_changes(target_df, source_df, ["id"], ["role"], JUNE)
    ) == [
        (None, 1, "Doctor", JUNE, END_OF_TIME, True, "INSERT"),
        (None, 3, "Nurse", JUNE, END_OF_TIME, True, "INSERT"),
        (1, 1, "Nurse", JANUARY, JUNE, False, "UPDATE"),
    ]


def test_scd2_same_day_change_updates_version_in_place(spark):
    target_df = create_df(spark, SCD2_SCHEMA, (1, 1, "Nurse", JUNE, END_OF_TIME, True))
    source_df = create_df(spark, "id int, role string", (1, "Doctor"))
    assert collect_sorted_rows(
        compute_scd2_changes(target_df, source_df, ["id"], ["role"], JUNE)
    ) == [(1, 1, "Doctor", JUNE, END_OF_TIME, True, "UPDATE")]


def test_scd2_inserts_new_version_when_all_versions_are_expired(spark):
    target_df = create_df(
        spark, SCD2_SCHEMA, (1, 1, "Nurse", JANUARY, date(2005, 2, 1), False)
    )
    source_df = create_df(spark, "id int, role string", (1, "Nurse"))
    assert collect_sorted_rows(
        compute_scd2_changes(target_df, source_df, ["id"], ["role"], JUNE)
    ) == [(None, 1, "Nurse", JUNE, END_OF_TIME, True, "INSERT")]
