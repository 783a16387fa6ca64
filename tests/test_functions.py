from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from caremart.functions import text, times
from caremart.functions.times import DayRange
from tests.support import at, create_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("start", "end", "minutes", "hours", "days"),
    [
        ("03-01 10:59", "03-01 11:01", 2, 1, 0),
        ("03-01 10:00", "03-01 10:59", 59, 0, 0),
        ("03-01 23:59", "03-02 00:01", 2, 1, 1),
        ("03-01 10:00:59.999999", "03-01 10:01", 1, 0, 0),
        ("03-02 00:01", "03-01 23:59", -2, -1, -1),
        ("1899-12-31 23:59:59.5", "1900-01-01 00:00", 1, 1, 1),
        ("04-03 01:30", "04-03 03:30", 120, 2, 0),
    ],
)
def test_time_differences_count_boundaries_crossed(
    strained, start, end, minutes, hours, days
):
    df = create_df(strained, "a timestamp_ntz, b timestamp_ntz", (at(start), at(end)))
    diff_funcs = (times.minutes_between, times.hours_between, times.days_between)
    assert collect_sorted_rows(
        df.select(*(diff_func("a", "b") for diff_func in diff_funcs))
    ) == [(minutes, hours, days)]


@pytest.mark.parametrize("per_unit", [24, 60, 1440])
def test_duration_decimal_rounds_half_away_from_zero(spark, per_unit):
    counts = range(-3000, 3000)
    durations_df = spark.range(-3000, 3000).select(
        times.duration_decimal("id", per_unit)
    )
    expected = (
        (Decimal(n) / per_unit).quantize(Decimal("0.01"), ROUND_HALF_UP) for n in counts
    )
    assert collect_sorted_rows(durations_df) == [(duration,) for duration in expected]


def test_date_keys_and_weekends(strained):
    df = create_df(
        strained, "t timestamp_ntz", (at("12-31 23:59:59"),), (at("01-03 00:00"),)
    )
    date_keys_df = df.select(times.date_key("t").alias("key"), times.is_weekend("t"))
    assert collect_sorted_rows(
        date_keys_df.withColumn("year", times.year_from_key("key"))
    ) == [
        (20050103, False, 2005),
        (20051231, True, 2005),
    ]
    assert times.key_to_date(times.date_to_key(date(2008, 2, 29))) == date(2008, 2, 29)


def test_date_range_includes_entire_end_date(spark):
    timestamps = (
        "02-28 23:59:59.999999",
        "03-01 00:00",
        "03-02 23:59:59.999999",
        "03-03 00:00",
    )
    df = create_df(spark, "t timestamp_ntz", (None,), *((at(ts),) for ts in timestamps))
    in_range_df = df.filter(DayRange(date(2005, 3, 1), date(2005, 3, 2)).holds("t"))
    assert collect_sorted_rows(in_range_df) == [
        (datetime(2005, 3, 1),),
        (at(timestamps[2]),),
    ]


def test_date_range_intersection_and_months():
    date_range = DayRange.fromisoformat("2008-12-20/2009-02-01")
    assert date_range.months() == {200812, 200901, 200902}
    assert (
        date_range & DayRange(date(2009, 1, 31), date.max)
    ).isoformat() == "2009-01-31/2009-02-01"
    assert not date_range & DayRange(date.min, date(2008, 12, 19))


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.strip_cr,
            {"4019\r": "4019", "40\r19\r": "4019", "40\r19": "40\r19", None: None},
        ),
        (text.diagnosis_code, {"v30 \r": "V30", " 04": " 04", "e8\r ": "E8\r"}),
        (text.folded, {"Émile  ": "ÉMILE", " a": " A", "a\t": "A\t"}),
        (text.care_unit, {" micu ": "MICU", "  ": ""}),
        (
            text.is_abnormal,
            {"Abnormal \r ": True, " abnormal": False, "x": False, None: False},
        ),
        (
            lambda name: text.contains_ignore_case(name, "Blood"),
            {"RED BLOOD": True, "b%d": False, None: None},
        ),
    ],
)
def test_text_normalization_and_matching(spark, function, cases):
    df = create_df(spark, "text string", *((value,) for value in cases))
    assert dict(collect_sorted_rows(df.select("text", function("text")))) == cases
