"""ICU fluid intake, output and balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.text import folded, contains_ignore_case
from caremart.functions.times import date_key, days_between, start_of_day
from caremart.operators.lookup import Lookup
from caremart.settings import Settings

# The column that holds each feed's volume.
VOLUME_COLUMNS = {"input_cv": "amount", "input_mv": "total_amount", "output": "value"}

_INPUT = "feed != 'output'"
_OUTPUT = "feed = 'output'"

# Maps each measure to its feed filter and the keyword that the item category must contain. A
# category may match several buckets.
BUCKETS = {
    "fluid_input_ml": (_INPUT, "intake"),
    "blood_input_ml": (_INPUT, "blood"),
    "urine_output_ml": (_OUTPUT, "urine"),
    "drain_output_ml": (_OUTPUT, "drain"),
}


def filter_fluid_events(events: DataFrame) -> DataFrame:
    """Keep fluid events with a stay ID and timestamp, adding `event_date` and `volume`."""
    cases = " ".join(
        f"WHEN '{feed}' THEN {column}" for feed, column in VOLUME_COLUMNS.items()
    )
    return (
        events.filter(F.col("feed").isin(*VOLUME_COLUMNS))
        .filter("icu_stay_id IS NOT NULL AND event_time IS NOT NULL")
        .selectExpr(
            "*",
            "date(event_time) AS event_date",
            f"coalesce(CASE feed {cases} END, 0) AS volume",
        )
    )


def daily_fluids(events: DataFrame, items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `event_count`, bucket volumes, totals and net balance by key and `event_date`."""
    grouped = _categorize_fluid_events(events, items).groupBy(*keys, "event_date")
    return _with_totals(
        grouped.agg(*alias_columns(event_count="count(*)"), *_bucket_sums())
    )


def multiplied_daily_fluids(
    events: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the classic daily totals, including the fan-out between input and output groups.

    A group is a feed and category. Each input group counts once per output group and vice versa.
    Scaling the sums by the other side's group count reproduces this without a join.
    """
    scaled_sums = {
        name: f"sum({name}) * greatest(count_if(NOT {feed_filter}), 1)"
        for name, (feed_filter, _) in BUCKETS.items()
    }
    return _with_totals(
        _categorize_fluid_events(events, items)
        .groupBy(*keys, "event_date", "feed", "category")
        .agg(*_bucket_sums())
        .groupBy(*keys, "event_date")
        .agg(*alias_columns(**scaled_sums))
    )


def aggregate_daily_fluids(
    events: DataFrame,
    items: DataFrame,
    stays: DataFrame,
    patients: Lookup,
    settings: Settings,
) -> DataFrame:
    """Aggregate fluid totals per known patient and stay for each calendar day that has events.

    Events are aggregated before the patient and stay lookups. The patient comes from the event,
    even if its stay references a different one.
    """
    aggregate = daily_fluids if settings.corrected else multiplied_daily_fluids
    events = events.filter(settings.calendar.holds("event_time"))
    stay_times = Lookup.counted(stays.select("icu_stay_id", "in_time", "out_time"))
    join_options = {
        "spread_by": ["subject_id", "icu_stay_id", "event_date"],
        "origin": events,
    }
    daily = aggregate(events, items, ["subject_id", "icu_stay_id"])
    daily = patients.join(daily, "subject_id", **join_options)
    daily = stay_times.join(daily, "icu_stay_id", **join_options)
    return daily.withColumns(
        {"date_sk": date_key("event_date"), "los_icu_day": _day_of_stay()}
    )


def _day_of_stay() -> Column:
    """Return days from ICU admission to `event_date`; null if that day starts outside the stay."""
    day_start = start_of_day("event_date")
    is_within_stay = day_start.between(
        F.col("in_time"), F.coalesce("out_time", day_start)
    )
    return F.when(is_within_stay, days_between("in_time", "event_date"))


def _categorize_fluid_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Join fluid events to their category. Keywords are matched once per item, not per event."""
    flags = {
        f"is_{word}": contains_ignore_case("category", word)
        for _, word in BUCKETS.values()
    }
    categories = items.select(
        "item_id", *alias_columns(**flags, category=folded("category"))
    )
    return Lookup.counted(categories).join(
        filter_fluid_events(events), "item_id", how="left"
    )


def _bucket_sums() -> list[Column]:
    return [
        F.expr(f"sum(if({feed_filter} AND is_{word}, volume, 0)) AS {name}")
        for name, (feed_filter, word) in BUCKETS.items()
    ]


def _with_totals(daily: DataFrame) -> DataFrame:
    intake = "(fluid_input_ml + blood_input_ml)"
    output = "(urine_output_ml + drain_output_ml)"
    totals = alias_columns(
        total_input_ml=intake,
        total_output_ml=output,
        net_fluid_ml=f"{intake} - {output}",
    )
    return daily.select("*", *totals)
