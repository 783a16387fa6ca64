"""ICU time series: fluid balance, infusions, ventilation and daily census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.domain.fluids import daily_fluids
from caremart.domain.treatments import VENTILATION, filter_treatment_events
from caremart.functions import alias_columns
from caremart.functions.text import care_unit
from caremart.functions.times import (
    DayRange,
    elapsed_hours,
    previous_instant,
    start_of_day,
)
from caremart.operators.intervals import Intervals
from caremart.settings import CALENDAR
from caremart.sources.tables import Sources


def cumulative_fluid_balance(
    spark: SparkSession, source_dir: str, days: DayRange = CALENDAR
) -> DataFrame:
    """Return the daily, cumulative and rolling three-day fluid balance for each known ICU stay.

    Gaps between charted days are filled with zeros. Events are pre-aggregated by day, so each
    window partition has at most one row per day.
    """
    sources = Sources(spark, source_dir)
    events = sources.read("icu_events").filter(days.holds("event_time"))
    stay_window = Window.partitionBy("icu_stay_id")
    next_event_date = F.lead("event_date").over(stay_window.orderBy("event_date"))
    balances = (
        daily_fluids(events, sources.read("d_items"), ["icu_stay_id"])
        .withColumn(
            "last_day", F.coalesce(F.date_sub(next_event_date, 1), "event_date")
        )
        .join(sources.read("icu_stays"), "icu_stay_id", "left_semi")
        .withColumn("balance_date", F.explode(F.sequence("event_date", "last_day")))
        .selectExpr(
            "icu_stay_id",
            "balance_date",
            "if(balance_date = event_date, event_count, 0) AS event_count",
            "if(balance_date = event_date, net_fluid_ml, 0) AS net_ml",
        )
    )

    def sum_net_fluid(frame_start: int) -> Column:
        return F.sum("net_ml").over(
            stay_window.orderBy("balance_date").rowsBetween(frame_start, 0)
        )

    totals = alias_columns(
        cumulative_net_ml=sum_net_fluid(Window.unboundedPreceding),
        three_day_net_ml=sum_net_fluid(-2),
    )
    return balances.select("*", *totals)


def infusion_volume_by_day(
    spark: SparkSession, source_dir: str, days: DayRange = CALENDAR
) -> DataFrame:
    """Return the infused volume per ICU stay and day, prorating each infusion over its duration.

    If the end time is null or not after the start, the full volume is assigned to the start date.
    """
    has_duration = F.expr("end_time > event_time")
    inclusive_end = F.when(has_duration, previous_instant("end_time")).otherwise(
        F.col("event_time")
    )
    first_day = F.greatest(F.expr("date(event_time)"), F.lit(days.first))
    last_day = F.least(inclusive_end.cast("date"), F.lit(days.last))
    clipped_bounds = {
        "began": F.greatest("event_time", start_of_day("infusion_date")),
        "ended": F.least("end_time", start_of_day("infusion_date + 1")),
    }
    daily_fraction = elapsed_hours("began", "ended") / elapsed_hours(
        "event_time", "end_time"
    )
    return (
        Sources(spark, source_dir)
        .read("input_mv")
        .dropna(subset=["icu_stay_id", "event_time", "amount"])
        .filter(first_day <= last_day)
        .withColumn("infusion_date", F.explode(F.sequence(first_day, last_day)))
        .withColumns(clipped_bounds)
        .withColumn("part", F.when(has_duration, daily_fraction).otherwise(1.0))
        .groupBy("icu_stay_id", "infusion_date")
        .agg(*alias_columns(infusion_count="count(*)", volume="sum(amount * part)"))
    )


def ventilation_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge overlapping or adjacent ventilation records into episodes, with the gap before each."""
    sources = Sources(spark, source_dir)
    ventilation_events = (
        filter_treatment_events(
            sources.read("icu_events"), sources.read("d_items"), VENTILATION
        )
        .filter("icu_stay_id IS NOT NULL AND end_time > event_time")
        .select("icu_stay_id", "event_time", "end_time", "row_id")
    )
    measures = alias_columns(
        start_time="min(event_time)",
        end_time="max(end_time)",
        record_count="count(*)",
        duration_hours=elapsed_hours("min(event_time)", "max(end_time)"),
        pause_hours=elapsed_hours("max(previous_end)", "min(event_time)"),
    )
    return (
        Intervals(
            ventilation_events,
            ["icu_stay_id"],
            "event_time",
            "end_time",
            ids=["row_id"],
        )
        .islands(join_touching=True)
        .groupBy("icu_stay_id", *alias_columns(episode_no="int(island_no)"))
        .agg(*measures)
    )


def icu_daily_census(
    spark: SparkSession, source_dir: str, days: DayRange = CALENDAR
) -> DataFrame:
    """Return the midnight census, entries and exits for each care unit and day.

    Each stay produces a fixed number of delta rows, regardless of its length. The census is their
    running sum, over a window with one row per day. Stays with no `out_time` are counted
    separately.
    """
    start_date = F.lit(days.first)
    end_date = F.lit(days.last)

    def next_census_date(time_col: str) -> Column:
        return F.greatest(previous_instant(time_col).cast("date") + 1, start_date)

    stays = (
        Sources(spark, source_dir)
        .read("icu_stays")
        .filter("out_time IS NULL OR out_time >= in_time")
        .withColumn("care_unit", care_unit("first_care_unit"))
    )
    deltas = stays.withColumns(
        {
            "first_counted": next_census_date("in_time"),
            "first_absent": next_census_date("out_time"),
        }
    ).selectExpr(
        "care_unit",
        """stack(4,
            first_counted, if(out_time IS NULL, 'unclosed_stays', 'midnight_census'), 1,
            first_absent, 'midnight_census', if(out_time IS NULL, 0, -1),
            date(in_time), 'entries', 1,
            date(out_time), 'exits', 1
        ) AS (census_date, counter, step)""",
    )
    units = stays.select("care_unit").distinct()
    date_spine = units.withColumn(
        "census_date", F.explode(F.sequence(start_date, end_date))
    )
    cumulative_cols = ("midnight_census", "unclosed_stays")
    daily_cols = ("entries", "exits")
    sum_exprs = {
        name: f"sum(if(counter = '{name}', step, 0))"
        for name in (*cumulative_cols, *daily_cols)
    }
    cumulative_window = Window.partitionBy("care_unit").orderBy("census_date")
    return (
        deltas.filter(F.col("census_date").between(start_date, end_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("care_unit", "census_date")
        .agg(*alias_columns(**sum_exprs))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in cumulative_cols}
        )
    )
