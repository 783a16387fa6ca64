"""Ward care units, occupancy intervals and bed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.text import folded
from caremart.functions.times import date_key, duration_decimal, minutes_between
from caremart.settings import SEVERE_BED_WAIT_MINUTES

_MINUTES_PER_HOUR = 60


def get_latest_ward_care_units(transfers: DataFrame, icu_stays: DataFrame) -> DataFrame:
    """Return the latest `care_unit` for each `ward_id`, breaking ties by ascending unit name."""

    def unpivot_wards(df: DataFrame, first_row: str, second_row: str) -> DataFrame:
        return df.selectExpr(
            f"stack(2, {first_row}, {second_row}) AS (ward_id, unit, seen)"
        )

    end = "coalesce(out_time, in_time)"
    transfer_units = unpivot_wards(
        transfers,
        f"curr_ward_id, curr_careunit, {end}",
        f"prev_ward_id, prev_careunit, {end}",
    )
    stay_units = unpivot_wards(
        icu_stays,
        "first_ward_id, first_care_unit, in_time",
        f"last_ward_id, last_care_unit, {end}",
    )
    latest_first = Window.partitionBy("ward_id").orderBy(
        F.desc_nulls_last("seen"), "care_unit"
    )
    return (
        transfer_units.unionByName(stay_units)
        .withColumn("care_unit", F.trim("unit"))
        .filter("ward_id IS NOT NULL AND care_unit != ''")
        .groupBy("ward_id", "care_unit")
        .agg(*alias_columns(seen="max(seen)"))
        .withColumn("recency", F.row_number().over(latest_first))
        .filter("recency = 1")
        .select("ward_id", "care_unit")
    )


def get_ward_intervals(transfers: DataFrame) -> DataFrame:
    """Return each admission's distinct ward intervals that have a positive duration."""
    return (
        transfers.filter("curr_ward_id IS NOT NULL AND out_time > in_time")
        .selectExpr("hadm_id", "curr_ward_id AS ward_id", "in_time", "out_time")
        .distinct()
    )


def compute_bed_request_measures(callouts: DataFrame) -> DataFrame:
    """Add keys, acknowledgement and placement delays, and related flags to each bed request."""
    measures = alias_columns(
        callout_sk="row_id",
        admission_id="hadm_id",
        create_date_sk=date_key("create_time"),
        admin_acknowledge_delay_minutes=minutes_between(
            "create_time", "acknowledge_time"
        ),
        bed_placement_delay_hours=duration_decimal("wait_minutes", _MINUTES_PER_HOUR),
        is_unacknowledged_flag=folded("acknowledge_status").eqNullSafe(
            "UNACKNOWLEDGED"
        ),
        is_severe_bed_block_flag=f"(wait_minutes > {SEVERE_BED_WAIT_MINUTES}) IS TRUE",
    )
    waits = callouts.withColumn(
        "wait_minutes", minutes_between("create_time", "outcome_time")
    )
    return waits.select("*", *measures)
