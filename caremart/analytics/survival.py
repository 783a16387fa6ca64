"""Post-discharge survival analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.domain.admissions import ADMISSION_ORDER, died_in_hospital
from caremart.functions import alias_columns
from caremart.functions.text import folded
from caremart.functions.times import days_between
from caremart.operators.incremental import get_high_water_mark
from caremart.sources.tables import Sources


def compute_survival_curves(
    subjects: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute Kaplan-Meier curves from each subject's `has_died` flag and death or censoring `day`.

    Subjects are pre-aggregated by day, so each window partition has at most one row per day.
    """
    day_window = Window.partitionBy(*group_cols).orderBy("day")
    reverse_day_window = Window.partitionBy(*group_cols).orderBy(F.desc("day"))
    return (
        subjects.groupBy(*group_cols, "day")
        .agg(
            *alias_columns(
                death_count="count_if(has_died)",
                censored_count="count_if(NOT has_died)",
            )
        )
        .withColumn(
            "at_risk",
            F.sum(F.expr("death_count + censored_count")).over(reverse_day_window),
        )
        .withColumn(
            "survival", F.product(F.expr("1 - death_count / at_risk")).over(day_window)
        )
        .select(
            *group_cols, "day", "at_risk", "death_count", "censored_count", "survival"
        )
    )


def survival_after_discharge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute survival curves from each patient's first discharge, by discharge location.

    Patients who died during that admission or before the discharge date are excluded. Survivors
    are censored at the latest death or discharge date in the source tables.
    """
    patients, admissions = map(
        Sources(spark, source_dir).read, ("patients", "admissions")
    )
    event_dates = patients.selectExpr("date(dod) AS day").union(
        admissions.selectExpr("date(disch_time)")
    )
    censor_date = F.lit(get_high_water_mark(event_dates, "day", None)).cast("date")

    discharge = F.struct(
        "disch_time", "discharge_location", died_in_hospital().alias("ended_in_death")
    )
    first_discharge = F.min_by(discharge, F.struct(*ADMISSION_ORDER)).alias("first")
    cohort = (
        admissions.groupBy("subject_id")
        .agg(first_discharge)
        .join(patients, "subject_id")
        .select(
            "first.*",
            "dod",
            F.coalesce(F.col("dod").cast("date"), censor_date).alias("last_seen"),
        )
        .filter("NOT ended_in_death")
        .select(
            folded("discharge_location").alias("discharge_location"),
            *alias_columns(
                day=days_between("disch_time", "last_seen"), has_died="dod IS NOT NULL"
            ),
        )
    )
    return compute_survival_curves(cohort.filter("day >= 0"), ["discharge_location"])
