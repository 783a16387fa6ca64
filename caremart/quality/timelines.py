"""Consistency checks of timestamps and patient IDs against the parent admission or ICU stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.domain.admissions import overlaps_next, with_next_admission
from caremart.functions import Expression, as_column
from caremart.operators.relational import union_all
from caremart.sources.tables import Sources


def check_timelines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check timestamps and patient IDs against the parent admission or ICU stay.

    Returns one row per rule violation. Null timestamps and missing parents are not violations.
    """
    sources = Sources(spark, source_dir)
    admissions = sources.lookup("admissions", "hadm_id", "admit_time", "disch_time")
    stays = sources.lookup(
        "icu_stays", "icu_stay_id", "in_time", "out_time", "subject_id AS owner"
    )

    admission_violations = _find_rule_violations(
        with_next_admission(sources.read("admissions")),
        F.lit("admissions"),
        ends_before_start="disch_time < admit_time",
        overlaps_next=overlaps_next(),
    )
    stay_and_transfer_violations = (
        _find_rule_violations(
            admissions.join(sources.read(table), "hadm_id", how="left"),
            F.lit(table),
            ends_before_start="out_time < in_time",
            outside_admission="in_time < admit_time OR in_time > disch_time",
        )
        for table in ("icu_stays", "transfers")
    )
    event_violations = _find_rule_violations(
        stays.join(sources.read("icu_events"), "icu_stay_id", how="left"),
        F.col("feed"),
        ends_before_start="end_time < event_time",
        outside_stay="event_time < in_time OR event_time > out_time",
        other_patient="subject_id != owner",
    )
    return union_all(
        [admission_violations, *stay_and_transfer_violations, event_violations]
    )


def _find_rule_violations(
    rows: DataFrame, source: Column, **rules: Expression
) -> DataFrame:
    violations = F.array(
        *(F.when(as_column(condition), rule) for rule, condition in rules.items())
    )
    return rows.select(
        source.alias("source"),
        "row_id",
        F.explode(violations).alias("rule"),
        "subject_id",
    ).filter("rule IS NOT NULL")
