"""Reports on admissions and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.domain.admissions import (
    ADMISSION_ORDER,
    MINUTES_PER_DAY,
    died_in_hospital,
)
from caremart.domain.diagnoses import filter_known_diagnoses
from caremart.functions import alias_columns
from caremart.functions.text import diagnosis_code, folded, is_abnormal
from caremart.functions.times import (
    hours_between,
    is_weekend,
    minutes_between,
    year_from_key,
)
from caremart.operators.ordered import (
    lead_value,
    lag_value,
    running_sum,
    with_window_columns,
)
from caremart.operators.relational import get_latest_rows
from caremart.reports.marts import LiveMarts
from caremart.scratch import materialize
from caremart.sources.tables import Sources


def admissions_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of admission measures by year, type, insurance and weekday or weekend.

    Rolled-up dimensions are labeled 'all'. Distinct patient counts are exact.
    """
    dimensions = {
        "admit_year": F.expr("string(year(date(admit_time)))"),
        "admission_type": folded("admission_type"),
        "insurance": folded("insurance"),
        "day_kind": F.when(is_weekend("admit_time"), "WEEKEND").otherwise("WEEKDAY"),
    }
    values = {
        "died": died_in_hospital(),
        "minutes": minutes_between("admit_time", "disch_time"),
    }
    measures = alias_columns(
        admission_count="count(*)",
        patient_count="count(DISTINCT subject_id)",
        death_count="count_if(died)",
        mean_stay_days=f"avg(minutes) / {MINUTES_PER_DAY}",
    )
    admissions = (
        Sources(spark, source_dir).read("admissions").withColumns(dimensions | values)
    )
    return admissions.cube(*dimensions).agg(*measures).fillna("all", list(dimensions))


def top_readmission_diagnoses(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return each year's top diagnoses, ranked by 30-day readmission count."""
    sources = Sources(spark, source_dir)
    known_diagnoses = filter_known_diagnoses(
        sources.read("diagnoses_icd"), sources.read("d_icd_diagnoses")
    )
    codes = known_diagnoses.selectExpr(
        "hadm_id AS admission_id", "icd9_code"
    ).distinct()
    measures = {
        "admission_count": "count(*)",
        "readmission_count": "count_if(is_readmission_30_days)",
        "readmission_rate": "avg(int(is_readmission_30_days))",
    }
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("readmission_count"), "icd9_code"
    )
    return (
        LiveMarts(sources)
        .fact_admissions()
        .join(codes, "admission_id")
        .groupBy(*alias_columns(year=year_from_key("admit_date_sk")), "icd9_code")
        .agg(*alias_columns(**measures))
        .filter("readmission_count > 0")
        .select(
            "year",
            F.row_number().over(rank_window).alias("rank"),
            "icd9_code",
            *measures,
        )
        .filter(F.col("rank") <= top)
    )


def insurance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's SCD Type 2 insurance history, which the patient dimension overwrites.

    A validity period starts at each admission whose insurance differs from the previous one.
    Admissions with the same patient and timestamp are deduplicated, keeping the highest `row_id`.
    """
    admissions = (
        Sources(spark, source_dir)
        .read("admissions")
        .select(
            *ADMISSION_ORDER,
            *alias_columns(patient_id="subject_id", insurance=folded("insurance")),
        )
    )
    versioned_admissions = with_window_columns(
        materialize(
            get_latest_rows(admissions, ["patient_id", "admit_time"], ["row_id"])
        ),
        ["patient_id"],
        ["admit_time"],
        {
            "insurance_before": lag_value("insurance"),
            "next_time": lead_value("admit_time"),
        },
        {"version_no": running_sum("int(insurance IS DISTINCT FROM insurance_before)")},
    )
    period_keys = [
        "patient_id",
        *alias_columns(version_no="int(version_no)"),
        "insurance",
    ]
    measures = alias_columns(
        valid_from="min(admit_time)",
        valid_to="max_by(next_time, admit_time)",
        is_current="max_by(next_time, admit_time) IS NULL",
        admission_count="count(*)",
    )
    return versioned_admissions.groupBy(*period_keys).agg(*measures)


def patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize admissions, ICU use, bed requests, diagnoses and lab results for each patient.

    Each table is pre-aggregated to one row per patient, so the joins share the same partitioning
    and the placeholder patient causes no skew in them.
    """
    sources = Sources(spark, source_dir)

    def read_with_patient_id(table: str) -> DataFrame:
        return sources.read(table).withColumnRenamed("subject_id", "patient_id")

    distinct_codes = F.sort_array(F.collect_set(diagnosis_code("icd9_code")))
    measures_by_table = {
        "admissions": alias_columns(
            admission_count="count(*)",
            first_admit_time="min(admit_time)",
            last_disch_time="max(disch_time)",
        ),
        "icu_stays": alias_columns(
            icu_stay_count="count(*)",
            icu_hours=F.sum(hours_between("in_time", "out_time")),
        ),
        "callout": alias_columns(callout_count="count(*)"),
        "diagnoses_icd": alias_columns(diagnosis_codes=distinct_codes),
        "lab_events": alias_columns(
            lab_count="count(*)", abnormal_lab_count=F.count_if(is_abnormal("flag"))
        ),
    }
    summary = read_with_patient_id("patients").select("patient_id")
    for table, measures in measures_by_table.items():
        totals = read_with_patient_id(table).groupBy("patient_id").agg(*measures)
        summary = summary.join(totals, "patient_id", "left")
    return summary.fillna(0).withColumn(
        "diagnosis_codes", F.coalesce("diagnosis_codes", F.array())
    )
