"""Dashboard queries over the marts, read from either a stored `Warehouse` or `LiveMarts`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.domain.diagnoses import with_normalized_codes
from caremart.functions import alias_columns
from caremart.functions.text import folded, is_abnormal
from caremart.functions.times import year_from_key
from caremart.operators.relational import union_all, with_share_of_total
from caremart.plans.clinical import FACT_DAILY_ICU, FACT_ICU_JOURNEY, FACT_LAB_EVENT
from caremart.plans.dimensions import (
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_LAB_ITEMS,
    DIM_PATIENT,
)
from caremart.plans.operational import (
    BRIDGE_DIAGNOSIS,
    FACT_ADMISSIONS,
    FACT_BED_COORDINATION,
)
from caremart.reports.marts import LiveMarts, Marts, require_last_admissions
from caremart.sources.tables import Sources


def abnormal_results(marts: Marts) -> DataFrame:
    """Compute the abnormal result rate per lab test and category, using current labels."""
    lab_items = marts.read(DIM_LAB_ITEMS)
    current_labels = lab_items.filter("is_current").select(
        "item_id", *alias_columns(label=folded("label"), category=folded("category"))
    )
    counts_by_test = (
        marts.read(FACT_LAB_EVENT)
        .groupBy("lab_test_sk", "flag")
        .count()
        .withColumn("is_abnormal", is_abnormal("flag"))
        .join(lab_items.select("lab_test_sk", "item_id"), "lab_test_sk")
        .groupBy("item_id")
        .agg(
            *alias_columns(
                result_count="sum(count)",
                abnormal_count="sum(if(is_abnormal, count, 0))",
            )
        )
    )
    share_cols = alias_columns(
        abnormal_share="abnormal_count / result_count",
        category_abnormal_share="""sum(abnormal_count) OVER (PARTITION BY category)
            / sum(result_count) OVER (PARTITION BY category)""",
    )
    return current_labels.join(counts_by_test, "item_id").select("*", *share_cols)


def admissions_by_insurance(marts: Marts) -> DataFrame:
    """Compute admissions, 30-day readmission rate and mean stay by patients' latest insurance."""
    patient_measures = alias_columns(
        admissions="count(*)",
        readmissions="count_if(is_readmission_30_days)",
        days="sum(length_of_stay_days)",
    )
    insurance_measures = alias_columns(
        admission_count="sum(admissions)",
        patient_count="count(*)",
        readmission_rate="sum(readmissions) / sum(admissions)",
        mean_stay_days="double(sum(days)) / sum(admissions)",
    )
    stats_by_insurance = (
        marts.read(FACT_ADMISSIONS)
        .groupBy("patient_sk")
        .agg(*patient_measures)
        .join(marts.read(DIM_PATIENT), "patient_sk")
        .groupBy(*alias_columns(insurance=folded("insurance")))
        .agg(*insurance_measures)
    )
    return with_share_of_total(
        stats_by_insurance, "admission_share", "admission_count"
    ).select(
        "insurance",
        "admission_count",
        "patient_count",
        "admission_share",
        "readmission_rate",
        "mean_stay_days",
    )


def icu_usage(marts: Marts) -> DataFrame:
    """Compute ICU stay count, hours and ventilated share by month of ICU admission."""
    group_cols = alias_columns(
        year="year(date(icu_admit_time))", month="month(date(icu_admit_time))"
    )
    measures = alias_columns(
        stay_count="count(*)",
        open_stay_count="count_if(icu_discharge_time IS NULL)",
        total_icu_hours="sum(bigint(los_icu_hours))",
        mean_icu_hours="avg(los_icu_hours)",
        ventilated_share="avg(ventilated_flag)",
    )
    return marts.read(FACT_ICU_JOURNEY).groupBy(*group_cols).agg(*measures)


def mortality_rate(marts: Marts) -> DataFrame:
    """Compute the in-hospital mortality rate by year and primary diagnosis.

    If several variants normalize to the same code, the title comes from the one added last.

    Raises:
        UnsuitableRules: If the marts use the classic rules.
    """
    require_last_admissions(marts)
    primary_diagnoses = marts.read(BRIDGE_DIAGNOSIS).filter("is_primary_diagnosis")
    grouped_by_code = with_normalized_codes(marts.read(DIM_DIAGNOSIS)).groupBy(
        "icd9_code"
    )
    titles = grouped_by_code.agg(
        *alias_columns(short_title=folded("max_by(short_title, diagnosis_sk)"))
    )
    measures = {
        "admission_count": "count(*)",
        "death_count": "count_if(is_hospital_mortality)",
        "mortality_rate": "avg(int(is_hospital_mortality))",
    }
    return (
        marts.read(FACT_ADMISSIONS)
        .join(primary_diagnoses, "diagnosis_group_sk")
        .groupBy(*alias_columns(year=year_from_key("admit_date_sk")), "icd9_code")
        .agg(*alias_columns(**measures))
        .join(titles, "icd9_code")
        .select("year", "icd9_code", "short_title", *measures)
    )


def daily_activity(marts: Marts) -> DataFrame:
    """Count admissions, discharges, deaths and bed requests for every calendar day."""
    admission_events = marts.read(FACT_ADMISSIONS).selectExpr("""stack(2,
            admit_date_sk, 'admission',
            disch_date_sk, if(is_hospital_mortality, 'death', 'discharge')
        ) AS (date_sk, kind)""")
    bed_requests = marts.read(FACT_BED_COORDINATION).selectExpr(
        "create_date_sk AS date_sk", "'bed_request' AS kind"
    )
    event_types = ("admission", "discharge", "death", "bed_request")
    count_exprs = {
        f"{kind}_count": f"count_if(kind = '{kind}')" for kind in event_types
    }
    daily_counts = (
        union_all([admission_events, bed_requests])
        .groupBy("date_sk")
        .agg(*alias_columns(**count_exprs))
    )
    return (
        marts.read(DIM_DATE)
        .join(daily_counts, "date_sk", "left")
        .fillna(0, list(count_exprs))
    )


def fluid_balance(marts: Marts) -> DataFrame:
    """Compute mean fluid input and output, and the positive balance rate, by day of ICU stay."""
    measures = alias_columns(
        patient_days="count(*)",
        mean_input_ml="avg(total_input_ml)",
        mean_output_ml="avg(total_output_ml)",
        mean_net_ml="avg(net_fluid_ml)",
        positive_share="avg(int(round(net_fluid_ml, 3) > 0))",
    )
    icu_days = marts.read(FACT_DAILY_ICU).filter("los_icu_day IS NOT NULL")
    return icu_days.groupBy("los_icu_day").agg(*measures)


DASHBOARDS = {
    "abnormal_results": abnormal_results,
    "admissions_by_insurance": admissions_by_insurance,
    "icu_usage": icu_usage,
    "mortality_rate": mortality_rate,
    "daily_activity": daily_activity,
    "fluid_balance": fluid_balance,
}


def report_abnormal_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the abnormal result rate per lab test and category."""
    return abnormal_results(LiveMarts(Sources(spark, source_dir)))


def report_admissions_by_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report admissions, 30-day readmission rate and mean stay by patients' latest insurance."""
    return admissions_by_insurance(LiveMarts(Sources(spark, source_dir)))


def report_icu_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ICU stay count, hours and ventilated share by month of ICU admission."""
    return icu_usage(LiveMarts(Sources(spark, source_dir)))


def report_mortality_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the in-hospital mortality rate by year and primary diagnosis."""
    return mortality_rate(LiveMarts(Sources(spark, source_dir)))


def report_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report admissions, discharges, deaths and bed requests for every calendar day."""
    return daily_activity(LiveMarts(Sources(spark, source_dir)))


def report_fluid_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mean fluid input and output by day of ICU stay."""
    return fluid_balance(LiveMarts(Sources(spark, source_dir)))
