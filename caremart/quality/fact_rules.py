"""Measure how switching from the classic to the corrected fact rules affects published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.functions import alias_columns
from caremart.functions.times import year_from_key
from caremart.operators.relational import union_all
from caremart.plans.clinical import FACT_DAILY_ICU
from caremart.plans.operational import FACT_ADMISSIONS
from caremart.reports.marts import LiveMarts, Marts
from caremart.settings import CLASSIC, CORRECTED
from caremart.sources.tables import Sources


def compute_yearly_totals(marts: Marts) -> DataFrame:
    """Aggregate admissions, in-hospital deaths and ICU fluid volumes by year."""
    admissions = marts.read(FACT_ADMISSIONS).selectExpr(
        "admit_date_sk AS date_sk", "is_hospital_mortality"
    )
    fluids = marts.read(FACT_DAILY_ICU).select(
        "date_sk", "total_input_ml", "total_output_ml"
    )
    aggregations = alias_columns(
        admission_count="count(is_hospital_mortality)",
        death_count="count_if(is_hospital_mortality)",
        total_input_ml="coalesce(sum(total_input_ml), 0)",
        total_output_ml="coalesce(sum(total_output_ml), 0)",
    )
    facts = union_all([admissions, fluids], fill_missing=True)
    return facts.groupBy(*alias_columns(year=year_from_key("date_sk"))).agg(
        *aggregations
    )


def compare_fact_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return yearly admissions, deaths and fluid volumes under the classic and corrected rules."""
    sources = Sources(spark, source_dir)
    return union_all(
        compute_yearly_totals(LiveMarts(sources, settings)).selectExpr(
            f"'{settings.rules}' AS rules", "*"
        )
        for settings in (CLASSIC, CORRECTED)
    )
