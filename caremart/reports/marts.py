"""Marts computed directly from the sources, for reporting without a stored warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.domain.admissions import compute_admission_measures, get_latest_coverage
from caremart.domain.diagnoses import (
    filter_known_diagnoses,
    deduplicate_codes,
    rank_diagnoses,
)
from caremart.domain.fluids import aggregate_daily_fluids
from caremart.domain.labs import get_latest_lab_tests, compute_lab_measures
from caremart.domain.treatments import build_icu_journeys, compute_treatment_milestones
from caremart.domain.wards import compute_bed_request_measures
from caremart.functions.text import diagnosis_code
from caremart.operators.lookup import Lookup
from caremart.plans.configuration import read_stored_settings
from caremart.plans.dimensions import build_calendar
from caremart.settings import CORRECTED, Settings
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse


class UnsuitableRules(ValueError):
    """Raised when the rules used to load the marts would make a report misleading."""


@dataclass(frozen=True)
class LiveMarts:
    """Marts computed on demand from all source rows, with the columns that reports need.

    Each table is built by the method of the same name. There is no staging, so no rows are
    excluded by a watermark, and business keys are used in place of surrogate keys.
    """

    sources: Sources
    settings: Settings = CORRECTED

    def read(self, table: Table) -> DataFrame:
        return getattr(self, table.name)()

    def dim_date(self) -> DataFrame:
        return build_calendar(self.sources.spark, self.settings.calendar)

    def dim_patient(self) -> DataFrame:
        coverage = get_latest_coverage(self.sources.read("admissions"))
        return coverage.withColumnRenamed("patient_id", "patient_sk")

    def dim_diagnosis(self) -> DataFrame:
        codes = deduplicate_codes(self.sources.read("d_icd_diagnoses"), diagnosis_code)
        return codes.withColumn("diagnosis_sk", diagnosis_code("icd9_code"))

    def dim_lab_items(self) -> DataFrame:
        lab_items = get_latest_lab_tests(self.sources.read("d_lab_items"))
        return lab_items.selectExpr("*", "item_id AS lab_test_sk", "true AS is_current")

    def fact_admissions(self) -> DataFrame:
        admissions = self.sources.read("admissions")
        measures_df = compute_admission_measures(
            admissions, keep_last=self.settings.corrected
        )
        matched_df = self._patients.matching(
            measures_df, "subject_id", origin=admissions
        )
        return matched_df.withColumnRenamed("subject_id", "patient_sk")

    def bridge_diagnosis(self) -> DataFrame:
        matched_df = filter_known_diagnoses(
            *self._tables("diagnoses_icd", "d_icd_diagnoses")
        )
        ranked_df = rank_diagnoses(matched_df).filter("sequence_number IS NOT NULL")
        return ranked_df.withColumn("diagnosis_sk", F.col("icd9_code"))

    def fact_bed_coordination(self) -> DataFrame:
        return compute_bed_request_measures(self.sources.read("callout"))

    def fact_lab_event(self) -> DataFrame:
        lab_events = self.sources.read("lab_events").filter(
            self.settings.calendar.holds("chart_time")
        )
        matched_df = self._patients.matching(lab_events, "patient_id")
        return compute_lab_measures(matched_df).withColumnRenamed(
            "item_id", "lab_test_sk"
        )

    def fact_daily_icu(self) -> DataFrame:
        tables = self._tables("icu_events", "d_items", "icu_stays")
        daily_fluids = aggregate_daily_fluids(*tables, self._patients, self.settings)
        return daily_fluids.withColumnRenamed("subject_id", "patient_sk")

    def fact_icu_journey(self) -> DataFrame:
        stays, admissions = self._tables("icu_stays", "admissions")
        milestones = compute_treatment_milestones(
            *self._tables("icu_events", "d_items")
        )
        journeys = build_icu_journeys(
            stays, admissions, milestones, self._patients, self.settings.calendar
        )
        return journeys.withColumnRenamed("subject_id", "patient_sk")

    @cached_property
    def _patients(self) -> Lookup:
        return self.sources.lookup("patients", "subject_id")

    def _tables(self, *names: str) -> list[DataFrame]:
        return [self.sources.read(name) for name in names]


type Marts = Warehouse | LiveMarts


def require_last_admissions(marts: Marts) -> None:
    """Raise if the marts use the classic rules, which omit admissions that end in death."""
    settings = (
        read_stored_settings(marts) if isinstance(marts, Warehouse) else marts.settings
    )
    if settings and not settings.corrected:
        raise UnsuitableRules(
            "The classic rules leave out each patient's last admission, and with it nearly all "
            "deaths. Load a warehouse under the corrected rules for this report."
        )
