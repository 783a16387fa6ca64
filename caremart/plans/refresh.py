"""Scheduled jobs: the warehouse refresh and the nightly ICU snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremart.files import Folder
from caremart.functions.times import DayRange
from caremart.operators.incremental import get_affected_keys
from caremart.operators.lookup import Lookup
from caremart.plans import clinical, dimensions, operational, staging
from caremart.plans.changes import (
    CHANGE_LOGS,
    ICU_INPUTS,
    AffectedStays,
    index_new_events,
    note_changes,
)
from caremart.plans.configuration import resolve_settings
from caremart.plans.integrity import check_integrity
from caremart.scratch import materialize, temporary_steps
from caremart.session import run_concurrently
from caremart.settings import CLASSIC, CORRECTED, Settings
from caremart.sources.csv_files import PLAIN_CSV, CsvFormat
from caremart.sources.dump import load_dump
from caremart.sources.tables import Sources
from caremart.storage.backlog import Backlog
from caremart.storage.warehouse import Load, Parts, Warehouse

FACTS = (*operational.OPERATIONAL_MART, *clinical.CLINICAL_MART)
STAR_TABLES = (*dimensions.DIMENSIONS, *FACTS)

_log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when a refresh fails. Completed loads stay committed, and it is safe to retry."""

    def __init__(self, phase: str, cause: Exception) -> None:
        super().__init__(f"Refresh failed in phase '{phase}': {cause}")
        self.phase = phase


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    settings: Settings | None = None,
    seen_before: datetime | None = None,
    checks: Iterable[Callable[[Load], None]] = (),
) -> Warehouse:
    """Load all sources into staging, the dimensions and both marts.

    The same call handles an initial load, an incremental update and recovery from a failed
    refresh; the work to do is determined solely from persisted state.

    Args:
        run_time: Logical timestamp of the run.
        settings: Defaults to the last run's settings, or the classic ones for a new warehouse.
        seen_before: Ignore data that arrived in the sources at or after this time.
        checks: Additional checks that must pass before each load commits.
    """
    sources = Sources(spark, source_dir, seen_before)
    warehouse = Warehouse.for_size(spark, warehouse_dir, sources.size()).for_job(
        "refresh"
    )
    settings = resolve_settings(warehouse, settings, default=CLASSIC)
    Refresh(
        warehouse.before_commit(check_integrity, *checks), sources, run_time, settings
    ).run()
    return warehouse


def refresh_from_dump(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    settings: Settings | None = None,
    csv_format: CsvFormat = PLAIN_CSV,
) -> Warehouse:
    """Like `refresh`, but read from the source systems' sixteen CSV files."""
    dump_size = Folder(spark, csv_dir).size()
    warehouse = Warehouse.for_size(spark, warehouse_dir, dump_size).for_job("refresh")
    settings = resolve_settings(warehouse, settings, default=CLASSIC)
    sources = load_dump(warehouse, csv_dir, run_time.date(), csv_format)
    Refresh(warehouse.before_commit(check_integrity), sources, run_time, settings).run()
    return warehouse


def nightly_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    *,
    settings: Settings | None = None,
) -> Warehouse:
    """Recompute the latest days of the ICU fluid snapshot from events charted before the run.

    Events are read from the source to include those charted since the last refresh. Patients, stays
    and items are as of the last refresh. Totals use the corrected rules unless the warehouse is
    loaded under the classic rules, in which case the next refresh also drops late-arriving events.
    """
    sources = Sources(spark, source_dir).as_of(run_time, only=["icu_events"])
    warehouse = Warehouse.for_size(spark, warehouse_dir, sources.size()).for_job(
        "nightly"
    )
    settings = resolve_settings(warehouse, settings, default=CORRECTED)

    def read_input(source: str) -> DataFrame:
        table = staging.FULL_TABLES.get(source)
        is_staged = table and warehouse.state(table).run_no
        return warehouse.read(table) if is_staged else sources.read(source)

    with temporary_steps(spark):
        clinical.snapshot_icu_days(warehouse, read_input, run_time, settings)
    return warehouse


def prepare(warehouse: Warehouse, settings: Settings = CLASSIC) -> None:
    """Create any missing control records, calendar rows and unknown members."""
    for table in STAR_TABLES:
        warehouse.control.ensure(table.name)
    seed_tasks = (
        partial(dimensions.seed_unknown_member, warehouse, dimension)
        for dimension in dimensions.UNKNOWN_MEMBERS
    )
    calendar_task = partial(dimensions.load_calendar, warehouse, settings.calendar)
    run_concurrently(warehouse.spark, [calendar_task, *seed_tasks])


@dataclass(frozen=True)
class Refresh:
    """A single refresh of the whole warehouse. Loads within a phase run concurrently.

    Each load processes only the staged rows that the run's new rows can affect, which gives the
    same result as processing all staged rows.
    """

    warehouse: Warehouse
    sources: Sources
    run_time: datetime
    settings: Settings

    def run(self) -> None:
        self._phase("preparation", partial(prepare, self.warehouse, self.settings))
        self._phase(
            "staging",
            *(
                partial(self.stage_increment, source)
                for source in staging.INCREMENTAL_TABLES
            ),
            *(partial(self.stage_full, source) for source in staging.FULL_TABLES),
        )
        self._phase(
            "dimensions",
            self.load_diagnoses,
            self.load_patients,
            self.load_caregivers,
            self.load_lab_items,
            self.load_wards,
        )
        self._phase(
            "operational mart",
            self.load_admissions,
            self.load_bridge,
            self.load_bed_requests,
        )
        # The lab fact is by far the largest load, so it runs alone on the cluster.
        self._phase("clinical mart", self.load_lab_results)
        if self.restates:
            self._phase("clinical mart", self.restate_icu_facts)
        else:
            self._phase("clinical mart", self.load_icu_days, self.load_icu_journeys)

    @property
    def restates(self) -> bool:
        """Whether facts are restated to match a full reload, instead of using classic merges."""
        return self.settings.corrected

    @property
    def snapshot_days(self) -> DayRange:
        """The range of completed days, which the daily ICU fact should cover."""
        return (
            DayRange(date.min, self.run_time.date() - timedelta(days=1))
            & self.settings.calendar
        )

    @property
    def staging_area(self) -> Warehouse:
        """The warehouse handle for staging loads. Logs changes once a downstream load has run."""
        is_initial_load = self.warehouse.state(dimensions.DIM_PATIENT).progress is None
        return (
            self.warehouse
            if is_initial_load
            else self.warehouse.before_commit(note_changes)
        )

    def staged(self, source: str, months: Parts = None) -> DataFrame:
        """Read a staging table, or the union of the four staged feeds for `icu_events`."""
        if source == "icu_events":
            return staging.read_staged_icu_events(self.warehouse, months)
        return self.warehouse.read(staging.STAGING_TABLES[source])

    def stage_full(self, source: str) -> None:
        staging.stage_full(self.staging_area, self.sources, source, self.settings)

    def stage_increment(self, source: str) -> None:
        staging.stage_increment(self.staging_area, self.sources, source, self.settings)

    def load_diagnoses(self) -> None:
        extract = staging.read_staged_extract(self.warehouse, "d_icd_diagnoses")
        dimensions.merge_diagnoses(self.warehouse, extract)

    def load_patients(self) -> None:
        """Reprocess new or changed patients, and patients with a new or changed admission."""
        inputs = (CHANGE_LOGS["patients"], CHANGE_LOGS["admissions"])
        backlog = Backlog(self.warehouse, dimensions.DIM_PATIENT, *inputs)
        tables = [self.staged("patients"), self.staged("admissions")]
        if not backlog.is_everything:
            affected_patients = get_affected_keys(
                "subject_id", *map(backlog.added, inputs)
            )
            tables = [affected_patients.matching(rows, "subject_id") for rows in tables]
        dimensions.merge_patients(backlog.warehouse, *tables)

    def load_caregivers(self) -> None:
        extract = staging.read_staged_extract(self.warehouse, "caregivers")
        dimensions.merge_caregivers(self.warehouse, extract)

    def load_lab_items(self) -> None:
        extract = staging.read_staged_extract(self.warehouse, "d_lab_items")
        dimensions.merge_lab_items(self.warehouse, extract)

    def load_wards(self) -> None:
        """Insert new wards. Skip processed transfers, since their wards are already loaded."""
        transfers = staging.STAGING_TABLES["transfers"]
        stays = self.staged("icu_stays")
        backlog = Backlog(self.warehouse, dimensions.DIM_FACILITY, transfers)
        dimensions.add_new_wards(backlog.warehouse, backlog.added(transfers), stays)

    def load_admissions(self) -> None:
        """Reprocess admissions for new patients and those with a new transfer or changed admission."""
        inputs = (
            CHANGE_LOGS["admissions"],
            staging.STAGING_TABLES["transfers"],
            dimensions.DIM_PATIENT,
        )
        backlog = Backlog(self.warehouse, operational.FACT_ADMISSIONS, *inputs)
        admissions = self.staged("admissions")
        transfers = self.staged("transfers")
        if not backlog.is_everything:
            new_admissions, new_transfers, new_patients = map(backlog.added, inputs)
            affected_patients = get_affected_keys(
                "subject_id",
                new_admissions,
                get_affected_keys("hadm_id", new_transfers).matching(
                    admissions, "hadm_id"
                ),
                new_patients.withColumnRenamed("patient_id", "subject_id"),
            )
            admissions = materialize(
                affected_patients.matching(admissions, "subject_id")
            )
            transfers = get_affected_keys("hadm_id", admissions).matching(
                transfers, "hadm_id"
            )
        write_admissions = (
            operational.restate_admissions
            if self.restates
            else operational.merge_admissions
        )
        write_admissions(backlog.warehouse, admissions, transfers, self.settings)

    def load_bridge(self) -> None:
        """Reprocess admissions with a new diagnosis, or all admissions if there are new codes."""
        diagnoses = staging.STAGING_TABLES["diagnoses_icd"]
        last_diagnosis_key = self.warehouse.state(dimensions.DIM_DIAGNOSIS).last_key
        backlog = Backlog(
            self.warehouse,
            operational.BRIDGE_DIAGNOSIS,
            diagnoses,
            scope=last_diagnosis_key,
        )
        admissions = None
        if not backlog.is_everything:
            admissions = get_affected_keys("hadm_id", backlog.added(diagnoses))
        self.store_bridge(backlog.warehouse, admissions)

    def store_bridge(self, warehouse: Warehouse, admissions: Lookup | None) -> None:
        operational.link_diagnoses(warehouse, self.staged("diagnoses_icd"), admissions)

    def load_bed_requests(self) -> None:
        """Load new and revised requests. When restating, retry failed lookups if a dimension grew."""
        callouts = staging.STAGING_TABLES["callout"]
        lookup_dimensions = (dimensions.DIM_PATIENT, dimensions.DIM_FACILITY)
        backlog = Backlog(
            self.warehouse,
            operational.FACT_BED_COORDINATION,
            callouts,
            *lookup_dimensions,
        )
        pending = backlog.added(callouts)
        if not self.restates:
            operational.merge_bed_requests(backlog.warehouse, pending)
            return
        if not backlog.is_everything and any(map(backlog.has_grown, lookup_dimensions)):
            pending = operational.union_unresolved_requests(
                self.warehouse, pending, self.staged("callout")
            )
        operational.restate_bed_requests(backlog.warehouse, pending)

    def load_lab_results(self) -> None:
        clinical.append_staged_lab_results(self.warehouse, self.settings)

    def load_icu_days(self) -> None:
        days = clinical.get_due_snapshot_days(
            self.warehouse, self.run_time, self.settings
        )
        read_input = partial(self.staged, months=days.months())
        clinical.snapshot_icu_days(
            self.warehouse, read_input, self.run_time, self.settings
        )

    def load_icu_journeys(self) -> None:
        clinical.merge_icu_journeys(
            self.warehouse, self.staged, self.run_time, self.settings
        )

    def restate_icu_facts(self) -> None:
        """Restate the affected stays in both ICU facts. Journeys load last and clear the backlog."""
        index_new_events(self.warehouse)
        journey_fact = clinical.FACT_ICU_JOURNEY
        calendar = self.settings.calendar.isoformat()
        backlog = Backlog(self.warehouse, journey_fact, *ICU_INPUTS, scope=calendar)
        stay_keys, filtered_inputs = None, {}
        if not backlog.is_everything:
            last_run = datetime.fromisoformat(self.warehouse.state(journey_fact).mark)
            first_replaced_day = clinical.get_first_replaced_day(self.warehouse)
            open_from = min(last_run.date(), self.run_time.date(), first_replaced_day)
            affected = AffectedStays.of(backlog, open_from)
            stay_keys = affected.keys
            filtered_inputs = {
                "icu_stays": affected.stays,
                "icu_events": affected.events,
            }

        def read_input(source: str) -> DataFrame:
            return (
                filtered_inputs[source]
                if source in filtered_inputs
                else self.staged(source)
            )

        run_args = (self.run_time, self.settings)
        clinical.restate_icu_days(
            self.warehouse, read_input, stay_keys, self.snapshot_days, *run_args
        )
        clinical.restate_icu_journeys(
            backlog.warehouse, read_input, stay_keys, *run_args
        )

    def _phase(self, name: str, *loads: Callable[[], None]) -> None:
        _log.info("Refresh of %s: %s", self.warehouse.root, name)
        try:
            with temporary_steps(self.warehouse.spark):
                run_concurrently(self.warehouse.spark, loads)
        except Exception as error:
            raise RefreshError(name, error) from error
