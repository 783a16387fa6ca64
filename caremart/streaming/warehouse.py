"""Streaming warehouse refresh: a single query loads each micro-batch through to the marts."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caremart.functions.times import DayRange
from caremart.operators.lookup import Lookup
from caremart.operators.relational import get_latest_rows, create_empty_df, union_all
from caremart.plans import dimensions, operational, staging
from caremart.plans.configuration import resolve_settings
from caremart.plans.integrity import check_integrity
from caremart.plans.refresh import STAR_TABLES, Refresh, prepare
from caremart.scratch import materialize
from caremart.settings import CORRECTED, Settings
from caremart.sources.deliveries import validate_records, get_latest_valid_records
from caremart.sources.layouts import CAREGIVERS, CSV_LINES, TABLES
from caremart.sources.tables import Sources, list_extracts, get_latest_extract
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import append_once, load_once, upsert
from caremart.streaming.sinks import drained, start_foreach_batch

# Full history of the sources delivered as dated extracts. One extract may span several batches.
_RECEIVED_TABLES = {
    source: Table(f"received_{source}", TABLES.get(source, CSV_LINES).columns)
    for source in ("d_icd_diagnoses", "d_lab_items", "services", "caregivers")
}

# Maximum number of files per source in a batch. Their paths are collected to the driver.
_FILES_PER_BATCH = 5000
_FILE_PATH = "_metadata.file_path"

# Characters that Spark would interpret as glob syntax in a file path.
_WILDCARDS = re.compile(r"[*?\[\]{}\\]")


def start_warehouse_refresh(
    sources: Sources,
    warehouse: Warehouse,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Keep staging, dimensions and marts current together; by default under the corrected rules.

    All sources share one query and one checkpoint, so a batch's dimensions are always loaded
    before its facts. The query decides which files are new, and each load then reads only its own
    columns from them.
    """
    staging_states = map(warehouse.state, staging.INCREMENTAL_TABLES.values())
    if any(state.folders and state.mark is None for state in staging_states):
        raise ValueError(
            f"{warehouse.root} is loaded in batches; a stream would repeat its rows"
        )
    settings = resolve_settings(warehouse, settings, default=CORRECTED)
    checked_warehouse = warehouse.for_job("stream").before_commit(check_integrity)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        MicroBatchRefresh(
            checked_warehouse,
            MicroBatchSources.of(sources, batch_df),
            now,
            settings,
            batch_no,
        ).run()

    prepare(warehouse, settings)
    new_files = union_all(
        sources.stream(name, _FILES_PER_BATCH).select(
            F.lit(name).alias("source"), _FILE_PATH
        )
        for name in TABLES
    )
    return start_foreach_batch(warehouse, "warehouse", new_files, process_batch, every)


def stream_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return row counts for staging, dimension and fact tables."""
    warehouse = drained(start_warehouse_refresh, spark, source_dir)
    return warehouse.row_counts([*staging.STAGING_TABLES.values(), *STAR_TABLES])


@dataclass(frozen=True, kw_only=True)
class MicroBatchSources(Sources):
    """Sources restricted to one micro-batch's files. Spark skips work on tables with no files."""

    files: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, sources: Sources, batch_df: DataFrame) -> MicroBatchSources:
        """Build the sources for a micro-batch, collecting only its file paths to the driver."""
        files = {}
        for source, uri in batch_df.distinct().collect():
            files.setdefault(source, []).append(
                _WILDCARDS.sub(r"\\\g<0>", unquote(uri))
            )
        return cls(sources.spark, sources.folder, files=files)

    def _scan(self, name: str) -> DataFrame:
        if name not in self.files:
            return create_empty_df(self.spark, TABLES[name].columns)
        return self.spark.read.schema(TABLES[name].schema).parquet(*self.files[name])


@dataclass(frozen=True)
class MicroBatchRefresh(Refresh):
    """A refresh whose `sources` contain only the current micro-batch.

    The stream tracks what is new, so no high-water mark filters out late rows. Appends are guarded
    by the batch number and all other steps are idempotent, so a failed batch is safe to retry.
    """

    sources: MicroBatchSources
    batch_no: int

    @property
    def restates(self) -> bool:
        """Always restate, since the facts would otherwise depend on batch boundaries."""
        return True

    @property
    def snapshot_days(self) -> DayRange:
        """The full calendar range, including today, which later batches update."""
        return self.settings.calendar

    def stage_increment(self, source: str) -> None:
        append = partial(
            staging.append_staged, source=source, rows=self.sources.read(source)
        )
        load_once(
            self.staging_area, staging.STAGING_TABLES[source], self.batch_no, append
        )

    def stage_full(self, source: str) -> None:
        rows = self.sources.copies(source)
        table = staging.STAGING_TABLES[source]
        if source in _RECEIVED_TABLES:
            append_once(self.warehouse, _RECEIVED_TABLES[source], self.batch_no, rows)
            if self.warehouse.state(_RECEIVED_TABLES[source]).affected_rows:
                latest = get_latest_extract(
                    self.warehouse.read(_RECEIVED_TABLES[source])
                )
                with self.warehouse.load(table, staging.FULL_LOAD) as load:
                    staging.overwrite_with_extract(load, source, latest)
        elif source in self.sources.files:
            with self.staging_area.load(table, "MERGE") as load:
                upsert(load, get_latest_rows(rows, table.key, ["row_id"]))

    def load_diagnoses(self) -> None:
        for extract in list_extracts(self._copies_to_merge("d_icd_diagnoses")):
            dimensions.merge_diagnoses(self.warehouse, extract)

    def load_caregivers(self) -> None:
        validated = validate_records(self._copies_to_merge("caregivers"), CAREGIVERS)
        records = materialize(
            get_latest_valid_records(validated, CAREGIVERS, "cg_id", "extract_date")
        )
        for delivery in list_extracts(records):
            dimensions.merge_caregivers(self.warehouse, delivery)

    def load_lab_items(self) -> None:
        items = staging.clean_source_rows(
            "d_lab_items", self._copies_to_merge("d_lab_items")
        )
        for extract in list_extracts(items):
            dimensions.merge_lab_items(self.warehouse, extract)

    def store_bridge(self, warehouse: Warehouse, admissions: Lookup | None) -> None:
        operational.restate_diagnoses(
            warehouse, self.staged("diagnoses_icd"), admissions
        )

    def _copies_to_merge(self, source: str) -> DataFrame:
        """Return all received rows from this batch's earliest extract date onward."""
        min_date = (
            self.sources.copies(source).selectExpr("min(extract_date)").first()[0]
        )
        return self.warehouse.read(_RECEIVED_TABLES[source]).filter(
            F.col("extract_date") >= F.lit(min_date)
        )
