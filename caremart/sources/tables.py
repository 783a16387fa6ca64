"""Readers for a source directory with one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.files import Folder
from caremart.functions.times import timestamp_ntz_lit
from caremart.operators.incremental import get_high_water_mark
from caremart.operators.lookup import Lookup
from caremart.operators.relational import get_latest_rows
from caremart.sources.deliveries import filter_source_lines
from caremart.sources.layouts import (
    AMENDMENTS,
    FULL_DELIVERY_LAYOUTS,
    FEEDS,
    PATIENT_REGISTRATIONS,
    REVISIONS,
    TABLES,
)

_LAYOUTS = TABLES | AMENDMENTS
_REVISED_ROW_KEY = ["row_id", "hadm_id"]

# Streams process a backlog in micro-batches of this size, each committed separately.
_MAX_BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class Sources:
    """Source table reader. Tables in `limited` are read as of the exclusive cutoff `before`."""

    spark: SparkSession
    folder: str
    before: datetime | None = None
    limited: Collection[str] = tuple(_LAYOUTS)

    def as_of(
        self, before: datetime | None, only: Collection[str] = tuple(_LAYOUTS)
    ) -> Sources:
        """Return a view that limits the tables in `only` to rows available before the cutoff."""
        return replace(self, before=before, limited=only)

    def read(self, name: str) -> DataFrame:
        """Read a table or a single ICU feed using its declared schema."""
        if name in FEEDS:
            return self.read("icu_events").filter(f"feed = '{name}'")
        df = self._scan(name)
        visible_from = _LAYOUTS[name].visible_from
        if self.before is None or visible_from is None or name not in self.limited:
            return df
        return df.filter(F.col(visible_from) < timestamp_ntz_lit(self.before))

    def read_amended(self, name: str) -> DataFrame:
        """Read a table and apply any revisions and registrations in the source directory.

        A resent row is replaced in full by its latest revision. If a cutoff is set, only patients
        registered before it are returned.
        """
        df = self.read(name)
        if name == "patients" and self.before and self._has(PATIENT_REGISTRATIONS.name):
            return df.join(
                self.read(PATIENT_REGISTRATIONS.name), "subject_id", "left_semi"
            )
        if name not in REVISIONS or not self._has(REVISIONS[name].name):
            return df
        latest_df = get_latest_rows(
            self.read(REVISIONS[name].name), _REVISED_ROW_KEY, ["revision_id"]
        )
        revisions_df = latest_df.select(
            *_REVISED_ROW_KEY, F.struct(*df.columns).alias("revision")
        )
        revised_row = F.coalesce("revision", F.struct(*df.columns)).alias("row")
        return (
            df.join(revisions_df, _REVISED_ROW_KEY, "left")
            .select(revised_row)
            .select("row.*")
        )

    def lookup(self, name: str, *columns: str) -> Lookup:
        """Build a lookup from the given columns of a table. The first column is the join key."""
        return Lookup.counted(self.read(name).selectExpr(*columns))

    def copies(self, name: str) -> DataFrame:
        """Read all full snapshots of a source, as raw lines if it is delivered as CSV."""
        layout = FULL_DELIVERY_LAYOUTS.get(name)
        return (
            filter_source_lines(self.read("csv_lines"), layout)
            if layout
            else self.read(name)
        )

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, limiting each micro-batch by bytes or file count."""
        path = self._path(name)
        if Folder(self.spark, self.folder).is_file(f"{name}.parquet"):
            # File streams require a directory or glob, so match the single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(TABLES[name].schema)
        if max_files:
            return reader.option("maxFilesPerTrigger", max_files).parquet(path)
        return reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH).parquet(path)

    def size(self) -> int:
        """Return the total size of the source tables in bytes."""
        folder = Folder(self.spark, self.folder)
        return sum(folder.size(f"{name}.parquet") for name in TABLES)

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(_LAYOUTS[name].schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Extract:
    """A full snapshot of a source. `day` is None if no snapshot exists yet."""

    day: date | None
    rows: DataFrame


def get_latest_extract(rows: DataFrame) -> Extract:
    """Return the extract with the latest `extract_date`."""
    return _get_extract(rows, get_high_water_mark(rows, "extract_date", None))


def list_extracts(rows: DataFrame) -> list[Extract]:
    """Return all extracts, oldest first. Only the dates are collected to the driver."""
    extract_dates = sorted(
        row.extract_date for row in rows.select("extract_date").distinct().collect()
    )
    return [_get_extract(rows, extract_date) for extract_date in extract_dates]


def _get_extract(rows: DataFrame, extract_date: date | None) -> Extract:
    return Extract(
        extract_date, rows.filter(F.col("extract_date") == F.lit(extract_date))
    )
