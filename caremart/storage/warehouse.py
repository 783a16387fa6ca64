"""Warehouse tables stored as plain Parquet directories, with atomic loads.

Parquet has no transactions, and overwriting a directory while reading it destroys the data. Each
load therefore writes to a new directory and commits by adding its control record last. Readers
see the previous snapshot until the commit, and output from failed loads is never visible.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.files import Folder
from caremart.functions import Expression, as_column, alias_columns
from caremart.functions.times import DayRange, date_to_key
from caremart.operators.keys import fill_sparse_keys
from caremart.operators.relational import (
    get_latest_rows,
    create_literal_df,
    create_empty_df,
    union_all,
)
from caremart.scratch import new_scratch_path, write_with_metrics
from caremart.sizing import MONTHLY_FROM_BYTES
from caremart.storage.control import FAILED, INITIAL, SUCCESS, ControlLog, ControlRecord
from caremart.storage.table import Table

# Partition values (yyyyMM months or buckets), or None for all partitions.
type Parts = Collection[int | None] | None

_AFFECTED = "_affected"

# Rows are stored in up to three layers, so use stronger compression than Spark's default.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"


class Warehouse:
    """A directory of tables and their control records.

    With `monthly`, dated tables are partitioned by month and some others by hash bucket, so later
    loads rewrite only the affected partitions. The setting may change between runs.
    """

    def __init__(self, spark: SparkSession, root: str, monthly: bool = True) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.monthly = monthly
        self.control = ControlLog(spark, f"{self.root}/control")
        self._job_name: str | None = None
        self._last_steps: tuple[Callable[[Load], None], ...] = ()

    @classmethod
    def for_size(cls, spark: SparkSession, root: str, source_bytes: int) -> Warehouse:
        """Open the warehouse at `root`, with partitioning unless it would yield only tiny files."""
        return cls(spark, root, monthly=source_bytes >= MONTHLY_FROM_BYTES.of(spark))

    @classmethod
    def in_scratch(cls, spark: SparkSession, source_bytes: int = 0) -> Warehouse:
        """Create an empty warehouse in the session's scratch directory."""
        return cls.for_size(spark, new_scratch_path(spark, "warehouse"), source_bytes)

    def for_job(self, job_name: str) -> Warehouse:
        """Return a view that logs its loads under `job_name`."""
        view = copy(self)
        view._job_name = job_name
        return view

    def before_commit(self, *hooks: Callable[[Load], None]) -> Warehouse:
        """Return a view with additional pre-commit hooks. A hook that raises fails the load."""
        view = copy(self)
        view._last_steps += hooks
        return view

    def state(self, table: Table) -> ControlRecord:
        """Return the table's current control record."""
        return self.control.latest(table.name) or ControlRecord(table.name)

    def read(self, table: Table, parts: Parts = None) -> DataFrame:
        """Read a snapshot of the committed rows. Later loads do not affect the returned DataFrame.

        If `parts` is given, other partitions are pruned; unpartitioned data is not filtered.
        """
        return self.read_folders(table, self.state(table).folders, parts)

    def read_days(self, table: Table, date_range: DayRange) -> DataFrame:
        """Read the committed rows of a dated table within the date range."""
        in_range = table.day().between(
            date_to_key(date_range.first), date_to_key(date_range.last)
        )
        return self.read(table, date_range.months()).filter(in_range)

    def read_since(self, table: Table, run_no: int) -> DataFrame:
        """Read the committed rows written by runs after `run_no`."""
        folders = self.state(table).folders
        return self.read_folders(
            table, [folder for folder in folders if _parse_run_no(folder) > run_no]
        )

    def read_folders(
        self, table: Table, folders: Sequence[str], parts: Parts = None
    ) -> DataFrame:
        """Read the given data directories of a table."""
        if not folders or (parts is not None and not parts):
            return create_empty_df(self.spark, table.columns)
        base_path, scans = f"{self.root}/{table.name}", []
        if unpartitioned_paths := [
            f"{base_path}/{folder}" for folder in folders if _part(folder) is None
        ]:
            scans.append(
                self.spark.read.schema(table.schema).parquet(*unpartitioned_paths)
            )
        if partitioned_paths := [
            f"{base_path}/{folder}" for folder in folders if _part(folder) is not None
        ]:
            reader = self.spark.read.schema(
                f"{table.schema}, run string, {table.part_column} int"
            )
            df = reader.option("basePath", base_path).parquet(*partitioned_paths)
            partition_col = F.col(table.part_column)
            if parts is not None:
                df = df.filter(partition_col.isin(*parts))
            if table.columns[table.split_by] != "timestamp_ntz":
                # Always true, but lets Spark prune to one partition when filtering on a day or ID.
                df = df.filter(partition_col == table.part())
            scans.append(df.select(*table.columns))
        return union_all(scans)

    def is_split(self, table: Table) -> bool:
        """Return whether writes to the table are partitioned."""
        return self.monthly and table.split_by is not None

    def parts_of(self, table: Table, rows: DataFrame) -> Parts:
        """Return the partition values of `rows`, or None (all) if the table is unpartitioned."""
        if not self.is_split(table):
            return None
        return {
            partition for (partition,) in rows.select(table.part()).distinct().collect()
        }

    @contextmanager
    def load(self, table: Table, action_name: str) -> Iterator[Load]:
        """Open a load transaction: commit on success, or log the error and re-raise it."""
        previous = self.control.ensure(table.name)
        audit_fields = {"job_name": self._job_name, "action_name": action_name}
        attempt = replace(
            previous, run_no=previous.run_no + 1, affected_rows=0, **audit_fields
        )
        load = Load(self, table, attempt)
        try:
            yield load
            for hook in self._last_steps:
                hook(load)
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            self.control.add(replace(attempt, status=FAILED, error_message=message))
            raise
        self.control.add(
            replace(
                attempt,
                status=SUCCESS,
                error_message=None,
                affected_rows=load.affected_rows,
                mark=load.mark,
                progress=load.progress,
                last_key=load.last_key,
                folders=load.folders,
            )
        )

    def audit_log(self) -> DataFrame:
        """Return one row per successful or failed load, with its affected row count."""
        return self.control.history().filter(f"status != '{INITIAL}'")

    def status(self) -> DataFrame:
        """Return the latest control record for each table."""
        return get_latest_rows(self.control.history(), ["table_name"], ["run_no"])

    def row_counts(self, tables: Sequence[Table]) -> DataFrame:
        """Return `table_name` and `row_count` for each table by counting its stored rows."""
        zero_counts_df = create_literal_df(
            self.spark, [{"table_name": t.name, "n": 0} for t in tables]
        )
        row_marker_dfs = (
            self.read(t).selectExpr(f"'{t.name}' AS table_name", "1 AS n")
            for t in tables
        )
        return (
            union_all([zero_counts_df, *row_marker_dfs])
            .groupBy("table_name")
            .agg(*alias_columns(row_count="sum(n)"))
        )

    def unused_folders(self) -> Iterator[str]:
        """Yield paths of replaced or uncommitted data, safe to delete while no job is running."""
        for table_name in self.control.table_names():
            record = self.control.latest(table_name)
            active_folders = set(record.folders if record else ())
            for run_folder in self.folder.names(f"{table_name}/run*"):
                for folder in _list_partition_dirs(
                    self.folder, table_name, run_folder
                ) or [run_folder]:
                    if folder not in active_folders:
                        yield f"{self.root}/{table_name}/{folder}"


class Load:
    """An open transaction on one table. Set `mark` to update the high-water mark on commit."""

    def __init__(
        self, warehouse: Warehouse, table: Table, start: ControlRecord
    ) -> None:
        self.warehouse = warehouse
        self.table = table
        self.is_split = warehouse.is_split(table)
        self.run_no = start.run_no
        self.mark = start.mark
        self.progress = start.progress
        self.last_key = start.last_key
        self.folders = list(start.folders)
        self.new_folders: list[str] = []
        self.written_rows = 0
        self.affected_rows = 0

    @property
    def is_empty(self) -> bool:
        return not self.folders

    def read(self, parts: Parts = None) -> DataFrame:
        """Read the table like `Warehouse.read`, including this load's uncommitted changes."""
        return self.warehouse.read_folders(self.table, self.folders, parts)

    def read_written(self) -> DataFrame:
        """Read the rows written by this load, including those copied unchanged."""
        return self.warehouse.read_folders(self.table, self.new_folders)

    def read_replaced(self) -> DataFrame:
        """Read the committed rows that this load replaces."""
        replaced_folders = set(self.warehouse.state(self.table).folders).difference(
            self.folders
        )
        return self.warehouse.read_folders(self.table, sorted(replaced_folders))

    def written_parts(self) -> Parts:
        """Return the partitions written by this load."""
        partitions = set(map(_part, self.new_folders))
        return None if None in partitions else partitions

    def scattered_parts(self, max_folders: int) -> Parts:
        """Return the partitions fragmented across more than `max_folders` directories."""
        folder_counts = Counter(map(_part, self.folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }

    def append(
        self, rows: DataFrame, affected: Expression = "true", **measures: Expression
    ) -> dict[str, Any]:
        """Append rows and return the write metrics, including the aggregates in `measures`.

        The `affected` predicate selects the rows counted in the audit log, as opposed to those
        copied unchanged.
        """
        table = self.table
        run_folder = f"run={self.run_no:06d}-{uuid4().hex[:8]}"
        path = f"{self.warehouse.root}/{table.name}/{run_folder}"

        rows = table.conform(rows.withColumn(_AFFECTED, as_column(affected)), _AFFECTED)
        measures["affected_rows"] = f"count_if({_AFFECTED})"
        partition_by = table.part_column if self.is_split else None
        if partition_by:
            rows = rows.withColumn(partition_by, table.part()).hint(
                "rebalance", partition_by
            )
        if table.surrogate_key:
            rows = fill_sparse_keys(rows, table.surrogate_key, after=self.last_key)
            measures["last_key"] = f"max({table.surrogate_key})"
        codec = self.warehouse.spark.conf.get(_CODEC_SETTING, _DEFAULT_CODEC)
        metrics = write_with_metrics(
            rows, path, measures, partition_by, [_AFFECTED], codec
        )

        if partition_by:
            written_folders = _list_partition_dirs(
                self.warehouse.folder, table.name, run_folder
            )
        else:
            written_folders = [run_folder] if metrics["row_count"] else []
        self.folders += written_folders
        self.new_folders += written_folders
        self.written_rows += metrics["row_count"]
        self.affected_rows += metrics["affected_rows"]
        self.last_key = max(self.last_key, metrics.get("last_key") or 0)
        return metrics

    def replace(
        self, rows: DataFrame, parts: Parts = None, **options: Expression
    ) -> dict[str, Any]:
        """Replace the data returned by `read(parts)` with `rows`; by default, the entire table."""
        if parts is None:
            self.folders = []
        elif parts:
            replaced_partitions = {None, *parts}
            self.folders = [
                folder
                for folder in self.folders
                if _part(folder) not in replaced_partitions
            ]
        return self.append(rows, **options)


def _parse_run_no(folder: str) -> int:
    return int(folder[len("run=") :].partition("-")[0])


def _part(folder: str) -> int | None:
    """Parse a directory's month or bucket; None means unpartitioned, so it may contain any."""
    return int(folder.rpartition("=")[2]) if "/" in folder else None


def _list_partition_dirs(root: Folder, table_name: str, run_folder: str) -> list[str]:
    return [
        f"{run_folder}/{partition}"
        for partition in root.names(f"{table_name}/{run_folder}/*=*")
    ]
