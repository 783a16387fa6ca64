"""The control table: one small JSON record per table load attempt.

A table's latest record stores its status, high-water mark and Parquet directories, so publishing
that single file commits the data and the high-water mark atomically. Records are append-only and
together form the audit log.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caremart.files import Folder

INITIAL = "INITIAL"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_HISTORY_SCHEMA = """
    log_id bigint, logged_at timestamp_ntz, job_name string, table_name string, run_no int,
    action_name string, status string, affected_rows bigint, mark string, error_message string
"""


@dataclass(frozen=True)
class ControlRecord:
    """The state of a table after a load attempt.

    Attributes:
        run_no: The attempt number; 0 before the first attempt.
        job_name: The job that ran the load, such as 'refresh' or 'nightly'.
        mark: The high-water mark: an ID, date, timestamp or batch number.
        progress: The last processed offset of each input; see `Backlog`.
        last_key: The highest surrogate key assigned.
        folders: The data directories, relative to the table directory.
        log_id: A unique ID that increases in insertion order.
        logged_at: When the record was added, in UTC.
    """

    table_name: str
    run_no: int = 0
    status: str = INITIAL
    job_name: str | None = None
    action_name: str | None = None
    affected_rows: int = 0
    error_message: str | None = None
    mark: int | str | None = None
    progress: dict[str, Any] | None = None
    last_key: int = 0
    folders: list[str] = field(default_factory=list)
    log_id: int = 0
    logged_at: str | None = None


class ControlLog:
    """A warehouse's control records. Each table supports only one writer process at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._last_read: dict[str, ControlRecord] = {}
        self._last_log_id = 0
        self._numbering = Lock()

    def latest(self, table_name: str) -> ControlRecord | None:
        """Return the table's latest record, listing files only if the cache is empty or stale."""
        record = self._last_read.get(table_name)
        if record is None or self._folder.exists(
            _record_path(table_name, record.run_no + 1)
        ):
            record_count = self._folder.count(f"{table_name}/*.json")
            if not record_count:
                return None
            record_json = self._folder.read_text(
                _record_path(table_name, record_count - 1)
            )
            record = self._last_read[table_name] = ControlRecord(
                **json.loads(record_json)
            )
        return record

    def ensure(self, table_name: str) -> ControlRecord:
        """Return the table's latest record, creating an INITIAL record if none exists."""
        return self.latest(table_name) or self.add(ControlRecord(table_name))

    def add(self, record: ControlRecord) -> ControlRecord:
        """Append the record with a new log ID and the current timestamp."""
        with self._numbering:
            now = datetime.now(UTC)
            log_id = max(
                int(now.timestamp() * 1e6), self._last_log_id + 1, record.log_id + 1
            )
            self._last_log_id = log_id
        logged_at = now.replace(tzinfo=None).isoformat(timespec="milliseconds")
        record = replace(record, log_id=log_id, logged_at=logged_at)
        path = _record_path(record.table_name, record.run_no)
        self._folder.publish(path, json.dumps(asdict(record)).encode())
        return record

    def table_names(self) -> list[str]:
        """Return the names of all tables with a control record."""
        return self._folder.names("*")

    def history(self) -> DataFrame:
        """Return all control records as a DataFrame."""
        reader = self._spark.read.schema(_HISTORY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(self._folder.path)


def _record_path(table_name: str, run_no: int) -> str:
    return f"{table_name}/{run_no:08d}.json"
