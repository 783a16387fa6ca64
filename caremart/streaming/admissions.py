"""Admissions stream that updates readmission flags as new and late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caremart.domain.admissions import is_readmitted, with_next_admission
from caremart.functions.times import days_between
from caremart.operators.incremental import get_affected_keys
from caremart.scratch import materialize
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import upsert_once
from caremart.streaming.sinks import drained, start_foreach_batch

# Stored with the flags so that a late-arriving admission can be ordered among the existing ones.
_ORDERING_COLUMNS = {
    "row_id": "bigint",
    "admit_time": "timestamp_ntz",
    "disch_time": "timestamp_ntz",
}

READMISSIONS = Table(
    "live_readmissions",
    {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "next_hadm_id": "bigint",
        "gap_days": "int",
        "is_readmission_30_days": "boolean",
        **_ORDERING_COLUMNS,
    },
    key=("subject_id", "hadm_id"),
    bucketed_by="subject_id",
)


def start_readmissions(
    sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert new admissions and any existing ones whose next admission has changed.

    The target table serves as the state. Per-patient streaming state would have to hold a patient's
    whole history in one task; here only the affected patients are reordered, in parallel.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        patients = get_affected_keys("subject_id", batch_df)
        bucket_rows = warehouse.read(
            READMISSIONS, warehouse.parts_of(READMISSIONS, patients.table)
        )
        existing = patients.matching(bucket_rows, "subject_id").select(
            *batch_df.columns, F.struct("next_hadm_id").alias("stored")
        )
        histories = materialize(
            batch_df.unionByName(existing, allowMissingColumns=True)
        )
        changes = (
            with_next_admission(histories)
            .filter(~F.struct("next_hadm_id").eqNullSafe(F.col("stored")))
            .withColumn("gap_days", days_between("disch_time", "next_admit_time"))
            .withColumn("is_readmission_30_days", is_readmitted())
        )
        upsert_once(warehouse, READMISSIONS, batch_no, changes)

    admissions = sources.stream("admissions").select(
        "hadm_id", "subject_id", *_ORDERING_COLUMNS
    )
    return start_foreach_batch(
        warehouse, READMISSIONS.name, admissions, process_batch, every
    )


def readmission_flags(warehouse: Warehouse) -> DataFrame:
    """Return each loaded admission with its next admission, gap in days and readmission flag."""
    return warehouse.read(READMISSIONS).drop(*_ORDERING_COLUMNS)


def stream_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return next admissions and 30-day readmission flags."""
    return readmission_flags(drained(start_readmissions, spark, source_dir))
