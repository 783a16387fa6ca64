"""Interval join of the ICU and lab streams, matching antibiotic doses to abnormal results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caremart.domain.labs import abnormal_results
from caremart.domain.treatments import get_antibiotic_doses
from caremart.functions.times import HOUR, time_bucket_index, add_seconds
from caremart.operators.pairing import join_many_to_many
from caremart.operators.relational import union_all
from caremart.sources.tables import Sources
from caremart.storage.backlog import Backlog
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse
from caremart.storage.writes import load_once
from caremart.streaming.sinks import drained, start_foreach_batch

DOSE_RESULT_PAIRS = Table(
    "live_dose_result_pairs",
    {
        "dose_row_id": "bigint",
        "lab_row_id": "bigint",
        "patient_id": "bigint",
        "dose_time": "timestamp_ntz",
        "lab_item_id": "bigint",
        "lab_time": "timestamp_ntz",
    },
    key=("dose_row_id", "lab_row_id"),
)

# All doses and abnormal results received so far. Each row has either a dose id or lab ids.
_TIMELINE = Table(
    "live_doses_and_results",
    {
        "patient_id": "bigint",
        "time": "timestamp_ntz",
        "dose_row_id": "bigint",
        "lab_row_id": "bigint",
        "lab_item_id": "bigint",
        "run_no": "int",
    },
    dated_by="time",
)

# Lower and upper bounds of the join window, in seconds relative to the dose time.
_JOIN_WINDOW = (-6 * HOUR, 6 * HOUR)


def start_antibiotic_lab_join(
    sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Join each antibiotic dose to the patient's abnormal results within six hours of it.

    A native stream-stream join would keep unbounded state on the executors and could not split a
    skewed key. Both sides are stored instead, and each batch is joined to the affected months.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        def append_events(load: Load) -> None:
            load.append(batch_df.withColumn("run_no", F.lit(load.run_no)))

        load_once(warehouse, _TIMELINE, batch_no, append_events)
        _append_new_pairs(warehouse)

    doses = get_antibiotic_doses(sources.stream("icu_events"), sources.read("d_items"))
    results = abnormal_results(sources.stream("lab_events"))
    events = (
        union_all([doses, results], fill_missing=True)
        .withColumn("time", F.coalesce("dose_time", "lab_time"))
        .filter("time IS NOT NULL")
        .select(*_TIMELINE.columns_except("run_no"))
    )
    return start_foreach_batch(
        warehouse, DOSE_RESULT_PAIRS.name, events, process_batch, every
    )


def stream_antibiotic_lab_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return doses joined to abnormal results within six hours."""
    return drained(start_antibiotic_lab_join, spark, source_dir).read(DOSE_RESULT_PAIRS)


def _append_new_pairs(warehouse: Warehouse) -> None:
    """Append the pairs in which the dose, the result or both are new."""
    backlog = Backlog(warehouse, DOSE_RESULT_PAIRS, _TIMELINE)
    with backlog.warehouse.load(DOSE_RESULT_PAIRS, "INSERT") as load:
        new = backlog.added(_TIMELINE)
        pairs = [_join_within_window(doses=new, results=new)]
        if not backlog.is_everything:
            bounds = F.explode(
                F.array(*(add_seconds("time", offset) for offset in _JOIN_WINDOW))
            )
            months = warehouse.parts_of(_TIMELINE, new.withColumn("time", bounds))
            old = warehouse.read(_TIMELINE, months).filter(
                f"run_no <= {backlog.seen(_TIMELINE)}"
            )
            pairs += [
                _join_within_window(doses=new, results=old),
                _join_within_window(doses=old, results=new),
            ]
        load.append(union_all(pairs))


def _join_within_window(doses: DataFrame, results: DataFrame) -> DataFrame:
    """Join on patient and 12-hour bucket to limit candidate pairs, then filter to the window."""
    bucket_size = _JOIN_WINDOW[1] - _JOIN_WINDOW[0]
    buckets = F.array(
        *(time_bucket_index("time", bucket_size, offset) for offset in _JOIN_WINDOW)
    )
    doses = (
        doses.filter("dose_row_id IS NOT NULL")
        .withColumn("period", F.explode(buckets))
        .selectExpr("patient_id", "period", "dose_row_id", "time AS dose_time")
    )
    results = (
        results.filter("lab_row_id IS NOT NULL")
        .withColumn("period", time_bucket_index("time", bucket_size))
        .selectExpr(
            "patient_id", "period", "lab_row_id", "lab_item_id", "time AS lab_time"
        )
    )
    in_window = F.col("lab_time").between(
        *(add_seconds("dose_time", offset) for offset in _JOIN_WINDOW)
    )
    return join_many_to_many(doses, results, ["patient_id", "period"]).filter(in_window)
