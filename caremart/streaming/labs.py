"""Lab result streams: fact table loading, deduplication and abnormal result alerts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caremart.domain.labs import get_latest_lab_tests, compute_lab_measures
from caremart.functions import alias_columns
from caremart.functions.text import is_abnormal
from caremart.functions.times import HOUR, add_seconds
from caremart.operators.incremental import get_affected_keys
from caremart.operators.lookup import Lookup
from caremart.plans.configuration import read_stored_settings
from caremart.scratch import materialize
from caremart.settings import CORRECTED
from caremart.sources.layouts import LAB_EVENTS, LAB_RESULTS
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse
from caremart.storage.writes import append_once, load_once, upsert_once
from caremart.streaming.sinks import drained, start_foreach_batch

LAB_FACT = Table(
    "live_lab_fact",
    {
        "row_id": "bigint",
        "date_sk": "int",
        "patient_id": "bigint",
        "item_id": "bigint",
        "test_label": "string",
        "category": "string",
        "admission_id": "bigint",
        "value_num": "double",
        "value_text": "string",
        "value_unit": "string",
        "flag": "string",
    },
    key=("row_id",),
)

UNMATCHED_RESULTS = Table(
    "live_lab_unmatched", {**LAB_EVENTS.columns, "reason": "string"}
)

DISTINCT_RESULTS = Table(
    "live_distinct_lab_results",
    {name: dtype for name, dtype in LAB_RESULTS.columns.items() if name != "row_id"},
    dated_by="chart_time",
)

ALERTS = Table(
    "live_abnormal_alerts",
    {
        "patient_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "result_count": "bigint",
        "abnormal_count": "bigint",
        "last_abnormal_time": "timestamp_ntz",
    },
    key=("patient_id", "window_start"),
    dated_by="window_start",
)

# Partial aggregates per batch, patient and six-hour period. A sliding window spans four periods.
_PERIOD_TOTALS = Table(
    "live_lab_period_totals",
    {
        "patient_id": "bigint",
        "period_start": "timestamp_ntz",
        "result_count": "bigint",
        "abnormal_count": "bigint",
        "last_abnormal_time": "timestamp_ntz",
    },
    dated_by="period_start",
)

_PERIOD = 6 * HOUR
_PERIODS_PER_WINDOW = 4
_ALERT_RESULTS = 10


def start_lab_fact(
    sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append results to the lab fact table, routing failed lookups to the unmatched table.

    The patient and test lookups are reloaded for every batch.
    """
    calendar = (read_stored_settings(warehouse) or CORRECTED).calendar
    rejection_reason = (
        F.when(F.isnull("chart_time"), "no_time")
        .when(~calendar.holds("chart_time"), "outside_calendar")
        .when(F.isnull("has_patient"), "unknown_patient")
        .when(F.isnull("has_test"), "unknown_item")
    )

    def process_batch(results: DataFrame, batch_no: int) -> None:
        patients = sources.lookup("patients", "subject_id", "true AS has_patient")
        tests = get_latest_lab_tests(sources.read("d_lab_items")).selectExpr(
            "item_id", "label AS test_label", "category", "true AS has_test"
        )
        with_tests = Lookup.counted(tests).join(results, "item_id", how="left")
        enriched = patients.join(with_tests, "patient_id", how="left", origin=results)
        validated = enriched.withColumn("reason", rejection_reason)
        append_once(
            warehouse,
            LAB_FACT,
            batch_no,
            compute_lab_measures(validated.filter("reason IS NULL")),
        )
        append_once(
            warehouse,
            UNMATCHED_RESULTS,
            batch_no,
            validated.filter("reason IS NOT NULL"),
        )

    return start_foreach_batch(
        warehouse, LAB_FACT.name, sources.stream("lab_events"), process_batch, every
    )


def start_lab_dedup(
    sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate lab results, no matter how late a duplicate arrives.

    Streaming state would keep a second copy of every result on the executors. Each batch is
    instead compared with the stored rows for the same months and patients.
    """

    def append_new_results(load: Load, results: DataFrame) -> None:
        deduplicated = results.distinct()
        if not load.is_empty:
            deduplicated = materialize(deduplicated)
            existing = load.read(warehouse.parts_of(DISTINCT_RESULTS, deduplicated))
            existing_for_patients = get_affected_keys(
                "patient_id", deduplicated
            ).matching(existing, "patient_id", spread_by=["item_id", "chart_time"])
            deduplicated = deduplicated.subtract(existing_for_patients)
        load.append(deduplicated)

    def process_batch(results: DataFrame, batch_no: int) -> None:
        append = partial(append_new_results, results=results)
        load_once(warehouse, DISTINCT_RESULTS, batch_no, append)

    stream = sources.stream("lab_events").select(*DISTINCT_RESULTS.columns)
    return start_foreach_batch(
        warehouse, DISTINCT_RESULTS.name, stream, process_batch, every
    )


def start_abnormal_alerts(
    sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert per patient and 24-hour sliding window with a burst of abnormal results.

    Without a watermark, Spark could never evict windows from its state. Six-hour totals are stored
    instead, and each batch re-aggregates only the affected windows.
    """

    def process_batch(results: DataFrame, batch_no: int) -> None:
        append_once(warehouse, _PERIOD_TOTALS, batch_no, _aggregate_by_period(results))
        new_totals = warehouse.read_since(
            _PERIOD_TOTALS, warehouse.state(_PERIOD_TOTALS).run_no - 1
        )
        upsert_once(
            warehouse,
            ALERTS,
            batch_no,
            _get_alerts_for_affected_windows(warehouse, new_totals),
        )

    results = sources.stream("lab_events").select("patient_id", "chart_time", "flag")
    return start_foreach_batch(warehouse, ALERTS.name, results, process_batch, every)


def stream_lab_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return in-calendar results for known patients and tests."""
    return drained(start_lab_fact, spark, source_dir).read(LAB_FACT)


def stream_lab_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return the lab results with exact duplicates removed."""
    return drained(start_lab_dedup, spark, source_dir).read(DISTINCT_RESULTS)


def stream_abnormal_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to completion and return patient windows with ten or more abnormal results."""
    return drained(start_abnormal_alerts, spark, source_dir).read(ALERTS)


def _aggregate_by_period(results: DataFrame) -> DataFrame:
    measures = alias_columns(
        result_count="count(*)",
        abnormal_count="count(abnormal_time)",
        last_abnormal_time="max(abnormal_time)",
    )
    return (
        results.withColumn(
            "abnormal_time", F.when(is_abnormal("flag"), F.col("chart_time"))
        )
        .groupBy("patient_id", F.window("chart_time", f"{_PERIOD} seconds"))
        .agg(*measures)
        .withColumn("period_start", F.col("window.start"))
    )


def _get_alerts_for_affected_windows(
    warehouse: Warehouse, new_totals: DataFrame
) -> DataFrame:
    """Recompute alerts for the windows that contain a period in `new_totals`."""

    def explode_offsets(
        df: DataFrame, output_col: str, offsets: Iterable[int]
    ) -> DataFrame:
        starts = (add_seconds("period_start", offset * _PERIOD) for offset in offsets)
        return df.withColumn(output_col, F.explode(F.array(*starts)))

    lookback = range(1 - _PERIODS_PER_WINDOW, 1)
    bounds = explode_offsets(new_totals, "period_start", (lookback[0], -lookback[0]))
    totals = warehouse.read(_PERIOD_TOTALS, warehouse.parts_of(_PERIOD_TOTALS, bounds))
    stored, new = (
        explode_offsets(df, "window_start", lookback) for df in (totals, new_totals)
    )
    affected_windows = Lookup.materialized(new.select(*ALERTS.key).distinct())
    measures = alias_columns(
        result_count="sum(result_count)",
        abnormal_count="sum(abnormal_count)",
        last_abnormal_time="max(last_abnormal_time)",
    )
    return (
        affected_windows.matching(stored, *ALERTS.key, spread_by=["period_start"])
        .groupBy(*ALERTS.key)
        .agg(*measures)
        .filter(F.col("abnormal_count") >= _ALERT_RESULTS)
        .withColumn(
            "window_end", add_seconds("window_start", _PERIODS_PER_WINDOW * _PERIOD)
        )
    )
