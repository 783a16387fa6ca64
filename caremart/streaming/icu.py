"""Streaming aggregations of ICU events: daily fluid totals and treatment milestones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caremart.domain.fluids import daily_fluids
from caremart.domain.treatments import compute_treatment_milestones
from caremart.functions.times import date_key
from caremart.plans.configuration import read_stored_settings
from caremart.settings import CORRECTED
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.streaming.sinks import STATE_PARTITIONS, drained, start_upsert_stream

DAILY_FLUIDS = Table(
    "live_daily_fluids",
    {
        "icu_stay_id": "bigint",
        "date_sk": "int",
        "event_count": "bigint",
        "total_input_ml": "double",
        "total_output_ml": "double",
        "net_fluid_ml": "double",
    },
    key=("icu_stay_id", "date_sk"),
    dated_by="date_sk",
)

MILESTONES = Table(
    "live_icu_milestones",
    {
        "icu_stay_id": "bigint",
        "vent_start_time": "timestamp_ntz",
        "vent_end_time": "timestamp_ntz",
        "first_antibiotic_time": "timestamp_ntz",
        "dialysis_start_time": "timestamp_ntz",
        "ventilated_flag": "int",
        "sepsis_suspected_flag": "int",
        "dialysis_flag": "int",
    },
    key=("icu_stay_id",),
    bucketed_by="icu_stay_id",
)


def start_daily_fluids(
    sources: Sources,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain daily fluid totals for each known stay. Late events update earlier days."""
    calendar = (read_stored_settings(warehouse) or CORRECTED).calendar
    events = sources.stream("icu_events").filter(calendar.holds("event_time"))
    totals = daily_fluids(events, sources.read("d_items"), ["icu_stay_id"])

    # Join to stays after aggregating to avoid skew: each stay then has only one row per day.
    def filter_known_stays(updates: DataFrame) -> DataFrame:
        matched = updates.join(sources.read("icu_stays"), "icu_stay_id", "left_semi")
        return matched.withColumn("date_sk", date_key("event_date"))

    return start_upsert_stream(
        warehouse, DAILY_FLUIDS, totals, every, state_partitions, filter_known_stays
    )


def start_icu_milestones(
    sources: Sources,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain each stay's treatment milestones, even when events arrive out of order."""
    milestones = compute_treatment_milestones(
        sources.stream("icu_events"), sources.read("d_items")
    )
    return start_upsert_stream(
        warehouse, MILESTONES, milestones, every, state_partitions
    )


def stream_daily_fluids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all events, including late ones, and return daily fluid input and output per stay."""
    return _run_replay(start_daily_fluids, spark, source_dir).read(DAILY_FLUIDS)


def stream_icu_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all events and return ventilation, dialysis and antibiotic start times per stay."""
    return _run_replay(start_icu_milestones, spark, source_dir).read(MILESTONES)


def _run_replay(start: Callable, spark: SparkSession, source_dir: str) -> Warehouse:
    """Run a stream to completion with one state partition per core, as it is never resumed."""
    return drained(
        start, spark, source_dir, state_partitions=spark.sparkContext.defaultParallelism
    )
