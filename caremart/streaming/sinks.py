"""Helpers for starting streaming queries and writing their output exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caremart.scratch import materialize, temporary_steps
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse
from caremart.storage.writes import upsert_once

# Default number of state partitions for an aggregation. The checkpoint fixes it permanently, so
# choose it for the state's eventual size rather than its initial size.
STATE_PARTITIONS = 256

# State that never expires would fill the heap, so it is kept in RocksDB unless the session
# overrides this. Tracking its row count would cost an extra read for every write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its number. A restart may replay the last."""

    def process_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        with temporary_steps(warehouse.spark):
            process_batch(batch_df, batch_no)

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_upsert_stream(
    warehouse: Warehouse,
    target: Table,
    aggregate: DataFrame,
    every: str | None,
    state_partitions: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply `transform` to the updated rows of a streaming aggregation and upsert them.

    Spark commits a batch's state only if the whole batch is computed. It is therefore materialized
    even when already written to the table, and before any join that might not read all of it.
    """

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        upsert_once(warehouse, target, batch_no, transform(materialize(batch_df)))

    spark = warehouse.spark
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    with _override_session_conf(
        spark, settings | {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return start_foreach_batch(
            warehouse, target.name, aggregate, upsert_batch, every
        )


def drained(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    source_dir: str,
    **options: object,
) -> Warehouse:
    """Run a stream over `source_dir` to completion and return the scratch warehouse it loaded."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.in_scratch(spark, sources.size()).for_job("stream")
    start(sources, warehouse, **options).awaitTermination()
    return warehouse


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, which a stream copies when it starts."""
    with _start_lock:
        original_conf = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
