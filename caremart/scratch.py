"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from caremart.files import Folder
from caremart.functions import Expression, alias_columns

SCRATCH_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote inside this context.

    Used by scheduled jobs and micro-batches, whose intermediate results are never read again.
    """
    with Folder(spark, _get_scratch_root(spark)).temporary_child() as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def write_with_metrics(
    rows: DataFrame,
    path: str,
    measures: Mapping[str, Expression],
    partition_by: str | None = None,
    exclude_cols: Sequence[str] = (),
    compression: str | None = None,
) -> dict[str, Any]:
    """Write a new Parquet directory and return its `row_count` and the given aggregates.

    The aggregates are observed during the write, so they need no extra pass. They may reference
    the columns in `exclude_cols`, which are not written.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *alias_columns(row_count="count(*)", **measures)
    )
    observed_df.drop(*exclude_cols).write.parquet(
        path, partitionBy=partition_by, compression=compression
    )
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **measures: Expression
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics from `write_with_metrics`."""
    spark = rows.sparkSession
    path = _new_step_path(spark)
    metrics = write_with_metrics(rows, path, measures)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Uses Parquet rather than a checkpoint so that later reads can prune columns and Spark has
    accurate size statistics when choosing a join strategy.
    """
    return materialize_with_metrics(rows)[0]


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build_fn` and delete its intermediate results."""
    path = _new_step_path(spark)
    with temporary_steps(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _new_step_path(spark: SparkSession) -> str:
    return f"{_step_folder.get() or _get_scratch_root(spark)}/step-{uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="caremart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/caremart-{sc.applicationId}"
