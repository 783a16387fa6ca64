"""Size thresholds for execution strategies. Each is a Spark setting; none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A numeric session setting and its default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows in a group processed by a single task. Larger groups are split.
SINGLE_TASK_ROWS = Limit("spark.caremart.singleTaskRows", 200_000)

# Maximum rows in a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_ROWS = Limit("spark.caremart.broadcastRows", 2_000_000)

# Minimum source size at which date-based tables are partitioned by month.
MONTHLY_FROM_BYTES = Limit("spark.caremart.monthlyFromBytes", 8 << 30)

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SOURCE_BYTES_PER_PARTITION = 64 << 20
_MAX_PARTITIONS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_PARTITIONS))


def tune_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Scale up the shuffle partition count for the source size, unless it is already configured.

    Adaptive query execution coalesces the partitions when a shuffle turns out to be small.
    """
    is_configured = any(
        spark.conf.get(key, None) for key in (_PARTITIONS, _INITIAL_PARTITIONS)
    )
    target_partitions = min(
        source_bytes // _SOURCE_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    if not is_configured and target_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, target_partitions)
