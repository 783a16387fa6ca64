from __future__ import annotations

import pytest

from caremart.sizing import get_shuffle_partitions, tune_shuffle_partitions


@pytest.mark.parametrize(
    ("source_bytes", "partitions"),
    [(1 << 20, 200), (1 << 40, 16_384), (100 << 40, 100_000)],
)
def test_shuffle_partitions_scale_with_source_size(spark, source_bytes, partitions):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, source_bytes)
    assert get_shuffle_partitions(session) == partitions


def test_explicit_shuffle_partition_setting_is_preserved(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "17")
    tune_shuffle_partitions(session, 1 << 40)
    assert get_shuffle_partitions(session) == 17
