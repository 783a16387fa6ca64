"""Clinical profiles: admissions clustered by their results on the most common lab tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.operators.quantiles import (
    compute_cumulative_counts,
    compute_exact_quantiles,
)
from caremart.scratch import materialize
from caremart.sources.tables import Sources
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse

CLUSTER_CENTRES = Table(
    "lab_profile_centres",
    {
        "cluster_id": "int",
        "admission_count": "bigint",
        "item_ids": "array<bigint>",
        "centre": "array<double>",
    },
    key=("cluster_id",),
)

_TESTS, _CLUSTERS = 8, 6
_MISSING_TEST_FILL_VALUE = 0.5
_RESULT_SCHEMA = "hadm_id bigint, tests_present int, cluster_id int, distance double"


def build_lab_profiles(results: DataFrame, item_ids: Sequence[int]) -> DataFrame:
    """Build each admission's `profile`: per test, the share of admissions with a lower median."""
    medians = materialize(
        compute_exact_quantiles(
            results.filter(F.col("item_id").isin(item_ids)),
            ["hadm_id", "item_id"],
            "value_num",
            {"median": 0.5},
        )
    )
    percentile_ranks = Lookup.materialized(
        compute_cumulative_counts(medians, ["item_id"], "median").selectExpr(
            "item_id", "median", "(rows_through - rows_at) / rows_in_group AS standing"
        )
    )
    feature_exprs = (
        f"coalesce(max(standing) FILTER (WHERE item_id = {item_id}), {_MISSING_TEST_FILL_VALUE})"
        for item_id in item_ids
    )
    return (
        percentile_ranks.join(medians, "item_id", "median", spread_by=["hadm_id"])
        .groupBy("hadm_id")
        .agg(
            *alias_columns(
                tests_present="int(count(*))",
                profile=f"array({', '.join(feature_exprs)})",
            )
        )
    )


def cluster_admissions(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Fit k-means, save the centres and return each admission's cluster and distance to centre."""
    numeric_results = (
        sources.read("lab_events")
        .filter("value_num IS NOT NULL")
        .withColumnRenamed("admission_id", "hadm_id")
    )
    results = sources.lookup("admissions", "hadm_id").matching(
        numeric_results, "hadm_id"
    )
    item_counts = results.groupBy("item_id").count().orderBy(F.desc("count"), "item_id")
    item_ids = [row.item_id for row in item_counts.take(_TESTS)]
    if not item_ids:
        return warehouse.spark.createDataFrame([], _RESULT_SCHEMA)

    profiles = materialize(build_lab_profiles(results, item_ids))
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=_CLUSTERS, predictionCol="cluster_id", maxIter=100, tol=2e-3, seed=1
    )
    assignments = kmeans.fit(features).transform(features)
    with warehouse.load(CLUSTER_CENTRES, "TRAIN") as load:
        load.replace(
            assignments.groupBy("cluster_id").agg(
                F.count("*").alias("admission_count"),
                F.lit(item_ids).alias("item_ids"),
                F.array(
                    *(F.avg(F.col("profile")[i]) for i in range(len(item_ids)))
                ).alias("centre"),
            )
        )
    squared_distance = sum(
        (F.col("profile")[i] - F.col("centre")[i]) ** 2 for i in range(len(item_ids))
    )
    return assignments.join(
        F.broadcast(warehouse.read(CLUSTER_CENTRES)), "cluster_id"
    ).select(
        "hadm_id",
        "tests_present",
        "cluster_id",
        F.sqrt(squared_distance).alias("distance"),
    )


def cluster_admissions_by_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster admissions into six clinical profiles using the eight most common lab tests."""
    return cluster_admissions(Sources(spark, source_dir), Warehouse.in_scratch(spark))
