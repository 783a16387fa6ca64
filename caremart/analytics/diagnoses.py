"""Co-occurrence analysis of diagnoses within admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.domain.diagnoses import filter_known_diagnoses
from caremart.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from caremart.sources.tables import Sources


def comorbidity_pairs(
    spark: SparkSession, source_dir: str, min_admissions: int = 5
) -> DataFrame:
    """Return co-occurring pairs of known diagnoses with their lift and Jaccard similarity."""
    return find_frequent_pairs(
        _build_diagnosis_baskets(Sources(spark, source_dir)), min_admissions
    ).selectExpr(
        "item_a AS code_a",
        "item_b AS code_b",
        "pair_count",
        "count_a",
        "count_b",
        "double(pair_count) * basket_count / (double(count_a) * count_b) AS lift",
        "pair_count / (count_a + count_b - pair_count) AS jaccard",
    )


def frequent_diagnosis_sets(
    spark: SparkSession, source_dir: str, min_admissions: int = 5, one_in: int = 200
) -> DataFrame:
    """Return frequent itemsets of known diagnoses, of any size, across admissions.

    An itemset must occur in at least `min_admissions` admissions and have support >= `1 / one_in`.
    """
    return find_frequent_itemsets(
        _build_diagnosis_baskets(Sources(spark, source_dir)), min_admissions, one_in
    ).selectExpr(
        "array_join(items, ',') AS codes",
        "size(items) AS set_size",
        "count AS admission_count",
        "support",
    )


def _build_diagnosis_baskets(sources: Sources) -> DataFrame:
    known_diagnoses = filter_known_diagnoses(
        sources.read("diagnoses_icd"), sources.read("d_icd_diagnoses")
    )
    return known_diagnoses.selectExpr("hadm_id AS basket", "icd9_code AS item")
