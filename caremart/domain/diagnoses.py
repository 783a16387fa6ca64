"""Diagnosis code normalization, deduplication, dictionary lookup and per-admission ranking."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.text import diagnosis_code, folded
from caremart.operators.lookup import Lookup
from caremart.operators.relational import get_latest_rows


def deduplicate_codes(
    dictionary: DataFrame, normalize: Callable[[str], Column] = folded
) -> DataFrame:
    """Keep the latest extract's row per normalized code, breaking ties by highest raw code."""
    order_cols = [
        name for name in ("extract_date", "icd9_code") if name in dictionary.columns
    ]
    normalized_codes = dictionary.withColumn("_code", normalize("icd9_code"))
    return get_latest_rows(normalized_codes, ["_code"], order_cols).drop("_code")


def with_normalized_codes(rows: DataFrame) -> DataFrame:
    """Normalize `icd9_code` for use as a join key."""
    return rows.withColumn("icd9_code", diagnosis_code("icd9_code"))


def filter_known_diagnoses(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Normalize `icd9_code` and keep only diagnoses whose code is in the dictionary."""
    code_lookup = Lookup.counted(dictionary.select(diagnosis_code("icd9_code")))
    return code_lookup.matching(with_normalized_codes(diagnoses), "icd9_code")


def rank_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Deduplicate each admission's normalized codes, using the latest row's `seq_num` as rank."""
    return (
        diagnoses.groupBy(F.col("hadm_id").alias("diagnosis_group_sk"), "icd9_code")
        .agg(
            *alias_columns(
                row_id="max(row_id)", sequence_number="max_by(seq_num, row_id)"
            )
        )
        .withColumn("is_primary_diagnosis", F.expr("sequence_number = 1"))
    )
