"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. Every stage drops rows with a null id, deduplicates by id and treats
null text as empty. Texts are never truncated, extra columns may have any name, and empty input
produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.corpus import deduplicate_by_id, read_table, broadcast_if_small
from caremart.llm.decontamination import find_contamination
from caremart.llm.near_duplicates.join import find_near_duplicate_groups
from caremart.llm.personal_data.detection import find_personal_data
from caremart.llm.quality_rules import apply_policy, build_quality_metrics
from caremart.llm.queries import PIECE_MODEL
from caremart.llm.spans import redact
from caremart.llm.tokens.fragments import resolve_tokenizer_path
from caremart.llm.tokens.sentence_pieces import encode_pieces
from caremart.scratch import materialize_with_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with empty text."""
    return _exclude_rejected(
        docs, apply_policy(build_quality_metrics(docs)).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Clusters use an 80% similarity threshold on five-word shingles. Empty texts are kept.
    """
    groups = find_near_duplicate_groups(docs, width=5, percent=80)
    return _exclude_rejected(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Empty texts are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, contamination.filter("contaminated"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars`, keeping every document."""
    redacted = redact(docs, find_personal_data(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, verified by decoding. Empty texts yield no tokens."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Only the last stage's files remain in the session's scratch directory.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *preprocessing_stages, (_, final_stage) = STAGES
        for _, stage in preprocessing_stages:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    packed = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    accepted = packed.join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )
    return accepted.select("row.*")
