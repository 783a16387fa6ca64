"""Queries that run each operator with production parameters on the full corpus.

The source directory contains the Parquet tables `documents` (doc_id, text), `labels` (doc_id,
quality), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm import quality_rules
from caremart.llm.corpus import documents, read_table
from caremart.llm.decontamination import find_contamination
from caremart.llm.near_duplicates.join import find_near_duplicate_groups
from caremart.llm.personal_data.detection import find_personal_data
from caremart.llm.personal_data.labelers import BASE_PII_TYPES, PII_TYPE_NAMES
from caremart.llm.quality_classifier import train_classifier
from caremart.llm.repeats.doubling import remove_repeats
from caremart.llm.secret_scan import BASE_RULES, STANDARD_RULES, SecretScanCache
from caremart.llm.spans import summarize_spans
from caremart.llm.tokens.fragments import resolve_tokenizer_path
from caremart.llm.tokens.sentence_pieces import encode_pieces
from caremart.llm.tokens.token_files import read_token_files, write_token_files
from caremart.llm.warc.pages import archive_pages, list_archived_pages
from caremart.scratch import new_scratch_path

# File names relative to the directory set by the TOKENIZER_DIR environment variable.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_classifier(
        docs, labels.filter(~is_holdout).selectExpr("doc_id", "quality AS label")
    )
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        *alias_columns(predicted="int(score >= 0.3D)"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the result for each document."""
    return remove_repeats(
        read_table(spark, source_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""
    docs = read_table(spark, source_dir, "documents")
    doc_ids = documents(docs).select("doc_id")
    return summarize_spans(
        doc_ids, find_personal_data(docs), BASE_PII_TYPES, PII_TYPE_NAMES
    )


def web_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, then list their contents."""
    path = new_scratch_path(spark, "web-archive")
    archive_pages(read_table(spark, source_dir, "pages"), path, revisit_from=0)
    return list_archived_pages(spark, path)


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents to compressed token files, then list their contents."""
    docs = read_table(spark, source_dir, "documents")
    path = new_scratch_path(spark, "token-files")
    write_token_files(docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    tokenized = read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% four-word shingle similarity."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), width=4, percent=85
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quality metrics, failed rules and `kept` flag for each document."""
    metrics = quality_rules.build_quality_metrics(
        read_table(spark, source_dir, "documents")
    )
    base_failed = quality_rules.BASE.violations() != 0
    results = quality_rules.apply_policy(metrics).withColumn("base_failed", base_failed)
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    leading_cols = ["doc_id", *base_cols, "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_rule_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what each quality rule filters out per policy and what dropping it would recover."""
    docs = read_table(spark, source_dir, "documents")
    return quality_rules.run_rule_ablation(quality_rules.build_quality_metrics(docs))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and list the credentials in each document, starting from an empty scan cache."""
    cache = SecretScanCache(spark, new_scratch_path(spark, "secret-ledger"))
    scanned = cache.scan(
        documents(read_table(spark, source_dir, "documents")), ["doc_id"]
    )
    base_kinds, kinds = (
        [rule.kind for rule in rules] for rules in (BASE_RULES, STANDARD_RULES)
    )
    spans = scanned.select("doc_id", F.inline("findings"))
    spans = spans.withColumn("is_base", F.col("kind").isin(base_kinds))
    return summarize_spans(scanned.select("doc_id"), spans, base_kinds, kinds)


def sentence_piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document with the SentencePiece model, and verify the ids by decoding them."""
    return encode_pieces(
        read_table(spark, source_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)
