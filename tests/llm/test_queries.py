"""Tests for the built-in queries and the corpus pipeline. Test documents are synthetic."""

from __future__ import annotations

import re
import zlib

import pytest

import corpus_pipeline
from caremart.llm import queries
from caremart.llm.corpus import read_table
from caremart.llm.tokens.fragments import resolve_tokenizer_path
from caremart.llm.tokens.sentence_pieces import decode_pieces
from caremart.session import run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)
from tests.support import assert_matches_spec, get_physical_plan

# Expected schema prefix (the leading columns) of each query's result.
EXPECTED_SCHEMAS = {
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "repeated_passages": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    "personal_data_report": "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    "web_archive_round_trip": "page_id:bigint,payload_bytes:bigint,payload_digest:string,"
    "record_type:string,refers_to:bigint",
    "token_file_round_trip": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "near_duplicate_components": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "quality_verdicts": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "secret_report": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
    "base_sha256:string,spans:string",
    "sentence_piece_ids": "doc_id:bigint,ids:array<int>,n_tokens:bigint",
    "benchmark_contamination": "doc_id:bigint,contaminated:boolean,n_items:bigint",
}
BENCHMARK_ITEM = generate_text(9, 20)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200),
    3: generate_text(1, 195),
    4: generate_text(4, 200).upper(),
    5: f"{generate_text(5, 100)} {BENCHMARK_ITEM}",
    6: f"{generate_text(6, 100)} write to someone@example.org now",
}


@pytest.fixture(scope="module")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    jobs = [
        lambda name=name: getattr(queries, name)(spark, sample_dir)
        for name in EXPECTED_SCHEMAS
    ]
    return dict(zip(EXPECTED_SCHEMAS, run_concurrently(spark, jobs), strict=True))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    corpus_path = tmp_path_factory.mktemp("corpus")
    create_docs_df(spark, TEXTS | EDGE_CASE_TEXTS).write.parquet(
        str(corpus_path / "documents.parquet")
    )
    create_docs_df(spark, {1: BENCHMARK_ITEM}, "item_id").write.parquet(
        str(corpus_path / "benchmark.parquet")
    )
    return str(corpus_path)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema_and_all_input_ids(
    spark, results, sample_dir, name
):
    id_col = results[name].columns[0]
    source_df = read_table(
        spark, sample_dir, "pages" if id_col == "page_id" else "documents"
    )
    assert (
        results[name]
        .schema.simpleString()
        .startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
    )
    assert (
        index_by_id(results[name], id_col).keys()
        == index_by_id(source_df.select(id_col), id_col).keys()
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "benchmark_contamination"]
)
def test_query_matches_spec(results, sample_dir, name):
    assert_matches_spec(results[name], name, sample_dir)


@pytest.mark.parametrize("name", ["personal_data_report", "benchmark_contamination"])
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(results, name):
    assert not re.findall(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(results[name])
    )


def test_quality_classifier_meets_holdout_recall_threshold(spark, results, sample_dir):
    scored_df = results["quality_scores"].join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_pipeline_filters_deduplicates_redacts_and_encodes_documents(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_texts = dict(
        decode_pieces(encoded_df, resolve_tokenizer_path(queries.PIECE_MODEL)).collect()
    )
    assert decoded_texts == {
        1: TEXTS[1],
        6: TEXTS[6].replace("someone@example.org", "[EMAIL]"),
    }


@pytest.fixture(scope="module")
def staged(start_cases, spark, corpus_dir):
    def run_stage(name: str, is_empty: bool) -> tuple[bool, set[int]]:
        docs_df = (
            create_docs_df(spark, {})
            if is_empty
            else create_dirty_docs_df(spark, TEXTS | EDGE_CASE_TEXTS)
        )
        output_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
        return output_df.columns == docs_df.columns, set(index_by_id(output_df))

    return start_cases(test_each_stage_takes_odd_rows_and_empty_tables, run_stage)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_takes_odd_rows_and_empty_tables(staged, name, is_empty):
    dropped_ids = {
        "quality_rules": {4, *EDGE_CASE_TEXTS},
        "near_duplicates": {2, 3},
        "decontamination": {5},
    }
    expected_ids = (
        set() if is_empty else {*TEXTS, *EDGE_CASE_TEXTS} - dropped_ids.get(name, set())
    )
    assert staged[is_empty, name].result() == (name != "sentence_pieces", expected_ids)
