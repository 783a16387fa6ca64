from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from caremart.llm.quality_rules import (
    BASE,
    POLICIES,
    RULE_BITS,
    STANDARD,
    STRICT,
    run_rule_ablation,
    apply_policy,
    build_quality_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)

CLEAN_TEXT = generate_text(1, 120)
# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 19),
    "repeated_passages": f"{generate_text(3, 60)} {generate_text(3, 36)}",
    "odd_word_length": " ".join(
        generate_text(n, 4).replace(" ", "") for n in range(30)
    ),
    "many_symbols": CLEAN_TEXT.replace(" ", "$$ "),
    "repeated_lines": CLEAN_TEXT + "\nmenu." * 9,
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(CLEAN_TEXT.split())),
    "shouting": CLEAN_TEXT.upper(),
    "tiny_vocabulary": " ".join(
        random.Random(0).choices(generate_text(4, 9).split(), k=200)
    ),
    "bullet_list": "\n".join(f" - {generate_text(n, 12)}" for n in range(9)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 11)}...\r" for n in range(9)),
    "broken_encoding": CLEAN_TEXT.replace("é", "\N{REPLACEMENT CHARACTER}"),
    "placeholder_text": f"Lorem ipsum dolor {CLEAN_TEXT}",
    "too_long": f"{generate_text(5, 100_008)} {generate_text(5, 12)}",
    "few_sentences": CLEAN_TEXT + " and",
    "no_stop_words": CLEAN_TEXT.replace(" the ", " ").replace(" and ", " "),
}
LOW_QUALITY_IDS = {rule: 10 + i for i, rule in enumerate(LOW_QUALITY_TEXTS)}
TEXTS = (
    EDGE_CASE_TEXTS
    | {1: CLEAN_TEXT, 2: "a " * 8, 3: "a " * 9, 4: "x\nx\r\n\n \n\nx\n \ny"}
    | {LOW_QUALITY_IDS[rule]: text for rule, text in LOW_QUALITY_TEXTS.items()}
    | {
        100 + n: "".join(random.Random(n).choices(["a ", "b|\n"], k=3 * n))
        for n in range(20)
    }
)


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return build_quality_metrics(
        create_dirty_docs_df(spark, TEXTS),
        str(tmp_path_factory.mktemp("rules") / "ledger"),
    )


def test_metrics_match_reference_implementation(ledger):
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = {
        doc_id: tuple(row[name] for name in metric_cols)
        for doc_id, row in index_by_id(ledger).items()
    }
    assert actual == {
        doc_id: compute_expected_metrics(text) for doc_id, text in TEXTS.items()
    }


def test_each_rule_flags_low_quality_text_and_passes_clean_text(ledger):
    failed_bits = {
        doc_id: row.failed_bits for doc_id, row in index_by_id(ledger).items()
    }
    assert [
        rule
        for rule, bit in RULE_BITS.items()
        if not failed_bits[LOW_QUALITY_IDS[rule]] & bit
    ] == []
    assert failed_bits[1] == 0


def test_stricter_policies_keep_fewer_documents(ledger):
    doc_ids = [
        1,
        LOW_QUALITY_IDS["too_long"],
        LOW_QUALITY_IDS["shouting"],
        LOW_QUALITY_IDS["too_short"],
        -(2**63),
    ]
    for policy, n_kept in ((BASE, 3), (STANDARD, 2), (STRICT, 1)):
        rows = index_by_id(apply_policy(ledger, policy))
        assert [doc_id for doc_id in doc_ids if rows[doc_id].kept] == doc_ids[:n_kept]
        assert rows[1].policy_version == policy.version


def test_ablation_matches_leave_one_rule_out_evaluation(ledger):
    metric_rows, expected = ledger.collect(), {}
    for policy in POLICIES:
        baseline_rows = [
            row for row in metric_rows if not row.failed_bits & policy.mask
        ]
        for rule in policy.rules:
            relaxed_rows = [
                row
                for row in metric_rows
                if not row.failed_bits & policy.mask & ~RULE_BITS[rule]
            ]
            n_failed = sum(
                bool(row.failed_bits & RULE_BITS[rule]) for row in metric_rows
            )
            n_recovered_words = sum(
                row.n_words for row in relaxed_rows if row not in baseline_rows
            )
            expected[policy.version, rule] = (
                n_failed,
                len(baseline_rows),
                len(relaxed_rows),
                n_recovered_words,
            )
    rows = run_rule_ablation(ledger).collect()
    assert {row[:2]: row[2:6] for row in rows} == expected
    assert all(row.always_with & row.ever_with & RULE_BITS[row.rule] for row in rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = build_quality_metrics(create_docs_df(spark, {}))
    assert apply_policy(empty_df).count() == run_rule_ablation(empty_df).count() == 0
