from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from caremart.llm.near_duplicates.join import find_near_duplicate_groups
from caremart.llm.near_duplicates.signatures import (
    may_be_similar,
    parity_bitmap,
    compute_prefix_signatures,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)


def compute_expected_clusters(
    texts: dict[int, str | None], width: int, percent: int
) -> dict[int, tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    }


def found(docs_df, width: int, percent: int) -> dict[int, tuple]:
    rows = index_by_id(find_near_duplicate_groups(docs_df, width, percent))
    return {doc_id: (row.n_shingles, row.component_id) for doc_id, row in rows.items()}


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 400).split()
    threshold_words = generate_text(4, 23).split()
    texts = EDGE_CASE_TEXTS | {
        1: "WORD",
        2: "É",
        3: "é",
        4: "",
        5: long_text,
        6: apply_random_edits(long_text, 300, rng),
    }
    texts |= {
        7: " ".join(threshold_words),
        8: " ".join(threshold_words[:20]),
        9: " ".join(threshold_words[4:]),
    }
    texts |= {100 + n: apply_random_edits(base_text, n % 7, rng) for n in range(300)}
    texts |= {900 - n: " ".join(chain_words[7 * n : 7 * n + 100]) for n in range(40)}
    expected = compute_expected_clusters(texts, 4, 85)
    assert [expected[doc_id][1] for doc_id in (1, 3, 4, 6, 8, 9, 900)] == [
        -3,
        3,
        4,
        5,
        7,
        9,
        861,
    ]
    assert found(create_dirty_docs_df(spark, texts), 4, 85) == expected


def test_oversized_buckets_preserve_clusters(strained):
    rng = random.Random(2)
    words = list("abcdefghijklmnopqrstuv")
    texts = {n: " ".join(rng.sample(words, rng.randint(1, 16))) for n in range(120)}
    expected = compute_expected_clusters(texts, 1, 60)
    assert 20 < len({component for _, component in expected.values()}) < 110
    assert found(create_docs_df(strained, texts), 1, 60) == expected


def test_empty_input_returns_no_rows(spark):
    assert found(create_docs_df(spark, {}), 5, 80) == {}


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_similar_sets_share_signature_with_valid_overlap_bound(percent):
    rng, n_similar = np.random.default_rng(percent), 0
    for _ in range(600):
        size = int(rng.integers(1, 200))
        frequency_classes = rng.choice(3, size, p=rng.dirichlet([0.3] * 3)).astype(
            np.uint64
        )
        tokens = np.sort(
            rng.integers(0, 1 << 62, size, np.uint64)
            | frequency_classes << np.uint64(62)
        )
        drop_rates = rng.random(2) * (100 - percent) / 110
        left, right = (
            tokens[rng.random(size) >= drop_rate] for drop_rate in drop_rates
        )
        overlap = len(np.intersect1d(left, right))
        if overlap and 100 * overlap >= percent * len(np.union1d(left, right)):
            n_similar += 1
            left_bounds, right_bounds = (
                dict(zip(*compute_prefix_signatures(side, percent)))
                for side in (left, right)
            )
            assert any(
                min(left_bounds[signature], right_bounds.get(signature, 0)) >= overlap
                for signature in left_bounds
            )
            assert may_be_similar(parity_bitmap(left), parity_bitmap(right), percent)
    assert n_similar > 100


def test_bitmap_filter_rejects_pair_just_below_threshold():
    tokens = np.random.default_rng(0).integers(0, 1 << 62, 1000, np.uint64)
    assert not may_be_similar(
        parity_bitmap(tokens[:900]), parity_bitmap(tokens[100:]), 85
    )


def test_frequent_tokens_are_combined_with_linear_signature_count():
    tokens = np.unique(np.random.default_rng(0).integers(0, 1 << 62, 50_000, np.uint64))
    frequent_tokens = tokens | np.uint64(2 << 62)
    assert np.isin(compute_prefix_signatures(tokens, 85)[0], tokens).all()
    signatures, _ = compute_prefix_signatures(frequent_tokens, 85)
    assert not np.isin(signatures, frequent_tokens).any()
    assert len(signatures) < 2 * len(tokens)
