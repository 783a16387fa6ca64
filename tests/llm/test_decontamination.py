from __future__ import annotations

import random
import re

from caremart.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)


def get_shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def test_detects_embedded_benchmark_items(spark):
    short_item = generate_text(1, 14)
    long_item = generate_text(2, 300)
    items = {1: short_item, 2: long_item, 3: short_item, 4: None, 5: "?!", 6: "Word"}
    cases = {
        10: (
            f"{generate_text(3, 30_000)} {short_item}, {generate_text(4, 30_000)}",
            [1, 3],
        ),
        11: (" | ".join(short_item.upper().split()), [1, 3]),
        12: (" ".join(short_item.split()[:12]), [1, 3]),
        13: (" ".join(short_item.split()[:11] * 3), []),
        14: (
            f"{long_item[:1000]} an aside {long_item[1000:]}\n{short_item}",
            [1, 2, 3],
        ),
        15: (long_item[:1200], []),
        16: ("a word among others", []),
    }
    texts = EDGE_CASE_TEXTS | {doc_id: text for doc_id, (text, _) in cases.items()}
    rows = index_by_id(
        find_contamination(
            create_dirty_docs_df(spark, texts),
            create_dirty_docs_df(spark, items, "item_id"),
        )
    )
    expected = (
        dict.fromkeys(texts, [])
        | {-3: [6]}
        | {doc_id: item_ids for doc_id, (_, item_ids) in cases.items()}
    )
    assert {doc_id: row.item_ids for doc_id, row in rows.items()} == expected
    assert rows[12][1:] == (True, 2, [1, 3], 0.8)
    assert rows[13][1:] == (False, 0, [], 0.0)


def test_matches_brute_force_on_shared_shingles_without_broadcast(strained):
    def generate_random_texts(
        seed: int, n_texts: int, max_words: int
    ) -> dict[int, str]:
        rng = random.Random(seed)
        sizes = [rng.randint(1, max_words) for _ in range(n_texts)]
        return dict(
            enumerate(" ".join(rng.choices("abcdef", k=size)) for size in sizes)
        )

    docs = generate_random_texts(1, 60, 60)
    items = generate_random_texts(2, 40, 40)
    item_shingles = {item_id: get_shingles(text, 2) for item_id, text in items.items()}
    doc_shingles = {doc_id: get_shingles(text, 2) for doc_id, text in docs.items()}
    expected = {
        doc_id: [
            item_id
            for item_id, shingles in item_shingles.items()
            if 10 * len(shingles & doc_shingles[doc_id]) >= 7 * len(shingles)
        ]
        for doc_id in docs
    }
    result_df = find_contamination(
        create_docs_df(strained, docs),
        create_docs_df(strained, items, "item_id"),
        2,
        70,
    )
    assert {
        doc_id: row.item_ids for doc_id, row in index_by_id(result_df).items()
    } == expected


def test_empty_tables(spark):
    texts = {1: generate_text(1, 20)}
    assert (
        find_contamination(
            create_docs_df(spark, {}), create_docs_df(spark, texts, "item_id")
        ).count()
        == 0
    )
    (row,) = find_contamination(
        create_docs_df(spark, texts), create_docs_df(spark, {}, "item_id")
    ).collect()
    assert not row.contaminated


def test_full_benchmark_copy_matches_every_item(spark):
    items = {item_id: generate_text(item_id, 30) for item_id in range(4000)}
    docs_df = create_docs_df(
        spark, {1: "\n".join(items.values()), 2: generate_text(-5000, 300)}
    )
    rows = index_by_id(
        find_contamination(docs_df, create_docs_df(spark, items, "item_id"))
    )
    assert (rows[1].item_ids, rows[2].item_ids) == (list(items), [])
