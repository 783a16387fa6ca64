from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caremart.llm.repeats.anchors import AnchorSampling
from caremart.llm.repeats.doubling import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_docs_df,
    create_dirty_docs_df,
    generate_text,
)


def compute_expected_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple]:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = {
        doc_id: range(len(data) - length + 1) for doc_id, data in encoded_texts.items()
    }
    counts = Counter(
        data[i : i + length]
        for doc_id, data in encoded_texts.items()
        for i in starts[doc_id]
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        repeat_mask = bytearray(len(data))
        for i in starts[doc_id]:
            if counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        removed_spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(data, repeat_mask, strict=True)
            if not is_repeated
        )
        expected[doc_id] = (len(data), removed_spans, retained_bytes)
    return expected


def found(docs_df, length: int) -> dict[int, tuple]:
    return {
        doc_id: (row.n_bytes, [tuple(span) for span in row.removed], bytes(row.kept))
        for doc_id, row in index_by_id(remove_repeats(docs_df, length)).items()
    }


def test_removes_only_bytes_in_repeated_windows(spark):
    rng = random.Random(1)
    base_text = generate_text(1, 600)
    texts = EDGE_CASE_TEXTS | {
        1: base_text,
        2: base_text,
        3: generate_text(2, 40_000),
        4: generate_text(3, 40) * 3,
    }
    for size in (199, 200, 201, 230, 290):
        passage = generate_text(size, 80).encode("ascii", "ignore").decode()[:size]
        texts[size] = f"{generate_text(size + 2000, 30)}<{passage}>"
        texts[-size] = f"{passage}]{generate_text(size + 1000, 9)}"
    for doc_id in range(1000, 1020):
        start = rng.randrange(2000)
        edit_pos = rng.randrange(2100, 2600)
        texts[doc_id] = (
            f"{generate_text(doc_id, 20)}{base_text[start:edit_pos]}ü{base_text[edit_pos + 1 : edit_pos + 300]}"
        )
    text_to_split = generate_text(4, 45)
    texts |= {
        10: text_to_split[:150],
        11: text_to_split[150:],
        12: text_to_split,
        13: "ab" * 100,
        14: "xyz" * 68,
    }
    assert found(create_dirty_docs_df(spark, texts), 200) == compute_expected_repeats(
        texts, 200
    )


@pytest.mark.parametrize("length", [2, 23])
def test_matches_brute_force_with_skewed_ranks(strained, length):
    rng = random.Random(length)
    alphabet = "abcdefghijklmnopqrstuvwxyzé" if length == 2 else "aaaaaab"
    texts = {
        n: "".join(rng.choices(alphabet, k=n % (3 * length + 9))) for n in range(70)
    }
    texts |= {
        100 + n: f"{generate_text(n, 2)}a passage that all of these share{n}"
        for n in range(12)
    }
    assert found(create_docs_df(strained, texts), length) == compute_expected_repeats(
        texts, length
    )


def test_empty_input_returns_no_rows(spark):
    assert found(create_docs_df(spark, {}), 200) == {}


@pytest.mark.parametrize("length", [1, 9, 50, 200])
def test_anchors_are_content_defined_with_bounded_spacing(length):
    sampling = AnchorSampling(length)
    text = generate_text(5, 9000)
    batch = pa.record_batch({"doc_id": [1, 2, 3, 4], "text": [text, "", "short", text]})
    anchors, _, _, duplicate_anchors = (
        sampling.anchors(batch).drop_columns("doc_id").to_pylist()
    )
    assert anchors == duplicate_anchors
    assert 0 < np.diff([-1, *anchors["start"]]).min()
    assert np.diff([-1, *anchors["start"]]).max() <= sampling.spacing
