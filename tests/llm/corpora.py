"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()

# Texts that every operator must handle. The IDs include the minimum and maximum 64-bit values.
EDGE_CASE_TEXTS = {
    -(2**63): None,
    -5: "",
    -4: " \t\n\r\x0b\x0c ",
    -3: "word",
    -2: "\N{GRINNING FACE} na\N{COMBINING DIAERESIS}ive\x00 \N{NO-BREAK SPACE} 漢字\x85x\r\n",
    2**63 - 1: "one  Two\tthree ",
}

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """
    count row rank start end kind size words score label ids kept spans edits hash place payload
    content component _salt a.b
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return {3: "the", 7: "and", 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


def create_docs_df(
    spark: SparkSession, texts: Mapping[int, str | None], id_col: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(
        list(texts.items()), f"{id_col} long, text string"
    ).coalesce(2)


def create_dirty_docs_df(
    spark: SparkSession, texts: Mapping[int, str | None], id_col: str = "doc_id"
) -> DataFrame:
    """Create a documents DataFrame with added duplicate rows, null IDs and conflicting columns."""
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    dirty_rows = [
        (longest_id, texts[longest_id]),
        (longest_id, None),
        (None, texts[longest_id]),
        (None, None),
    ]
    docs_df = spark.createDataFrame(
        [*texts.items(), *dirty_rows], f"{id_col} long, text string"
    )
    return docs_df.coalesce(2).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )


def index_by_id(rows: DataFrame, id_col: str = "doc_id") -> dict[int, Row]:
    """Collect the rows into a dict keyed by `id_col`, asserting that the IDs are unique."""
    collected_rows = rows.collect()
    rows_by_id = {row[id_col]: row for row in collected_rows}
    assert len(rows_by_id) == len(collected_rows)
    return rows_by_id
