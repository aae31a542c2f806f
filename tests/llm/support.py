"""Synthetic documents and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "  Two  WORDS ",
    "É é İ ǅ ΟΔΟΣ é ́x J̌",
    "no break space\x1cand\x85more",
    "中文没有空格，日本語も。😀👩‍👩‍👧 \U0010ffff",
    "nul\x00byte � ﻿ ▁marked▁▁ text",
    "<s> </s> <unk> <0x41> <|endoftext|>glued<|startoftext|> it's they'LL 1234",
    "line\r\nbreaks;\r\n\n\n    indented",
]

# Column names that the operators use internally, plus some that need careful quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_row",
    "__row",
    "_found",
    "row",
    "node",
    "count",
    "word",
    "cell",
    "_order",
    "a.b",
    "x `y",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert all(
        [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        for row in df.collect()
    )


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 3000
) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vé", "zu"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.choice([0, 1, 1])] = rng.choice(
            [[], [f"x{rng.randrange(10**6)}"]]
        )
    return words


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
