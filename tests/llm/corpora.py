"""Helpers for building synthetic texts and document DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tillstream.session import create_literal_df

# Synthetic edge cases: blank and non-English text, control characters, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "1234 5678 !!!",
    "ΟΔΥΣΣΕΥΣ İstanbul STRASSE ß",
    "日本語のテキスト 😀👍🏽",
    "é ́x non breaking space\x0bvertical\x0cfeed\x1cseparator\x00nul\x85next",
    "before<|endoftext|>after <|startoftext|> it's 'quoted'",
    "x" * 5000,
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1])] = rng.choice(
            [[], ["new"], [f"w{rng.randrange(50)}"]]
        )
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    return create_literal_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(partitions)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those used by operators, a column that needs quoting, and a map column."""
    extra_columns = {
        name: F.lit("mine")
        for name in (*names, "row", "block", "key", "count", "odd.name")
    }
    return rows.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def collect_by_id(rows: DataFrame) -> dict:
    return {row["doc_id"]: row for row in rows.toArrow().to_pylist()}


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(rows)))
