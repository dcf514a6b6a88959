"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "Üben macht\u00a0den MEISTER 😀",
    "a\x00b \x0b c\r\n",
    "x" * 70_000,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ba",
    "ré",
    "to",
    "lin",
    "ga",
    "mur",
    "si",
    "do",
    "ven",
    "ka",
    "plo",
    "nu",
)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_docs_df_with_ids(spark, list(enumerate(texts)))


def make_docs_df_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
