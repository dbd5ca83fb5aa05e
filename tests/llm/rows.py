"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "and", "ing", "er", "th", "on"], "de": ["sch", "der", "ung", "ein", "ü", "keit"]}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def documents(spark, texts, langs=None, sources=None, first=0):
    rows = [(first + i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, f"s{i % 3}"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def clashing(docs):
    """``docs`` with a null in every column, a repeated row, and more columns that operators use themselves."""
    nulls = docs.sparkSession.createDataFrame([(None, None, None, None, None)], SCHEMA)
    more = docs.unionByName(docs.limit(1)).unionByName(nulls)
    return more.selectExpr(
        "*",
        "1 AS score",
        "'x' AS spans",
        "'y' AS blob",
        "2 AS size",
        "3 AS fp",
        "4 AS epoch",
        "5 AS lang_pred",
        "6 AS component",
    )
