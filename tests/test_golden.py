"""Hand-checked edge cases of the standardized table, built in the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedsmith.operators.standardize import numbered_by_id, standardize
from feedsmith.schemas import CONTRACT_COLUMNS, PROPERTY_SCHEMA, REVIEW_SCHEMA

PROPERTIES = [
    {
        "id": "1",
        "name": {"en-us": " Sea View ", "de": "Meerblick"},
        "description": {"trader": {"address": {"city": " Miami ", "country": "gb"}}},
        "location": {"country": "us"},
        "currency": "USD",
        "rating": {"stars": 4},
    },
    {
        "id": "2",
        "name": {"de": "Gästehaus Süd", "fr": "Auberge"},
        "description": {"trader": {"address": {"city": "München", "country": "de"}}},
        "currency": "eur",
    },
    {"id": "3", "name": {"fr": "Hôtel & Spa!", "es": "Hotel"}, "location": {"country": "fr"}, "rating": {"stars": 3.5}},
    {"id": "4", "name": {"es": "¡Casa_Sol!"}},
    {"id": "5", "name": {"it": "Albergo"}, "description": {"trader": {"address": {"city": "Oslo"}}}},
    {"id": "6"},
    {
        "id": "7",
        "name": {"en-us": "", "de": "Ungenutzt"},
        "description": {"trader": {"address": {"city": "Rome", "country": "it"}}},
        "location": {"country": ""},
        "currency": "",
    },
    {"id": "8", "name": {"en-us": "東京"}, "location": {"country": "jp"}},
    {"id": "10", "name": {"en-us": "Twin"}},
    {"id": "10", "name": {"en-us": "Twin"}},
    {"id": None, "name": {"en-us": "Dropped"}},
]

REVIEWS = [
    {"id": "1", "reviews": [{"score": 8}, {"score": 10}]},
    {"id": "1", "reviews": [{"score": 3}]},
    {"id": "2", "reviews": [{"score": 7.5}, {"score": None}]},
    {"id": "3", "reviews": []},
    {"id": "4", "reviews": None},
    {"id": "5", "reviews": [{"score": None}]},
    {"id": "10", "reviews": [{"score": 9}]},
    {"id": "99", "reviews": [{"score": 1}]},
    {"id": None, "reviews": [{"score": 5}]},
]

EXPECTED = [
    ("GEN-1", "1", "Sea View Miami", "sea-view-miami", "US", "USD", 0.0, 4.0, 7.0, True),
    ("GEN-10", "10", "Twin", "twin", None, "USD", 0.0, 0.0, 9.0, True),
    ("GEN-10", "10", "Twin", "twin", None, "USD", 0.0, 0.0, 9.0, True),
    ("GEN-2", "2", "Gästehaus Süd München", "g-stehaus-s-d-m-nchen", "DE", "eur", 0.0, 0.0, 7.5, True),
    ("GEN-3", "3", "Hôtel & Spa!", "h-tel-spa", "FR", "USD", 0.0, 3.5, None, True),
    ("GEN-4", "4", "¡Casa_Sol!", "casa-sol", None, "USD", 0.0, 0.0, None, True),
    ("GEN-5", "5", "Oslo", "oslo", None, "USD", 0.0, 0.0, None, True),
    ("GEN-6", "6", None, None, None, "USD", 0.0, 0.0, None, True),
    ("GEN-7", "7", " Rome", "rome", "", "", 0.0, 0.0, None, True),
    ("GEN-8", "8", "東京", "", "JP", "USD", 0.0, 0.0, None, True),
]


@pytest.fixture(scope="module")
def feeds(spark):
    listings = spark.read.schema(PROPERTY_SCHEMA).json(
        spark.sparkContext.parallelize([json.dumps(r) for r in PROPERTIES])
    )
    reviews = spark.read.schema(REVIEW_SCHEMA).json(spark.sparkContext.parallelize([json.dumps(r) for r in REVIEWS]))
    return listings, reviews


def test_golden_rows_in_order(feeds):
    listings, reviews = feeds
    out = standardize(listings, reviews)
    assert tuple(out.columns) == CONTRACT_COLUMNS
    assert [tuple(r) for r in out.collect()] == EXPECTED


def test_default_score_applies_after_the_join(feeds):
    listings, reviews = feeds
    out = standardize(listings, reviews, default_score=0.0).collect()
    assert all(r.review_score is not None for r in out)
    assert {r.id: r.review_score for r in out}["GEN-1"] == 7.0


def test_positions_follow_text_order(feeds):
    listings, reviews = feeds
    rows = numbered_by_id(standardize(listings, reviews, sort=False)).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 11))
    assert [r.id for r in rows] == sorted(r.id for r in rows)
    assert rows[1].id == "GEN-10"


def test_slug_laws(spark):
    from feedsmith.functions.columns import slugify

    # Made-up names covering case mapping, symbols and non-Latin scripts.
    names = ["İstanbul Loft", "Straße 5", "--a--b--", "東京", "Ünïcode Çafé", "ok-already", "\tTab Space "]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", slugify(F.col("n")).alias("s"))
    df = df.select("n", "s", slugify(F.col("s")).alias("again"))
    rows = {r.n: r for r in df.collect()}
    assert rows["İstanbul Loft"].s == "i-stanbul-loft"
    assert rows["Straße 5"].s == "stra-e-5"
    assert rows["東京"].s == ""
    for r in rows.values():
        assert r.s == r.again
        assert r.s == "" or all(
            part and part.isascii() and part.isalnum() and part == part.lower() for part in r.s.split("-")
        )
