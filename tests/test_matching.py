"""Similar names, merged duplicates and clean keys against plain versions on small made-up listings."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations

from pyspark.sql import functions as F

from feedsmith.operators.standardize import standardize
from feedsmith.plans import matching as M
from feedsmith.plans.approximate import cluster_listings
from feedsmith.sources import tables
from tests.compare import same_rows, spark_rows


def _pairs(spark, names):
    rows = spark.createDataFrame([(n, str(i)) for i, n in enumerate(names)], "property_name string, feed_provider_id string")
    return {(r.words_a, r.words_b): (r.similarity, r.listings_a, r.listings_b) for r in M.similar_names(M.listings_by_name(rows)).collect()}


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    names = []
    for _ in range(60):
        words = rng.sample(vocabulary, rng.randint(1, 24))
        names.append(" ".join(["hotel", *words]))
        for edits in range(1, 4):
            changed = [w for w in words if rng.random() > edits / 20] + rng.sample(vocabulary, edits - 1)
            names.append("-".join(["Hotel", *changed]))
    sets = {" ".join(sorted({*n.lower().replace("-", " ").split()})) for n in names}
    want = {}
    for a, b in combinations(sorted(sets), 2):
        x, y = set(a.split()), set(b.split())
        if 5 * len(x & y) >= 4 * len(x | y):
            want[a, b] = len(x & y) / len(x | y)
    got = _pairs(spark, names)
    assert {k: v[0] for k, v in got.items()} == want and len(want) > 50


def test_short_names_are_compared_only_if_similar(spark):
    # Made-up names of four words: all share two rare words, and only the longer one resembles another.
    names = [f"rare seldom w{i} v{i % 7}" for i in range(300)] + ["rare seldom w0 v0 more"]
    rows = spark.createDataFrame([(n, str(i)) for i, n in enumerate(names)], "property_name string, feed_provider_id string")
    by_name = M.listings_by_name(rows).groupBy("words").agg(F.count(F.lit(1)).alias("listings"))
    split = by_name.withColumn("w", F.split("words", " ")).withColumn("n", F.size("w"))
    met = M._short_names_met(split, 4, 14).collect()
    assert [(r.words_a, r.words_b) for r in met] == [("more rare seldom v0 w0", "rare seldom v0 w0")]
    assert M._long_names_met(split, 4, 14).count() == 0


def test_names_that_are_null_without_words_or_very_long(spark):
    long = [f"x{i}" for i in range(300)]
    names = [None, "", "--", "Grand Hotel Zoé Lyon", "zoé, GRAND hotel lyon lyon", "Grand Hotel Zoé Lyon Centre", " ".join(long), " ".join(long[5:])]
    got = _pairs(spark, names)
    assert got.pop(("centre grand hotel lyon zoé", "grand hotel lyon zoé")) == (0.8, 1, 2)
    assert [v for v in got.values()] == [(295 / 300, 1, 1)]
    assert _pairs(spark, []) == {}


def test_merged_duplicates_cover_every_key_once(spark, sf0001):
    listings, reviews = tables.listings(spark, sf0001), tables.reviews(spark, sf0001)
    clusters = cluster_listings(standardize(listings, reviews, sort=False)).cache()
    merged = M.merge_clusters(listings, reviews, clusters).collect()
    keys = {r.feed_provider_id: r.cluster_id for r in clusters.collect()}
    assert sum(r.members for r in merged) == len(keys) and {r.cluster_id for r in merged} == set(keys.values())
    assert all(keys[r.feed_provider_id] == r.cluster_id for r in merged)
    scores, newest = {}, {}
    for r in reviews.where("id IS NOT NULL").collect():
        if r.id in keys:
            scores.setdefault(keys[r.id], []).extend(e.score for e in r.reviews or [] if e.score is not None)
    for r in listings.where("id IS NOT NULL").collect():
        newest[keys[r.id]] = max(newest.get(keys[r.id], r.received_at), r.received_at)
    delivered = {(r.id, r.received_at) for r in listings.collect()}
    for r in merged:
        of = scores.get(r.cluster_id)
        assert (r.review_score is None) if not of else abs(r.review_score - sum(of) / len(of)) < 1e-9
        assert (r.feed_provider_id, newest[r.cluster_id]) in delivered
    twice = M.merge_clusters(listings.unionByName(listings), reviews, clusters)
    assert same_rows(spark_rows(twice), [tuple(r) for r in merged])


def test_clean_keys(spark):
    cases = {" 123 ": "123", "00123": "123", "L-00123": "123", "000": "0", "l-123": "l-123", "L-L-1": "L-1", "L-": "", "0x": "0x", None: None}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "k string, v string")
    assert rows.where(~M.clean_key(F.col("k")).eqNullSafe(F.col("v"))).collect() == []
