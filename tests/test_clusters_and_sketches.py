"""Clusters against a brute-force union-find; sketches against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsmith.operators.standardize import standardize
from feedsmith.plans import approximate as A
from feedsmith.plans.listings import review_elements
from feedsmith.functions.columns import utc_day
from feedsmith.schemas import PROPERTY_SCHEMA
from feedsmith.sources import tables


@pytest.fixture(scope="module")
def std(spark, sf001):
    return standardize(tables.listings(spark, sf001), tables.reviews(spark, sf001), sort=False).cache()


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, slug, country in rows:
        find(node)
        if slug and country:
            groups.setdefault((slug, country), []).append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def test_clusters_match_union_find(std):
    rows = [tuple(r) for r in std.select("feed_provider_id", "property_slug", "country_code").collect()]
    want = _union_find(rows)
    got = {r.feed_provider_id: (r.cluster_id, r.cluster_size) for r in A.cluster_listings(std).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_chain_of_links_is_followed(spark):
    # Made-up rows: a-b share one slug, b-c another, so a, b, c form one cluster.
    rows = [("a", "x", "FR"), ("b", "x", "FR"), ("b", "y", "FR"), ("c", "y", "FR"), ("d", "", "FR"), ("e", "x", None)]
    df = spark.createDataFrame(rows, "feed_provider_id string, property_slug string, country_code string")
    got = {r.feed_provider_id: (r.cluster_id, r.cluster_size) for r in A.cluster_listings(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_distinct_estimates_within_five_percent(std):
    exact = {r[0]: r[1] for r in std.groupBy("country_code").agg(F.count_distinct("feed_provider_id")).collect()}
    est = {r.country_code: r.distinct_listings for r in A.distinct_listings_by_country(std).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    got = {r.day: r for r in A.review_score_quantiles(reviews).collect()}
    scores = {}
    elements = review_elements(reviews).where("score is not null and posted_at is not null")
    for r in elements.select(utc_day("posted_at").alias("day"), "score").collect():
        scores.setdefault(r.day, []).append(r.score)
    assert set(got) == set(scores)
    for day, values in scores.items():
        n = len(values)
        assert got[day].n == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90)):
            below = sum(x < v for x in values) / n
            at_or_below = sum(x <= v for x in values) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01 and v in values


def test_hot_keys_hold_every_heavy_key(spark, sf001):
    reviews = tables.reviews(spark, sf001).where("id is not null")
    total = reviews.count()
    counts = {r.id: r["count"] / total for r in reviews.groupBy("id").count().collect()}
    got = {r.source_id: r.est_share for r in A.hot_review_keys(tables.reviews(spark, sf001)).collect()}
    assert {k for k, s in counts.items() if s >= 0.01} <= set(got)
    assert all(counts[k] >= 0.005 and abs(s - counts[k]) <= 0.02 * counts[k] for k, s in got.items())


def test_country_vote_learns_a_real_signal(spark):
    # Made-up listings whose city and currency tell the country, with noise.
    rows = []
    cities = {
        "DE": ["berlin", "köln"], "FR": ["paris", "lyon"], "ES": ["madrid", "sevilla"], "US": ["austin", "boston"]
    }
    currency = {"DE": "EUR", "FR": "EUR", "ES": "EUR", "US": "USD"}
    for i in range(2000):
        country = ["US", "US", "DE", "FR", "ES"][i % 5]
        city = cities[country][i % 2] if i % 7 else "nowhere"
        rows.append((str(i), {"en-us": f"Place {i}"}, {"trader": {"address": {"city": city, "country": None}}},
                     {"country": country}, currency[country], {"stars": 3.0}, 10.0, None))
    listings = spark.createDataFrame(rows, PROPERTY_SCHEMA)
    row = A.holdout_accuracy(listings).collect()[0]
    assert row.held_out > 200
    assert row.correct >= 0.8 * row.held_out > row.majority_correct


def test_country_vote_is_never_far_below_the_majority_guess(spark, sf001):
    row = A.holdout_accuracy(tables.listings(spark, sf001)).collect()[0]
    assert row.held_out > 100
    assert row.correct >= row.majority_correct - 0.02 * row.held_out


def test_imputed_rows_are_the_unresolved_keys(spark, sf001, std):
    out = A.impute_countries(tables.listings(spark, sf001))
    missing = std.where("country_code is null").select("feed_provider_id").distinct()
    assert out.count() == missing.count()
    assert out.where("predicted_country is not null").count() > 0.8 * out.count()
