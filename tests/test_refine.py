"""Country codes, prices and the publishing gate on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from feedsmith.plans import refine
from tests.compare import same_rows

UTC = dt.timezone.utc


def test_one_code_per_country(spark):
    cases = {
        "USA": "US", " us": "US", "Us ": "US", "\tdeu\n": "DE", "UK": "UK", "Germany": "GERMANY", "276": "276",
        "XYZ": "XYZ", "": "", "  ": "", None: None, "A B": "A B",
    }
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "n int, country_code string")
    codes = refine.country_codes(spark)
    once = refine.normalize_countries(rows, codes)
    assert {r.n: r.country_code for r in once.collect()} == dict(enumerate(cases.values()))
    again = refine.normalize_countries(once, codes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    assert codes.count() == codes.select("alpha2").distinct().count() > 240


def test_normalized_table_keeps_every_row(spark, sf0001):
    got = refine.country_code_normalization(spark, sf0001)
    plain = refine._standardized(spark, sf0001)
    assert got.count() == plain.count()
    assert got.drop("country_code").exceptAll(plain.drop("country_code")).count() == 0


def test_rate_of_the_delivery_day(spark):
    rates = spark.createDataFrame(refine.USD_RATES, "currency string, valid_from date, rate double")
    cases = [
        ("EUR", dt.datetime(2026, 1, 31, 23, 59, tzinfo=UTC), 1.1),
        (" eur ", dt.datetime(2026, 2, 1, tzinfo=UTC), 1.08),
        ("EUR", dt.datetime(2027, 1, 1, tzinfo=UTC), 1.12),
        ("USD", dt.datetime(2025, 12, 31, tzinfo=UTC), None),
        ("", dt.datetime(2026, 2, 1, tzinfo=UTC), None),
        ("SEK", dt.datetime(2026, 2, 1, tzinfo=UTC), None),
    ]
    rows = spark.createDataFrame(
        [(i, c, at, 10.0) for i, (c, at, _) in enumerate(cases)],
        "n int, currency string, received_at timestamp, price double",
    )
    rated = refine.with_usd_rate(rows, rates)
    assert [r.rate for r in rated.orderBy("n").collect()] == [rate for _, _, rate in cases]
    assert {r.currency: r.prices for r in refine.unrated_prices(rated).collect()} == {"USD": 1, "": 1, "SEK": 1}


def test_gate_publishes_only_sound_rows(spark, sf0001, tmp_path):
    rows = refine._standardized(spark, sf0001)
    out = refine.publish_sound_rows(rows, "gate_test.listings", str(tmp_path))
    published = spark.table("gate_test.listings")
    bad = out.where(F.size("problems") > 0)
    assert out.drop("problems").exceptAll(rows).count() == rows.exceptAll(out.drop("problems")).count() == 0
    assert published.count() + bad.count() == rows.count() and 0 < bad.count() < rows.count()
    counts = {r.problem: r.rows for r in spark.read.parquet(f"{tmp_path}/problem_counts").collect()}
    assert counts["country"] == bad.where(F.array_contains("problems", "country")).count()


def test_medians_and_outliers_equal_plain_ones(spark):
    rng = random.Random(2)
    groups = {c: [rng.choice([5.0, 7.5, rng.uniform(0.001, 9e6)]) for _ in range(n)] for c, n in (("A", 1), ("B", 2), ("", 301), (None, 500))}
    data = [(str(i), "n", c, "USD", p) for c, prices in groups.items() for i, p in enumerate(prices)]
    data += [("z", "n", "A", "USD", 0.0), ("z", "n", "C", "USD", None), ("y", None, "B", None, -1.0)]
    rows = spark.createDataFrame(data, "id string, property_name string, country_code string, currency string, usd_price double")
    medians = {c: statistics.median(prices) for c, prices in groups.items()}
    assert {r[0]: r[1] for r in refine.group_medians(rows.where("usd_price > 0"), "country_code", "usd_price").collect()} == medians
    far = lambda p, m: p > 10 * m or p < m / 10
    want = [(*r, medians[r[2]]) for r in data if r[4] and r[4] > 0 and far(r[4], medians[r[2]])]
    assert want and same_rows([tuple(r) for r in refine.price_outliers(rows).collect()], want)
    assert refine.price_outliers(rows.limit(0)).count() == 0


def test_outliers_of_the_feed(spark, sf0001):
    priced = refine.normalize_countries(refine.convert_prices_to_usd(spark, sf0001), refine.country_codes(spark))
    peers = {}
    for r in priced.where("usd_price > 0").collect():
        peers.setdefault(r.country_code, []).append(r.usd_price)
    medians = {c: statistics.median(p) for c, p in peers.items()}
    want = sum(p > 10 * medians[c] or p < medians[c] / 10 for c, prices in peers.items() for p in prices)
    assert refine.listing_price_outliers(spark, sf0001).count() == want
