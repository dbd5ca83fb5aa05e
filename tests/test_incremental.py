"""Merges, folds and resumable runs give the same table however they are split."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedsmith.functions.columns import utc_day
from feedsmith.operators.standardize import standardize
from feedsmith.plans import incremental as inc
from feedsmith.sources import tables
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    return tables.listings(spark, sf0001), tables.reviews(spark, sf0001)


def _split_by_day(df, parts):
    day = F.dayofyear(utc_day("received_at"))
    return [df.where(day % parts == i) for i in range(parts)]


def test_upsert_in_batches_equals_all_at_once(spark, feeds, tmp_path):
    listings, reviews = feeds
    once = str(tmp_path / "once")
    inc.merge_listing_delivery(listings, once)
    batched = str(tmp_path / "batched")
    for part in reversed(_split_by_day(listings, 3)):
        inc.merge_listing_delivery(part, batched)
    inc.merge_listing_delivery(_split_by_day(listings, 3)[0], batched)
    a = spark_rows(inc.read_merged_listings(spark, once, reviews))
    b = spark_rows(inc.read_merged_listings(spark, batched, reviews))
    assert same_rows(a, b)
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids)) == listings.where("id is not null").select("id").distinct().count()


def test_upsert_keeps_a_latest_version(spark, feeds, tmp_path):
    listings, reviews = feeds
    target = str(tmp_path / "t")
    inc.merge_listing_delivery(listings, target)
    merged = inc.merged_records(spark, target)
    latest = listings.groupBy("id").agg(F.max("received_at").alias("m"))
    joined = merged.join(latest, merged.source_id == latest.id)
    assert joined.where("received_at <> m").count() == 0


def test_fold_twice_changes_nothing(spark, feeds, tmp_path):
    _, reviews = feeds
    state = str(tmp_path / "state")
    parts = _split_by_day(reviews, 2)
    assert inc.fold_review_deliveries(parts[0], state)
    first = spark_rows(inc.review_score_state(spark, state))
    assert inc.fold_review_deliveries(parts[0], state) == []
    assert same_rows(first, spark_rows(inc.review_score_state(spark, state)))
    inc.fold_review_deliveries(reviews, state)
    folded = spark_rows(inc.review_score_state(spark, state))
    fresh = str(tmp_path / "fresh")
    inc.fold_review_deliveries(reviews, fresh)
    assert same_rows(folded, spark_rows(inc.review_score_state(spark, fresh)))


def test_resume_after_stop_equals_uninterrupted_run(spark, feeds, tmp_path):
    listings, reviews = feeds
    flat = str(tmp_path / "flat")
    listings.repartition(4).write.parquet(flat)
    root = str(tmp_path / "run")
    assert inc.run_resumable(spark, flat, reviews, root, files_per_batch=1, stop_after_batches=2) is None
    done = inc.run_resumable(spark, flat, reviews, root, files_per_batch=1)
    again = inc.run_resumable(spark, flat, reviews, root, files_per_batch=1)
    expected = spark_rows(standardize(listings, reviews))
    assert same_rows(spark_rows(done), expected)
    assert same_rows(spark_rows(again), expected)


def test_a_date_that_arrives_in_two_calls_is_folded_whole(spark, feeds, tmp_path):
    _, reviews = feeds
    morning = reviews.where(F.hour("received_at") < 12)
    split, once = str(tmp_path / "split"), str(tmp_path / "once")
    assert inc.fold_review_deliveries(morning, split)
    assert inc.fold_review_deliveries(reviews, split)
    inc.fold_review_deliveries(reviews, once)
    assert same_rows(spark_rows(inc.review_score_state(spark, split)), spark_rows(inc.review_score_state(spark, once)))


def test_a_merge_writes_in_proportion_to_its_rows(spark, feeds, tmp_path):
    listings, reviews = feeds
    target, once = str(tmp_path / "t"), str(tmp_path / "once")
    inc.merge_listing_delivery(listings, target)
    files = lambda: {p: p.stat().st_size for p in (tmp_path / "t").rglob("part-*.parquet")}
    before = files()
    inc.merge_listing_delivery(listings.where("id IS NOT NULL").limit(1), target)
    added = {p: n for p, n in files().items() if p not in before}
    assert files().keys() > before.keys() and sum(added.values()) < sum(before.values()) / 5
    inc.merge_listing_delivery(listings, once)
    assert same_rows(
        spark_rows(inc.read_merged_listings(spark, target, reviews)),
        spark_rows(inc.read_merged_listings(spark, once, reviews)),
    )


def test_a_target_is_compacted_when_much_was_appended(spark, tmp_path):
    target, order = str(tmp_path / "t"), F.col("n")
    rows = lambda first, n: spark.range(first, first + 200).select(F.col("id").alias("k"), F.lit(n).alias("n"))
    merge = lambda first, n, **limits: inc.merge_rows(rows(first, n), target, ["k"], order, **limits)
    generations = lambda: sorted(p.name for p in (tmp_path / "t").iterdir())
    merge(0, 1)
    merge(100, 2, share=9.0)
    assert generations() == ["generation=0"]
    (tmp_path / "t" / "generation=1" / "merge=base").mkdir(parents=True)  # a compaction that failed
    merge(200, 0, share=9.0, merges=2)
    assert generations() == ["generation=0", "generation=1", "generation=2"]
    assert len(list((tmp_path / "t" / "generation=2").iterdir())) == 1
    found = {r.k: r.n for r in inc.read_target(spark, target, rows(0, 1).schema, ["k"], order).collect()}
    assert found == {k: 1 if k < 100 else 2 if k < 300 else 0 for k in range(400)}


def test_feeds_of_one_day_or_without_rows(spark, feeds, tmp_path):
    listings, reviews = feeds
    day = listings.where(utc_day("received_at") == listings.select(F.min(utc_day("received_at"))).first()[0])
    for name, feed in (("day", day), ("none", listings.limit(0))):
        feed.write.parquet(f"{tmp_path}/{name}/listings.parquet")
        reviews.write.parquet(f"{tmp_path}/{name}/reviews.parquet")
        got = inc.upsert_latest_listings(spark, f"{tmp_path}/{name}")
        assert got.count() == feed.where("id IS NOT NULL").select("id").distinct().count()


def test_merged_rows_keep_null_keys(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(values, "k string, v long, n long")
    target = str(tmp_path / "t")
    inc.merge_rows(rows((None, 1, 1), ("a", 1, 1)), target, ["k"], F.col("n"))
    for _ in range(2):
        inc.merge_rows(rows((None, 2, 2), ("a", 0, 0), ("b", 2, 2)), target, ["k"], F.col("n"))
    found = inc.read_target(spark, target, rows(("a", 1, 1)).schema, ["k"], F.col("n")).select("k", "v").collect()
    assert {tuple(r) for r in found} == {(None, 2), ("a", 1), ("b", 2)} and len(found) == 3


def test_compacted_rows_are_read_without_a_shuffle(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(values, "k string, n long")
    target, order = str(tmp_path / "t"), F.col("n")
    read = lambda: inc.read_target(spark, target, rows(("a", 1)).schema, ["k"], order)
    shuffles = lambda: "Exchange" in read()._jdf.queryExecution().executedPlan().toString()
    inc.merge_rows(rows((None, 1), (None, 2), ("a", 1), ("a", 1), ("", 3)), target, ["k"], order)
    assert not shuffles() and {tuple(r) for r in read().collect()} == {(None, 2), ("a", 1), ("", 3)} and read().count() == 3
    inc.merge_rows(rows((None, 1), ("a", 4)), target, ["k"], order, share=9.0)
    assert shuffles() and {tuple(r) for r in read().collect()} == {(None, 2), ("a", 4), ("", 3)} and read().count() == 3


def test_reviews_with_equal_or_earlier_times_are_folded_once(spark, feeds, tmp_path):
    schema, state = feeds[1].schema, str(tmp_path / "state")
    row = lambda key, hour, *scores: (key, [(s, None) for s in scores], datetime(2026, 1, 5, hour))
    deliveries = [
        [row("a", 12, 8.0)], [row("b", 12, 6.0, None)], [row("a", 11, 4.0), row("a", 11, 4.0)], [("c", None, datetime(2026, 1, 4))]
    ]
    for delivery in [*deliveries, *deliveries[::-1], sum(deliveries, [])]:
        inc.fold_review_deliveries(spark.createDataFrame([dict(zip(("id", "reviews", "received_at"), r)) for r in delivery], schema), state)
    got = {r.source_id: (r.records, r.scored, r.score_sum) for r in inc.review_score_state(spark, state).collect()}
    assert got == {"a": (3, 3, 16.0), "b": (1, 1, 6.0), "c": (1, 0, None)}
