"""Loads that remember what they took: repeated runs, files completed later, and changes merged by id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedsmith.plans import loads
from feedsmith.sources import tables
from tests.compare import same_rows, spark_rows

AT = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
LINES = "line_id long, feed string, file_name string, line_no int, received_at timestamp, body string"
FILES = "landing_id long, file_name string, stored_at timestamp, line_count int"


def _lines(spark, rows):
    return spark.createDataFrame([(i, feed, name, i, AT, body) for i, (feed, name, body) in enumerate(rows)], LINES)


def test_files_load_once_and_when_complete(spark, tmp_path):
    root = str(tmp_path / "loads")
    # Made-up feed lines: one file is complete, one lacks a line, and one line is not JSON.
    early = [("property", "a", '{"id": "1"}'), ("property", "a", "{"), ("review", "b", '{"id": "1", "reviews": [{"score": 4}]}')]
    late = [*early, ("review", "b", '{"id": "1", "reviews": [{"score": 8}]}')]
    files = spark.createDataFrame([(1, "a", AT, 2), (2, "b", AT, 2), (3, "c", None, 5)], FILES)

    first = {r.file_name: r for r in loads.load_files(_lines(spark, early), files, root).collect()}
    assert {n: r.outcome for n, r in first.items()} == {"a": "loaded", "b": "short", "c": "undeclared"}
    assert (first["a"].unreadable_lines, first["a"].standardized_rows) == (1, 1)
    assert [r.review_score for r in loads.loaded_listings(spark, root).collect()] == [None]

    for _ in range(2):
        again = {r.file_name: r.outcome for r in loads.load_files(_lines(spark, late), files, root).collect()}
        assert again == {"a": "loaded", "b": "loaded", "c": "undeclared"}
        assert [r.review_score for r in loads.loaded_listings(spark, root).collect()] == [6.0]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_empty_feed_loads_nothing(spark, tmp_path):
    root = str(tmp_path / "loads")
    states = loads.load_files(_lines(spark, []), spark.createDataFrame([], FILES), root)
    assert states.count() == loads.loaded_listings(spark, root).count() == 0


def test_publishes_in_steps_equal_one_publish(spark, sf0001, tmp_path):
    listings, reviews = tables.listings(spark, sf0001), tables.reviews(spark, sf0001)
    root, day = str(tmp_path / "published"), 86_400_000_000
    for upto in (loads.LAST_PUBLISH - 20 * day, loads.LAST_PUBLISH, loads.LAST_PUBLISH + 300 * day):
        sent = loads.publish_changes(listings, reviews, root, upto)
        assert sent.count() > 0
        whole = loads.latest_versions(loads._before(listings, upto), loads._before(reviews, upto))
        assert same_rows(spark_rows(loads.published_listings(spark, root)), spark_rows(whole))
        assert loads.publish_changes(listings, reviews, root, upto).count() == 0
    assert sent.count() < whole.count()


def test_only_real_differences_are_changes(spark, sf0001):
    rows = loads.latest_versions(tables.listings(spark, sf0001), tables.reviews(spark, sf0001))
    noise = rows.withColumn("review_score", F.col("review_score") * (1 + 1e-12))
    assert loads.changed_rows(rows, noise).count() == 0
    renamed = rows.withColumn("property_name", F.lit("x"))
    assert {r.change for r in loads.changed_rows(rows, renamed).select("change").distinct().collect()} == {"update"}
