"""Price changes, listing versions and inferred schemas against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from feedsmith.plans import catalog, feed_lines, history, listings as L
from feedsmith.schemas import REVIEW_SCHEMA
from feedsmith.sources import tables
from tests.compare import same_rows, spark_rows


def test_price_changes(spark, sf0001):
    records = catalog._parsed_responses(spark, sf0001)
    by_id = defaultdict(list)
    for r in catalog.P.unnest(records, ("fetched_at",)).collect():
        if r.id is not None and r.price is not None:
            by_id[r.id].append((r.fetched_at, r.response_id, r.pos, r.price))
    want = []
    for i, seen in by_id.items():
        seen.sort()
        want += [(i, b[1], b[2], b[0], a[3], b[3]) for a, b in zip(seen, seen[1:]) if a[3] != b[3]]
    got = [tuple(r) for r in catalog.product_price_changes(spark, sf0001).collect()]
    assert want and sorted(got) == sorted(want)


def test_scores_by_version(spark, sf0001):
    listings, reviews = tables.listings(spark, sf0001), tables.reviews(spark, sf0001)
    posts = defaultdict(list)
    for r in reviews.where("id IS NOT NULL").collect():
        posts[r.id] += [e for e in r.reviews or [] if e.score is not None and e.posted_at is not None]
    want, before = [], {}
    for v in L.version_history(listings).orderBy("source_id", "valid_from").collect():
        held = [
            e.score for e in posts[v.source_id]
            if e.posted_at >= v.valid_from and (v.valid_to is None or e.posted_at < v.valid_to)
        ]
        mean = sum(held) / len(held) if held else None
        want.append((v.source_id, v.valid_from, v.valid_to, len(held), mean, before.get(v.source_id)))
        before[v.source_id] = mean
    got = history.review_score_by_listing_version(spark, sf0001)
    assert same_rows([tuple(r) for r in got.collect()], want) and sum(r[3] > 0 for r in want) > 10


def test_version_that_begins_when_a_review_is_posted(spark):
    # Made-up versions and reviews of one listing: two versions within a day, one of them from midnight.
    at = lambda day, hour: datetime(2026, 1, day, hour)
    starts = [at(2, 0), at(2, 9), at(4, 12)]
    versions = spark.createDataFrame(
        [("a", s, e) for s, e in zip(starts, [*starts[1:], None])], "source_id string, valid_from timestamp, valid_to timestamp"
    )
    posted = [at(1, 23), at(2, 0), at(2, 8), at(2, 9), at(3, 5), at(4, 11), at(4, 12), at(9, 0), None]
    reviews = spark.createDataFrame([("a", [(1.0, t) for t in posted], at(9, 1)), ("b", None, at(9, 1))], REVIEW_SCHEMA)
    got = {r.valid_from: r.scored for r in history.scores_by_version(versions, reviews).collect()}
    assert got == dict(zip(starts, [2, 3, 2]))


def test_versions_stay_without_reviews_or_start_and_are_joined_once(spark):
    # Made-up versions: one without a start, one without reviews, an empty id; made-up reviews: too early, null, without a listing.
    at = lambda day: datetime(2026, 1, day)
    held = [("a", None, at(3)), ("a", at(3), at(5)), ("a", at(5), at(7)), ("a", at(7), None), ("", at(3), None)]
    versions = spark.createDataFrame(held, "source_id string, valid_from timestamp, valid_to timestamp")
    elements = [(1.0, at(1)), (2.0, at(3)), (4.0, at(4)), (None, at(4)), (5.0, None), (9.0, at(8))]
    rows = [("a", elements, at(9)), ("a", elements, at(9)), ("", None, at(9)), ("b", elements, at(9)), (None, elements, at(9))]
    found = history.scores_by_version(versions, spark.createDataFrame(rows, REVIEW_SCHEMA))
    want = [(0, None, None), (4, 3.0, None), (0, None, 3.0), (2, 9.0, None), (0, None, None)]
    assert same_rows(spark_rows(found), [(*v, *w) for v, w in zip(held, want)])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_version_history(spark, sf0001):
    feed = tables.listings(spark, sf0001)
    again = spark_rows(L.version_history(feed.unionByName(feed).repartition(5)))
    rows = L.version_history(feed).orderBy("source_id", "valid_from").collect()
    assert same_rows(again, spark_rows(L.version_history(feed)))
    assert {r.source_id for r in rows} == {r.id for r in feed.where("id IS NOT NULL").select("id").distinct().collect()}
    for a, b in zip(rows, rows[1:]):
        if a.source_id == b.source_id:
            assert a.valid_to == b.valid_from and a[3:] != b[3:]
        else:
            assert a.valid_to is None
    assert len(rows) > len({r.source_id for r in rows})


def test_inferred_schema_names_every_path_and_type(spark):
    # Made-up feed lines: a quoted number, an unknown field and a line that is not JSON.
    bodies = ['{"id": 1, "price": "5", "pool": true}', '{"id": "a", "price": 5.5}', "{"]
    lines = spark.createDataFrame(
        [(i, "property", "f", i, b) for i, b in enumerate(bodies)],
        "line_id long, feed string, file_name string, line_no int, body string",
    )
    out = {r.path: r for r in feed_lines.inferred_path_types(lines).collect()}
    assert (out["pool"].status, out["pool"].lines) == ("undeclared", 1)
    assert (out["price"].status, out["price"].lines) == ("type_differs", 2)
    assert sorted(out["price"].inferred_types) == ["number", "string"]
