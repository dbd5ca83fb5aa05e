"""API envelopes: list fields, totals, first-record keys, typed record fields."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from feedsmith.operators import payloads as P
from feedsmith.sources.rest import fetch_pages

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)

# Made-up response bodies, one per envelope shape.
BODIES = [
    (1, 200, "{}"),
    (2, 200, '{"products": []}'),
    (3, 200, '{"products": null, "total": 7}'),
    (
        4,
        200,
        '{"products": [{"id": 1, "title": "A", "price": "12.50"}, {"id": "2", "title": 3, "price": null}], "total": 2}',
    ),
    (5, 200, '{"products": [{"z": 1, "a": null}], "total": 2.5}'),
    (6, 200, '{"products": [7, {"id": 9, "brand": "B", "price": 4}], "total": 100}'),
    (7, 404, '{"message": "not found"}'),
    (8, 503, "<html>busy</html>"),
    (9, None, None),
    (10, 200, '{"products": {"id": 1}}'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(rid, 11, f"https://example.test/p?skip={rid}", T0, status, body) for rid, status, body in BODIES]
    responses = spark.createDataFrame(
        rows, "response_id long, endpoint_id long, url string, fetched_at timestamp, status int, body string"
    )
    endpoints = spark.createDataFrame([(11, "products")], "endpoint_id long, list_field string")
    return P.parse_bodies(P.with_list_field(responses, endpoints)).cache()


def test_profile(parsed):
    got = {r.response_id: (r.products_rows, r.total, r.products_keys) for r in P.profile(parsed).collect()}
    assert got[1] == (0, None, [])
    assert got[2] == (0, None, [])
    assert got[3] == (0, 7, [])
    assert got[4] == (2, 2, ["id", "title", "price"])
    assert got[5] == (1, None, ["z", "a"])
    assert got[6] == (2, 100, [])
    assert got[7] == (0, None, [])
    assert got[10] == (0, None, [])
    assert 8 not in got and 9 not in got


def test_bodies_are_checked_a_few_at_a_time(spark):
    # Arrow batches hold thousands of rows, however large; plain ones a hundred.
    bodies = spark.range(0, 3000, 1, 1).select(F.lit('{"products": []}').alias("body"), F.lit("products").alias("list_field"))
    plan = P.parse_bodies(bodies)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_catalogue_checks_bodies_a_few_at_a_time(parsed):
    records = P.unnest(P.parse_bodies(parsed.select("response_id", "fetched_at", "status", "body", "list_field")), ("fetched_at",))
    plan = P.latest_catalogue(records)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_preview(parsed):
    got = {r.response_id: (r.preview_count, r.preview_ids) for r in P.preview(parsed).collect()}
    assert got[4] == (2, [1, None])
    assert got[6] == (2, [None, 9])
    assert got[1] == (0, [])
    assert 7 not in got


def test_unnest_typed_fields(parsed):
    rows = P.unnest(parsed).orderBy("response_id", "pos").collect()
    got = [(r.response_id, r.pos, r.id, r.title, r.brand, r.price) for r in rows]
    assert got == [
        (4, 0, 1, "A", None, 12.5),
        (4, 1, None, None, None, None),
        (5, 0, None, None, None, None),
        (6, 0, None, None, None, None),
        (6, 1, 9, None, "B", 4.0),
    ]


def test_latest_catalogue_prefers_later_fetch_then_response(spark):
    records = spark.createDataFrame(
        [
            (1, 0, 5, "old", "B", "c", 1.0, T0),
            (2, 3, 5, "new", "B", "c", 2.0, T0 + dt.timedelta(days=1)),
            (3, 0, 5, "tie-higher-response", "B", "c", 3.0, T0 + dt.timedelta(days=1)),
            (3, 1, 5, "same-response-later-pos", "B", "c", 4.0, T0 + dt.timedelta(days=1)),
        ],
        "response_id long, pos int, id long, title string, brand string, category string, price double, fetched_at timestamp",
    )
    (row,) = P.latest_catalogue(records).collect()
    assert (row.title, row.response_id, row.seen) == ("tie-higher-response", 3, 4)
    assert row.price == 3.0


def test_repeated_keys_and_text_elements(spark):
    bodies = [
        (1, '{"products": [{"id": 1, "a": 2, "id": 3}], "total": 1}'),
        (2, '{"total": 5, "products": [{"id": 4}], "total": 6}'),
        (3, '{"products": ["{\\"x\\": 1}", {"id": 5}]}'),
    ]
    responses = spark.createDataFrame(
        [(i, 11, "u", T0, 200, b) for i, b in bodies],
        "response_id long, endpoint_id long, url string, fetched_at timestamp, status int, body string",
    )
    parsed = P.parse_bodies(
        P.with_list_field(responses, spark.createDataFrame([(11, "products")], "endpoint_id long, list_field string"))
    )
    got = {r.response_id: (r.products_rows, r.total, r.products_keys) for r in P.profile(parsed).collect()}
    assert got == {1: (1, 1, ["id", "a"]), 2: (1, 6, ["id"]), 3: (2, None, [])}
    assert {(r.response_id, r.id) for r in P.unnest(parsed).collect()} == {(1, 3), (2, 4), (3, None), (3, 5)}


def test_pages_are_fetched_by_several_tasks(spark):
    pages = spark.range(40).selectExpr("id", "concat('data:application/json,', id) AS address").coalesce(1)
    out = fetch_pages(pages, tasks=8).select("id", "body", F.spark_partition_id().alias("task")).collect()
    assert {(r.id, r.body) for r in out} == {(i, str(i)) for i in range(40)} and len({r.task for r in out}) > 4


def test_long_and_implausible_series_of_pages(spark):
    schema = "endpoint_id long, url string, attempts long, covered boolean, total long, last_status int, head string, tail string"
    page = lambda endpoint, total: (endpoint, "/p?skip=0&limit=30", 1, True, total, 200, "/p?skip=", "&limit=30")
    pages = spark.createDataFrame([page(1, 900_001), page(2, 10**18)], schema)
    missing = P.missing_pages(pages)
    assert missing.agg(F.count("*"), F.min("skip"), F.max("skip"), F.max("endpoint_id")).first()[:] == (30_000, 30, 900_000, 1)
    assert [r.endpoint_id for r in P.page_series(pages).where("NOT plausible").collect()] == [2]
