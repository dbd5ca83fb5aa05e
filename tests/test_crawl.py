"""Crawls of catalogue pages with failures and stops."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedsmith.plans import crawl

ENDPOINTS = "endpoint_id long, base_url string, list_field string, page_size int, timeout_s int"


def test_pages_are_fetched_from_their_address(spark, tmp_path):
    base = f"file://{tmp_path}/products"
    for skip in (0, 2):
        (tmp_path / f"products?skip={skip}&limit=2").write_text(json.dumps({"products": [{"id": skip}, {"id": skip + 1}], "total": 5}))
    endpoints = spark.createDataFrame([(1, base, "products", 2, 5), (2, base + "-lost", "products", 2, None)], ENDPOINTS)
    got = {(r.endpoint_id, r.url.rpartition("?")[2]): (r.attempts, r.records) for r in crawl.crawl(endpoints, str(tmp_path / "landing")).collect()}
    assert got == {
        (1, "skip=0&limit=2"): (1, 2), (1, "skip=2&limit=2"): (1, 2), (1, "skip=4&limit=2"): (3, None), (2, "skip=0&limit=2"): (3, None)
    }


def test_a_stopped_crawl_asks_only_for_what_is_missing(spark, tmp_path):
    endpoints = spark.createDataFrame([(1, "a", "items", 10, 5)], ENDPOINTS)
    landing, asked = str(tmp_path / "landing"), []

    def answers(requests, stop=False):
        asked.append(sorted((r.skip, r.attempt) for r in requests.collect()))
        if stop and len(asked) == 2:
            raise InterruptedError("planned stop")
        fails = (F.col("skip") == 20) & (F.col("attempt") < 3)
        return requests.select(
            "*", F.lit(7).cast("long").alias("response_id"), F.when(fails, 503).otherwise(200).alias("status"), F.lit('{"items": [1], "total": 30}').alias("body")
        )

    with pytest.raises(InterruptedError):
        crawl.crawl(endpoints, landing, lambda r: answers(r, stop=True))
    crawl.crawl(endpoints, landing, answers)
    crawl.crawl(endpoints, landing, answers)
    assert asked == [[(0, 1)], [(10, 1), (20, 1)], [(10, 1), (20, 1)], [(20, 2)], [(20, 3)]]
    assert crawl.crawl_log(spark, landing).where("usable").select("skip").distinct().count() == 3
