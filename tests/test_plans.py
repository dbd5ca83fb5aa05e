"""Physical plans: pushdown, pruning, no Python in the standardization path."""

from __future__ import annotations

from feedsmith.operators.standardize import standardize
from feedsmith.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_standardize_has_no_python_and_pushes_the_key_filter(spark, sf001):
    df = standardize(tables.listings(spark, sf001), tables.reviews(spark, sf001))
    plan = _plan(df)
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_listing_scan_prunes_unused_nested_fields(spark, sf001):
    df = standardize(tables.listings(spark, sf001), tables.reviews(spark, sf001))
    plan = _plan(df)
    listing_scan = [line for line in plan.splitlines() if "listings.parquet" in line][0]
    assert "price" not in listing_scan and "received_at" not in listing_scan


def test_standardize_starts_no_job_until_an_action(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    standardize(tables.listings(spark, sf001), tables.reviews(spark, sf001))
    assert set(tracker.getJobIdsForGroup(None)) == before
