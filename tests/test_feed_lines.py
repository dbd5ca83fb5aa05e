"""Raw JSON Lines: strict object check, quarantine, id text and fail-fast."""

from __future__ import annotations

import datetime as dt

import pytest

from feedsmith.functions.json import drift_issues, PROPERTY_LINE_SPEC
from feedsmith.plans.feed_lines import standardize_lines

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)

# Made-up raw lines: good records, and the ways a landed line can be broken.
LINES = [
    (1, "property", '{"id": 12.0, "name": {"en-us": "Alpha"}, "rating": {"stars": "4.5"}, "currency": "eur"}'),
    (2, "property", '  {"id": "007", "name": {"de": "Beta"}, "amenities": ["wifi"]}\n'),
    (3, "property", '{"id": 5, "name": {"en-us": "Gamma"},}'),
    (4, "property", '{"id": 6, "name": {"en-us": "Delta"'),
    (5, "property", "<html><body>503</body></html>"),
    (6, "property", "   "),
    (7, "property", None),
    (8, "property", '{"id": 8} trailing'),
    (9, "property", '[{"id": 9}]'),
    (10, "property", '{"id": null, "name": {"en-us": "No key"}}'),
    (11, "review", '{"id": 12.0, "reviews": [{"score": "8.5", "posted_at": "2026-01-01T00:00:00Z"}, {"score": 9}]}'),
    (12, "review", '{"id": "007", "reviews": [{"score": 6}]}'),
    (13, "property", '{"id": 14, "rating": {"stars": NaN}}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, feed, f"{feed}/2026-01-05/batch-0000.jsonl", i, T0, body) for i, feed, body in LINES]
    return spark.createDataFrame(
        rows, "line_id long, feed string, file_name string, line_no int, received_at timestamp, body string"
    )


def test_standardize_lines_uses_number_text_and_quoted_numbers(lines):
    out = {r.feed_provider_id: r for r in standardize_lines(lines).collect()}
    assert set(out) == {"12.0", "007"}
    assert out["12.0"].star_rating == 4.5
    assert out["12.0"].review_score == pytest.approx(8.75)
    assert out["007"].review_score == 6.0
    assert out["12.0"].currency == "eur"


def test_fail_fast_names_the_line(lines):
    with pytest.raises(Exception, match=r"unreadable feed line property/2026-01-05/batch-0000.jsonl:\d+"):
        standardize_lines(lines, fail_fast=True).collect()


def test_drift_reports_first_unknown_level_and_wrong_types():
    record = {
        "id": True,
        "name": {"it": "x", "en-us": 5},
        "description": {"trader": {"licence": None}},
        "rating": {"stars": "4"},
    }
    assert drift_issues(record, PROPERTY_LINE_SPEC) == {
        ("id", "wrong_type"),
        ("name.it", "unknown"),
        ("name.en-us", "wrong_type"),
        ("description.trader.licence", "unknown"),
        ("rating.stars", "wrong_type"),
    }
