"""Schema drift against a direct walk of the raw lines; the run summary against its parts."""

from __future__ import annotations

import json
from collections import Counter

from feedsmith.plans import catalog
from feedsmith.plans.feed_lines import DECLARED_PATH_TYPES, drift
from feedsmith.sources import tables

JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}


def _issues(obj, feed):
    declared = DECLARED_PATH_TYPES[feed]
    found = set()

    def walk(value, path):
        kind = "null" if value is None else JSON_TYPES[type(value)]
        want = declared[path]
        if kind != "null" and kind not in want.split("|"):
            found.add((path, "wrong_type"))
            return
        items = []
        if isinstance(value, dict):
            items = [(f"{path}.{k}", v) for k, v in value.items()]
        elif isinstance(value, list):
            items = [(f"{path}[]", v) for v in value]
        for child, v in items:
            if child in declared:
                walk(v, child)
            else:
                found.add((child, "unknown"))

    for k, v in obj.items():
        if k in declared:
            walk(v, k)
        else:
            found.add((k, "unknown"))
    return found


def test_drift_matches_a_direct_walk(spark, sf001):
    lines = tables.feed_lines(spark, sf001)
    want = Counter()
    for r in lines.select("feed", "body").collect():
        if r.body is None:
            continue
        try:
            obj = json.loads(r.body.strip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            for path, issue in _issues(obj, r.feed):
                want[(r.feed, path, issue)] += 1
    got = {(r.feed, r.path, r.issue): r.lines for r in drift(lines).collect()}
    assert got == dict(want)
    assert any(issue == "unknown" for _, _, issue in got)


def test_run_summary_joins_its_parts(spark, sf001):
    (s,) = catalog.run_summary(spark, sf001).collect()
    (c,) = catalog.stage_row_counts(spark, sf001).collect()
    (d,) = catalog.dropped_row_count(spark, sf001).collect()
    (k,) = catalog.schema_contract_check(spark, sf001).collect()
    assert (s.source_a_rows, s.source_b_rows, s.post_join_rows, s.final_output_rows) == tuple(c)
    assert s.dropped_rows_missing_source_id == d[0]
    assert (s.final_schema, s.exactly_ten_columns) == tuple(k)
    assert s.source_a_path.endswith("listings.parquet") and s.source_b_path.endswith("reviews.parquet")
    assert s.source_a_columns == [
        "source_id", "name", "description", "location", "currency", "rating", "price", "received_at"
    ]
    assert s.source_a_rows - s.dropped_rows_missing_source_id == s.post_join_rows == s.final_output_rows


def test_review_delivery_lag_matches_a_direct_count(spark, sf001):
    import datetime as dt

    rows = tables.reviews(spark, sf001).collect()
    want = {}
    for r in rows:
        for e in r.reviews or []:
            if e.posted_at is None:
                continue
            lag = (r.received_at - e.posted_at) / dt.timedelta(hours=1)
            day = r.received_at.date()
            n, late, total, lags = want.get(day, (0, 0, 0.0, []))
            want[day] = (n + 1, late + (lag > 14 * 24), total + lag, lags + [int(lag // 1)])
    got = {r.delivery_day: r for r in catalog.review_delivery_lag(spark, sf001).collect()}
    assert set(got) == set(want)
    for day, (n, late, total, lags) in want.items():
        g = got[day]
        assert (g.reviews, g.late) == (n, late)
        assert abs(g.avg_lag_hours - total / n) < 1e-6
        below = sum(x < g.p50_lag_hours for x in lags) / n
        at_or_below = sum(x <= g.p50_lag_hours for x in lags) / n
        assert below <= 0.51 and at_or_below >= 0.49
