"""Top-k keeps every tie at the cut and ranks like SQL ``rank()``."""

from __future__ import annotations

import datetime as dt

from feedsmith.plans.listings import top_reviewed_listings
from feedsmith.schemas import REVIEW_SCHEMA

T0 = dt.datetime(2026, 1, 5)


def _reviews(spark, counts):
    # Made-up review records: key i gets counts[i] scored reviews, plus one unscored key.
    rows = [(f"k{i}", [(8.0, T0)] * n, T0) for i, n in enumerate(counts)]
    rows.append(("unscored", [(None, T0)], T0))
    rows.append((None, [(5.0, T0)] * 50, T0))
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_ties_at_the_cut_are_all_kept(spark):
    counts = [5, 4, 4] + [1] * 150
    got = {r.source_id: (r.scored, r.rank) for r in top_reviewed_listings(_reviews(spark, counts), top=3).collect()}
    assert got == {"k0": (5, 1), "k1": (4, 2), "k2": (4, 2)}
    got = top_reviewed_listings(_reviews(spark, counts), top=4).collect()
    assert len(got) == 153 and {r.rank for r in got if r.scored == 1} == {4}


def test_fewer_ids_than_the_cut(spark):
    got = top_reviewed_listings(_reviews(spark, [2, 3]), top=100).collect()
    assert sorted((r.source_id, r.rank) for r in got) == [("k0", 2), ("k1", 1)]
