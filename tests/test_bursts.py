"""Review bursts: batches of any size give the bursts of the whole table, which a plain version finds too."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from feedsmith.schemas import REVIEW_SCHEMA
from feedsmith.streaming import bursts as B
from tests.compare import same_rows, spark_rows

START = datetime(2026, 1, 1)


def _rows():
    """Made-up deliveries in order, with equal times, repeats, nulls, pauses of exactly the gap, and late reviews."""
    rng, rows = random.Random(3), []
    for hour in range(0, 24 * 60, 5):
        received = START + timedelta(hours=hour)
        for key in ("a", "a", "b", "", None):
            posted = [received - timedelta(hours=rng.choice([0, 1, 6, 12, 30, 200, 336, 337, 400])) for _ in range(rng.randint(0, 3))]
            elements = [(rng.choice([None, 2.0, 9.0]), rng.choice([t, t, t, None])) for t in posted]
            rows.append((key, rng.choice([elements, elements, None]), received))
        rows.append(rows[-4])
    return rows


def _plain(rows):
    times = {}
    for key, elements, received in {repr(r): r for r in rows}.values():
        for score, posted in elements or [] if key is not None else []:
            if posted and received - posted <= timedelta(days=14):
                times.setdefault(key, []).append((posted, score))
    found = []
    for key, posts in times.items():
        run = []
        for post in [*sorted(posts, key=lambda p: p[0]), (datetime.max, None)]:
            if run and post[0] - run[-1][0] > timedelta(hours=6):
                scores = [s for _, s in run if s is not None]
                if len(run) >= 5:
                    mean = sum(scores) / len(scores) if scores else None
                    found.append((key, run[0][0], run[-1][0], len(run), len(scores), mean))
                run = []
            run.append(post)
    return found


def test_bursts_of_a_table_and_of_its_stream(spark, tmp_path):
    rows = _rows()
    want = _plain(rows)
    table = spark.createDataFrame(rows, REVIEW_SCHEMA)
    assert len(want) > 20 and same_rows(spark_rows(B.find_bursts(table)), want)
    source, root, cuts = tmp_path / "reviews", str(tmp_path / "run"), [0, 333, 900, len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        spark.createDataFrame(rows[a:b], REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        B.follow_bursts(spark, str(source), root)
        assert same_rows(spark_rows(B.current_bursts(spark, root)), _plain(rows[:b]))
    left = spark.read.parquet(f"{root}/open/batch=2")
    assert left.count() < B.review_spans(table, B.BurstRule()).count() / 2  # closed runs left the state


def test_no_reviews(spark, tmp_path):
    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    assert B.find_bursts(empty).count() == 0
    assert B.current_bursts(spark, str(tmp_path / "never")).count() == 0
    empty.write.parquet(str(tmp_path / "none"))
    B.follow_bursts(spark, str(tmp_path / "none"), str(tmp_path / "run"))
    assert B.current_bursts(spark, str(tmp_path / "run")).count() == 0


def test_small_closed_runs_are_not_stored(spark, tmp_path, monkeypatch):
    # Made-up reviews: one burst and many single reviews long ago, a null time and score, and one listing reviewed just now.
    at = lambda day, hour=0: START + timedelta(days=day, hours=hour)
    rows = [("a", [(9.0, at(0, h)), (None, at(0, h)), (None, None)], at(0, h)) for h in range(3)]
    rows += [(f"k{i}", [(5.0, at(1))], at(1)) for i in range(50)] + [("b", [(2.0, at(90))], at(90)), (None, None, at(90))]
    sizes, stored = {}, B.session.stored

    def counted(df, name):
        out = stored(df, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(B.session, "stored", counted)
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "reviews"))
    B.follow_bursts(spark, str(tmp_path / "reviews"), str(tmp_path / "run"))
    assert sizes["review-runs"] == 2  # the burst's span and the open one
    assert spark_rows(B.current_bursts(spark, str(tmp_path / "run"))) == [("a", at(0), at(0, 2), 6, 3, 9.0)]


def test_files_without_new_reviews_change_nothing(spark, tmp_path):
    # Made-up reviews: a burst, then a file that repeats its newest record, one without rows, and one that goes on.
    at = lambda hour: START + timedelta(hours=hour, microseconds=123_457)
    rows = [("a", [(float(h), at(h)), (None, at(h))], at(h)) for h in range(4)]
    source, root, seen = str(tmp_path / "reviews"), str(tmp_path / "run"), []
    for part in (rows[:3], rows[2:3], [], rows[3:]):
        spark.createDataFrame(part, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        B.follow_bursts(spark, source, root)
        seen.append(spark_rows(B.current_bursts(spark, root)))
    assert [r.received_at for r in spark.read.parquet(f"{root}/newest/batch=2").collect()] == [at(2)]
    assert seen == [[("a", at(0), at(2), 6, 3, 1.0)]] * 3 + [[("a", at(0), at(3), 8, 4, 1.5)]]
