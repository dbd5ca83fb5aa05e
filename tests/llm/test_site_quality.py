import math
import random

from pyspark.sql import functions as F

from feedsmith.llm import site_quality
from tests.llm import rows


def corpus(spark):
    """Clean and junk texts; source s0 holds mostly junk."""
    rng = random.Random(1)
    good = {i: rng.random() < (0.2 if i % 3 == 0 else 0.95) for i in range(600)}
    texts = [
        rows.prose(rng, 60) if good[i] else " ".join(w + "%%%" for w in rows.prose(rng, 60).split()) for i in range(600)
    ]
    for i in range(0, 600, 10):
        texts[i] = "short"  # says nothing about its quality
    return rows.documents(spark, texts), good


def test_held_out_accuracy_and_site_priors(spark):
    docs, good = corpus(spark)
    marks = spark.createDataFrame(
        [(i, int(g)) for i, g in good.items()] + [(None, 1), (4, None)], "doc_id long, quality int"
    )
    measured = site_quality.measure(docs, F.col("source"), F.col("lang"))
    out = {
        r.doc_id: r for r in site_quality.score_quality(
            measured, *site_quality.fit(measured, marks.where("doc_id % 4 <> 0"))
        ).collect()
    }
    held = [i for i in out if i % 4 == 0 and i % 10]
    assert sum(out[i].predicted == good[i] for i in held) >= 0.97 * len(held)
    assert out[30].site == "s0" and out[30].prior < 0.5 < out[10].prior and out[30].score < out[10].score


def test_sparse_sections_shrink_toward_their_site(spark):
    rows_ = [(i, "big", "a", [1]) for i in range(200)] + [(900, "big", "rare", [0]), (901, "big", "rare", [1])]
    measured = spark.createDataFrame(rows_, "doc_id long, site string, section string, levels array<int>")
    out = {r.doc_id: r for r in site_quality.score_quality(measured, [[-3.0, 3.0]], 0.5).collect()}
    assert 0.5 < out[901].prior < out[0].prior


def test_scores_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(site_quality, "_strength", lambda groups, parent: 3.0)
    rng = random.Random(4)
    docs = [(i, rng.choice(["a", "b", None]), rng.choice(["x", "y", None]), [rng.randint(0, 1)]) for i in range(80)]
    docs += [(80, "alone", "x", [0]), (81, "alone too", None, [1])]
    measured = spark.createDataFrame(docs, "doc_id long, site string, section string, levels array<int>")
    sigmoid, logit = lambda x: 1 / (1 + math.exp(-x)), lambda p: math.log(p / (1 - p))
    evidence = {i: (-2.0, 1.0)[levels[0]] for i, _, _, levels in docs}
    own = {i: sigmoid(e + logit(0.4)) for i, e in evidence.items()}
    overall = sum(own.values()) / len(own)

    def mean_of_others(i, parent, same):
        others = [own[d[0]] for d in docs if d[0] != i and same(d)]
        return (sum(others) + 3.0 * parent) / (len(others) + 3.0)

    for r in site_quality.score_quality(measured, [[-2.0, 1.0]], 0.4).collect():
        site = mean_of_others(r.doc_id, overall, lambda d: d[1] == r.site)
        prior = mean_of_others(r.doc_id, site, lambda d: d[1:3] == (r.site, r.section))
        assert math.isclose(r.prior, prior) and math.isclose(r.score, sigmoid(evidence[r.doc_id] + logit(prior)))
        assert r.doc_id < 80 or math.isclose(r.prior, overall)


def test_odd_and_empty_tables(spark):
    docs = rows.documents(spark, ["a b", None, ""])
    none = spark.createDataFrame([], "doc_id long, quality int")
    measured = site_quality.measure(rows.clashing(docs), F.col("source"), F.col("lang"))
    weights = site_quality.fit(measured, none)
    assert {r.evidence for r in site_quality.score_quality(measured, *weights).collect()} == {0.0}
    assert site_quality.score_quality(measured.limit(0), *weights).count() == 0
