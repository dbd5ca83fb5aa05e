import random

import pytest

from feedsmith.llm import toxicity
from tests.llm import rows


def plain_segments(scores):
    """Maximal scoring segments by their definition: repeatedly take the best segment and split around it."""

    def best(lo, hi):
        top = None
        for i in range(lo, hi):
            total = 0.0
            for j in range(i, hi):
                total += scores[j]
                if total > 1e-9 and (top is None or total > top[0] + 1e-9):
                    top = (total, i, j)
        return [] if top is None else best(lo, top[1]) + [(top[1], top[2], top[0])] + best(top[2] + 1, hi)

    return best(0, len(scores))


def test_segments_match_their_definition():
    rng = random.Random(4)
    for _ in range(200):
        hits = [(i, rng.choice([0.3, 0.9, 2.1, 4.7]) + rng.random() / 100) for i in range(40) if rng.random() < 0.3]
        found = dict(hits)
        want = plain_segments([found.get(i, -0.37) for i in range(40)])
        got = toxicity.maximal_segments(hits, -0.37)
        assert [s[:2] for s in got] == [s[:2] for s in want]
        assert [s[2] for s in got] == pytest.approx([s[2] for s in want])


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(5)
    texts, marks = [], []
    for i in range(400):
        words = rows.prose(rng, rng.randint(20, 200)).split()
        if i % 5 == 0:
            for _ in range(4):  # made-up insults
                words.insert(rng.randrange(len(words)), rng.choice(["blargface", "Zugnut!", "zugnutty"]))
        texts.append(" ".join(words))
        marks.append((i, int(i % 5 == 0)))
    marks += [(None, 1), (3, None)]
    docs = rows.documents(spark, texts)
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    return docs, labels, toxicity.fit(docs, labels.where("doc_id % 4 <> 0 OR doc_id IS NULL"))


def test_held_out_accuracy_and_passages(learned):
    docs, _, model = learned
    out = toxicity.score_passages(docs.where("doc_id % 4 = 0"), model, ["text"]).collect()
    right = [r.predicted == (r.doc_id % 5 == 0) for r in out]
    assert sum(right) >= 0.95 * len(right)
    toxic = next(r for r in out if r.predicted)
    found = [toxic.text[p.start : p.end].lower() for p in toxic.passages]
    assert any("blargface" in x or "zugnut" in x for x in found)


def test_odd_texts_and_tables(spark, learned):
    docs, labels, model = learned
    odd = rows.documents(spark, [None, "", "!!", "İ zugnut İ", "word " * 300_000 + "zugnut zugnutty blargface"])
    out = {r.doc_id: r for r in toxicity.score_passages(rows.clashing(odd).drop("score"), model).collect()}
    assert out[0].n_tokens == out[1].n_tokens == 0 and out[0].score == out[1].score < 0.5
    assert out[4].passages and all(0 <= r.score <= 1 for r in out.values())
    assert toxicity.score_passages(docs.limit(0), model).count() == 0
    for kind, want in ((0, 0), (1, 1)):
        only = toxicity.fit(docs, labels.where(f"toxic = {kind}"))
        assert {r.predicted for r in toxicity.score_passages(docs.limit(3), only).collect()} == {want}
    assert toxicity.fit(docs, labels.limit(0)).score(0.0) < 0.5
