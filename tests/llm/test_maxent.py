import math
import random
from collections import Counter

import numpy as np
import pytest

from feedsmith.llm import maxent
from tests.llm import rows


def test_scores_equal_the_definition_and_beat_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(maxent, "HEAD_WORDS", 40)
    rng = random.Random(1)
    texts = [rows.prose(rng, rng.randint(0, 120), rng.choice(["en", "de"])) for _ in range(300)] + [None, "", "Ä ä A a"]
    docs = rows.documents(spark, texts)
    known = docs.where("doc_id % 4 <> 0")
    counts = maxent.count_words(known).cache()
    model = maxent.fit(known, counts)
    out = {r.doc_id: r for r in maxent.score_texts(docs, counts, model).collect()}
    words = {i: maxent.words(t and t.encode()) for i, t in enumerate(texts)}
    c = Counter(w for i in words if i % 4 for w in words[i])
    total = sum(c.values())
    for i, own in words.items():
        assert (out[i].n_tokens, out[i].n_known, out[i].train_tokens) == (len(own), sum(w in c for w in own), total)
        assert out[i].base_score == pytest.approx(sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in own))
    held_out = [out[i] for i in out if i % 4 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_class_probabilities_add_up():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(maxent.BUCKETS, maxent.CLASSES)).astype(np.float32)
    bias = rng.normal(size=maxent.CLASSES).astype(np.float32)
    buckets = np.repeat(rng.integers(0, maxent.BUCKETS, (1, 2)), maxent.CLASSES, 0)
    assert np.exp(
        maxent.class_logs(weights, bias, buckets, np.arange(maxent.CLASSES))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_odd_and_empty_tables(spark):
    docs = rows.documents(spark, ["a b", "a " * 50_000, None])
    none = docs.limit(0)
    counts = maxent.count_words(none)
    model = maxent.fit(none, counts)
    out = maxent.score_texts(rows.clashing(docs), counts, model).collect()
    assert len(out) == 5 and all(r.base_score == 0 and r.n_known == 0 for r in out)
    assert maxent.score_texts(none, counts, model).count() == 0


def test_two_words_together_tell_the_next_class():
    rng = random.Random(3)
    pairs = [(rng.choice([b"x", b"y"]), rng.choice([b"x", b"y"])) for _ in range(50_000)]
    text = [w for a, b in pairs for w in (a, b, b"equal" if a == b else b"unlike")]
    weights, bias = np.zeros((maxent.BUCKETS, maxent.CLASSES), np.float32), np.zeros(maxent.CLASSES, np.float32)
    touched, change = maxent.train_share(weights, bias, iter([text]))
    weights[touched] += change
    buckets, codes, _ = next(maxent._steps(iter([text]), maxent._Codes(), 3000))
    logs = maxent.class_logs(weights, bias, buckets, codes & (maxent.CLASSES - 1))
    assert np.exp(logs[2::3].mean()) > 0.7  # neither word alone tells more than half
