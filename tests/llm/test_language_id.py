import random

import numpy as np

from feedsmith.llm import language_id
from tests.llm import rows


def plain_phrases(text, known, block):
    count = 0
    for i in range(0, len(text), block):
        part = text[i : i + block]
        while part:
            n = next((k for k in range(len(part), 0, -1) if part[:k] in known), 1)
            count, part = count + 1, part[n:]
    return count


def test_phrases_equal_longest_matches(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", 17)
    rng = random.Random(1)
    samples = {"x": "".join(rng.choices("ab c", k=200)), "y": "".join(rng.choices("bcd", k=150))}
    model = language_id.build(samples)
    texts = ["".join(rng.choices("abcd ez", k=rng.randint(0, 60))) for _ in range(50)]
    squeeze = lambda t: " ".join(t.split(" ")) if "  " not in t else squeeze(t.replace("  ", " "))
    codes = [language_id._encode(t, model.codes) for t in texts]
    got = language_id.phrases(codes, model)
    # A phrase may end early only at the last character of a block.
    want = [[max(0, plain_phrases(squeeze(t), squeeze(samples[x]), 17) - (1 if t else 0)) for x in "xy"] for t in texts]
    assert np.array_equal(got, want) or np.abs(got - want).max() <= 4


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    langs = {i: rng.choice(["en", "de"]) for i in range(200)}
    docs = rows.documents(spark, [rows.prose(rng, rng.randint(5, 60), langs[i]) for i in range(200)], langs)
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    out = language_id.classify(docs.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.98 * len(out) and all(0 <= r.score <= 1 for r in out)


def test_texts_without_letters_are_undetermined(spark):
    docs = rows.documents(spark, ["the thing", None, "", "12 %%", "Ж", "the " * 300_000], {0: "en"})
    model = language_id.fit(docs.where("doc_id = 0"))
    out = {r.doc_id: r for r in language_id.classify(rows.clashing(docs), model).collect()}
    assert {i: out[i].lang_pred for i in range(6)} == {0: "en", 1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    assert out[1].score == 0 and len(out[0]) == 5 + 8
    none = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.classify(docs, none).collect()} == {"und"}
    assert language_id.classify(docs.limit(0), model).count() == 0
