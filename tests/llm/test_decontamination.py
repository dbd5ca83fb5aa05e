import random

import numpy as np

from feedsmith.llm import decontamination
from tests.llm import rows


def plain_score(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (1 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max()


def test_alignment_matches_the_textbook_table():
    rng = np.random.default_rng(1)
    pairs = [(rng.integers(0, 4, rng.integers(1, 30)), rng.integers(0, 4, rng.integers(1, 20))) for _ in range(60)]
    got = decontamination.align([p for p, _ in pairs], [q for _, q in pairs])
    assert got.tolist() == [plain_score(p, q) for p, q in pairs]


def test_finds_copies_and_edited_copies_only(spark):
    rng = random.Random(2)
    items = [rows.prose(rng, 30) for _ in range(12)]
    texts = [rows.prose(rng, 150) for _ in range(60)]
    want = set()
    for i in range(0, 60, 3):
        item = items[i % 12].split()
        if i % 2:  # an edited copy: two words changed, one dropped, one added
            item[5], item[17] = "changed", "too"
            item = item[:10] + item[11:25] + ["new"] + item[25:]
        texts[i] = f"{texts[i]} {' '.join(item).upper()}, {texts[i]}"
        want.add((i, i % 12))
    benchmark = spark.createDataFrame(
        [*enumerate(items), (50, None), (51, ""), (52, "two words"), (None, None)], "item_id long, text string"
    )
    for block in (10**9, 300):
        out = decontamination.find_leaks(rows.documents(spark, texts), benchmark, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in out} == want and len(out) == len(want)
        assert all(
            r.similarity == 1 for r in out if r.doc_id % 2 == 0
        ) and all(0.7 < r.similarity < 1 for r in out if r.doc_id % 2)


def test_a_passage_that_most_documents_share_is_still_found(spark):
    item = rows.prose(random.Random(3), 25)
    docs = rows.documents(spark, [f"{item} {i}" for i in range(80)] + [None, ""])
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    assert decontamination.find_leaks(docs, benchmark).select("doc_id").distinct().count() == 80
    assert decontamination.find_leaks(rows.clashing(docs), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_finds_every_copy_that_is_similar_enough_wherever_its_edits_are(spark):
    rng = random.Random(4)
    items = [rows.prose(rng, n).split() for n in (3, 4, 5, 6, 8, 9, 12, 15, 15, 20, 25, 40)]
    texts = []
    for item in items:
        for step in range(2, 8):  # evenly spread edits: words replaced, added and left out
            texts.append([f"x{i}" if i % step == step - 1 else w for i, w in enumerate(item)])
            texts.append([x for i, w in enumerate(item) for x in ([w, f"x{i}"] if i % step == step - 1 else [w])])
            texts.append([w for i, w in enumerate(item) if i % step != step - 1])
        texts += [[rng.choice([w, w, w, "x"]) for w in item] for _ in range(10)]
    texts = [rows.prose(rng, 20).split() + t + rows.prose(rng, 20).split() for t in texts]
    want = {}
    for d, text in enumerate(texts):
        for k, item in enumerate(items):
            score = plain_score(text, item)
            if score >= max(3, len(item) / 2):
                want[d, k] = score / len(item)
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(rows.documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == want
