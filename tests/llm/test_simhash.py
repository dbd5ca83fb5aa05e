import random

import numpy as np
import xxhash

from feedsmith.llm import simhash
from tests.llm import rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, fps, radius):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, fps):
            for j, b in zip(ids, fps):
                if (a ^ b).bit_count() <= radius and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprint_matches_the_plain_definition(monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 50)
    for text in [None, "", " \n ", "One", "one TWO", "É a É", rows.prose(rng, 7), rows.prose(rng, 400), "x" * 300]:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_components_equal_brute_force(spark):
    rng = random.Random(2)
    base = rows.prose(rng, 300).split()
    near = [" ".join(base[:i] + ["odd"] + base[i + 1 :]) for i in range(0, 300, 6)]
    texts = [rows.prose(rng, rng.randint(0, 30)) for _ in range(40)] + near + [None, "", " ", "a", "A"]
    got = {r.doc_id: r for r in simhash.near_duplicates(rows.documents(spark, texts)).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    want = plain_components(range(len(texts)), fps, 2)
    assert {
        i: (r.fingerprint, r.component_id) for i, r in got.items()
    } == {i: (f"{fps[i]:016x}", want[i]) for i in want}
    assert len(set(want.values())) < len(texts) - 5


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(3)
    fps = [int(x) for x in rng.integers(0, 1 << 9, 400)]  # all agree on the upper bit ranges
    table = spark.createDataFrame([(x, x) for x in set(fps)], "fp long, first_id long")
    links = simhash.near_links(table, radius=1, group_rows=20).collect()
    label = plain_components(sorted(set(fps)), sorted(set(fps)), 1)
    joined = {x: x for x in label}
    for _ in range(len(joined)):
        before = dict(joined)
        for r in links:
            assert (r.a ^ r.b).bit_count() >= 1 and label[r.a] == label[r.b]
            joined[r.a] = joined[r.b] = min(joined[r.a], joined[r.b])
        if joined == before:
            break
    assert joined == label


def test_odd_and_empty_tables(spark):
    docs = rows.documents(spark, ["a b c", None, "a b c"])
    out = simhash.near_duplicates(rows.clashing(docs)).collect()
    assert len(out) == 5 and {r.component_id for r in out} == {0, 1}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
