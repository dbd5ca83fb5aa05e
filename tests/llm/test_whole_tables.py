"""Jobs over whole tables against plain versions of what they return."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from feedsmith.llm import decontamination, language_id, maxent, mixing, quality_rules, secret_scan, simhash, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rest(key, n):
    return zlib.crc32(str(key).encode()) % n


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def test_near_duplicates(spark, sf0001, docs):
    prints = {}
    for i, d in docs.items():
        words = WORD.findall(lower(d.text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in docs}
    for i in sorted(docs):
        for j in docs:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_components(spark, sf0001).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in docs}


def test_mixture(spark, sf0001, docs):
    size = {i: len(WORD.findall(d.text or "")) for i, d in docs.items()}
    sources = Counter()
    for i, d in docs.items():
        sources[d.source] += size[i]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sources, key=lambda s: (s is None, s)))}
    target, open_, left = {}, set(sources), sum(sources.values())
    while True:
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sources[s]}
        if not above:
            target |= share
            break
        for s in above:
            target[s] = 3 * sources[s]
            left -= target[s]
        open_ -= above
    taken = Counter()
    for r in mixing.mixture_sizes(spark, sf0001).collect():
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], sources[source]) and math.isclose(r.target, target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sources)


def test_quality_measures(spark, sf0001, docs):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(spark, sf0001).collect()}
    assert got.keys() == docs.keys()
    for i, d in docs.items():
        text = d.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_archived_pages(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    want = {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == i else ("revisit", last[p])))
        for i, p in pages.items()
    }
    assert {r.page_id: tuple(r)[1:5] for r in warc.archived_pages(spark, sf0001).collect()} == want


def test_likelihoods(spark, sf0001, docs):
    tokens = {i: [*WORD.findall(lower(d.text)), None] for i, d in docs.items()}
    counts = Counter(t for i, ts in tokens.items() if rest(i, 7) != 2 for t in ts)
    n, v = counts.total(), len(counts)
    for r in maxent.document_likelihoods(spark, sf0001).collect():
        own = tokens[r.doc_id]
        assert r.held_out == (rest(r.doc_id, 7) == 2)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_secrets(spark, sf0001, docs):
    kinds = {
        "assign": re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
        "access": re.compile("AKIA[A-Z0-9]+"),
        "hex": re.compile("[0-9a-f]+"),
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in secret_scan.document_secrets(spark, sf0001).collect():
        spans = []
        for k, (kind, pattern) in enumerate(kinds.items()):
            found = [m for m in pattern.finditer(docs[r.doc_id].text or "") if len(m[2 if kind == "assign" else 0]) >= least[kind]]
            assert r[f"n_{kind}"] == len(found)
            spans += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in found]
        base = [s for _, _, s in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set((r.spans or "").split(","))


@pytest.mark.parametrize("job, folds, held", [(toxicity.toxic_documents, 5, 0), (language_id.document_languages, 3, 1)])
def test_held_out_documents(spark, sf0001, docs, job, folds, held):
    rows = job(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.held_out == (rest(r.doc_id, folds) == held) and 0 <= r.score <= 1 for r in rows)
    if "lang_pred" in rows[0]:
        judged = [r for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
        assert sum(r.lang_pred == docs[r.doc_id].lang for r in judged) >= 0.95 * len(judged)
    else:
        assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_verbatim_leaks_are_found(spark, sf0001, docs):
    words = lambda text: " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    held = defaultdict(set)
    for i, d in docs.items():
        text = words(d.text)
        held[i] = {k for k, item in items.items() if item.strip() and item in text}
    found = {r.doc_id for r in decontamination.benchmark_leaks(spark, sf0001).collect()}
    assert {i for i in docs if held[i]} <= found
