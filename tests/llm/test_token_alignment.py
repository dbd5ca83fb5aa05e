import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedsmith.llm import token_alignment
from tests.llm import rows

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = ["a", "Zu", "é", "é", "😀", "𐍈", "日本", "▁", "<|endoftext|>", "</s>", "<0x41>", ");", "\r", "\n", "\t", "  ", "\xa0", "　", "\x85", "\x1c", "\0", "'s", "123", "."]


def plain(docs):
    """The alignment from whole texts: tokens as bytes, and all pairs of tokens compared."""
    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    spelled = token_alignment.byte_alphabet()
    found, counts = [], Counter()
    for doc_id, text in docs:
        ids, ends = [[], []], [[], []]
        if text:
            x = a.encode(" " + text, add_special_tokens=False)
            y = b.encode(text)
            parts = [[bytes(spelled[c] for c in t) for t in x.tokens], [
                bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y
            ]]
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                ids = [x.ids, y]
                ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
        spans = [list(zip([0, *e], e)) for e in ends]
        links = [(i, j) for i, s in zip(ids[0], spans[0]) for j, t in zip(ids[1], spans[1]) if s[0] < t[1] and t[0] < s[1]]
        counts.update(links)
        groups, at = [], 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            groups.append("|".join(",".join(str(i) for i, s in zip(ids[k], spans[k]) if at <= s[0] < end) for k in (0, 1)))
            at = end
        found.append((doc_id, ids, groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return sorted(
        (
            doc_id, len(ids[0]), len(ids[1]), len(groups), len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, ids, groups, links in found
    )


def aligned(df):
    return sorted(tuple(r) for r in token_alignment.align(df, A_FILE, B_FILE).select(*COLUMNS).collect())


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 20])
def test_matches_whole_texts(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(token_alignment, "KNOWN_UNITS", 50)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 300)
    rng = random.Random(7)
    texts = [rows.prose(rng, rng.randint(1, 25), rng.choice(["en", "de"])) for _ in range(30)]
    texts += ["".join(rng.choices([*ODD, " "], k=rng.randint(1, 14))) for _ in range(250)]
    texts += [None, "", " ", "  ", "a ", "\n", "same", "same"]
    docs = list(enumerate(texts)) + [(3, texts[3])]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS pair", "3 AS row", "4 AS rare")
    assert aligned(df.repartition(3)) == plain(docs)


def test_long_text_no_rows_and_no_id(spark):
    docs = spark.createDataFrame([(None, "über " * 300_000), (1, "über")], "doc_id long, text string")
    got = {r.doc_id: r for r in token_alignment.align(docs, A_FILE, B_FILE).collect()}
    # One link more than in the repeated word: the space at the end.
    assert got[None].n_links == 300_000 * got[1].n_links + 1 and got[1].n_groups > 0
    assert token_alignment.align(docs.limit(0), A_FILE, B_FILE).count() == 0


def test_document_alignment(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: r for r in token_alignment.document_alignment(spark, sf0001).collect()}
    assert len(got) == len(docs)
    b = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a = Tokenizer.from_file(A_FILE)
    for doc_id, text in docs:
        if text and got[doc_id].n_a:
            assert (got[doc_id].n_a, got[doc_id].n_b) == (len(a.encode(" " + text).ids), len(b.encode(text)))


def test_units_are_aligned_together_by_their_tokens_alone():
    with open(A_FILE, encoding="utf-8") as a, open(B_FILE, "rb") as b:
        known = token_alignment.Aligner(a.read(), b.read())
    a, b, calls = known.a, known.b, []

    class Ids:
        """Tokenizers that give ids, but no spans."""

        def encode_batch_fast(self, units, **options):
            calls.append(len(units))
            return a.encode_batch_fast(units, **options)

        def encode(self, units, num_threads):
            return b.encode(units, num_threads=num_threads)

    known.a = known.b = Ids()
    # Made-up text; tokenizer B gives the block character back as a space.
    counts, hashes, _ = known.texts(["one two 😀", "▁n", None])
    assert calls == [4] and counts[0].min() > 0 and not counts[1:].any() and hashes[0] and hashes[1:] == ["", ""]
