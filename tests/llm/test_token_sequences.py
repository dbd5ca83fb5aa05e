import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedsmith.llm import token_sequences
from tests.llm import rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(VOCABULARY)
    found.encode_special_tokens = True
    return found


def plain(tokenizer, docs):
    """Start, length and checksum of every document, encoded whole and one after the other."""
    out, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_words_encode_like_whole_texts(tokenizer):
    rng = random.Random(3)
    odd = ["a", "É", "é", "T̈", "≠", "́", "'s", "'", " ", "\x85", "\x1c", "Σ", "ﬁ", "<|endoftext|>", "12", "😀", "“", "."]
    known = token_sequences.Encoder(tokenizer.to_str(), by_word=True)
    for _ in range(3000):
        text = "".join(rng.choices([*odd, " ", "\n", "\t ", "\r\n"], k=rng.randint(0, 12)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.encode([text.encode()])[0], "<u4").tolist() == want, repr(text)


def test_few_words_are_encoded_at_once(tokenizer):
    known, sizes = token_sequences.Encoder(tokenizer.to_str(), by_word=True), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    known.tokenizer = Counted()
    text = " ".join(f"w{i}" for i in range(10_000))
    want = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(known.encode([text.encode()])[0], "<u4").tolist() == want
    assert sum(sizes) == 10_000 and max(sizes) <= 4096


@pytest.mark.parametrize("limit", [token_sequences.KNOWN_WORDS, 3])
def test_memory_limit_changes_nothing(tokenizer, monkeypatch, limit):
    monkeypatch.setattr(token_sequences, "KNOWN_WORDS", limit)
    known = token_sequences.Encoder(tokenizer.to_str(), by_word=True)
    for text in ("a b c", "a b d e", "\x1c a", "f a g"):
        assert np.frombuffer(known.encode([text.encode()])[0], "<u4").tolist() == tokenizer.encode(text).ids


def test_round_trip(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_sequences, "FILE_BYTES", 40_000)
    rng = random.Random(5)
    texts = [rows.prose(rng, rng.choice([1, 30, 900]), rng.choice(["en", "de"])) for _ in range(120)]
    texts += [None, "", " \n", 'say "yes"', "word " * 60_000, "x" * 5000]
    docs = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts)) + [(None, "no id")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS ids", "3 AS value")
    token_sequences.write_sequences(df.repartition(5), str(tmp_path / "a"), VOCABULARY, length=256)
    got = token_sequences.read_documents(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [tuple(r) for r in got] == plain(tokenizer, docs)
    files = [f for f in sorted((tmp_path / "a").glob("part-*")) if f.stat().st_size]
    assert len(files) > 3
    ids = []
    for f in files:
        sequences, listed = token_sequences.open_sequences(pa.memory_map(str(f)))
        found = [token_sequences.sequence(sequences, i) for i in range(len(sequences))]
        assert all(len(i) == len(m) == 256 for i, m in found)
        real = np.concatenate([i[m.to_numpy(zero_copy_only=False)] for i, m in found])
        assert len(real) == sum(listed.column("n_tokens").to_pylist())
        ids.append(real.astype("<u4"))
    want = b"".join(np.array(tokenizer.encode(t or "").ids + [1], "<u4").tobytes() for _, t in sorted(docs, key=lambda d: (d[0] is not None, d[0])))
    assert np.concatenate(ids).tobytes() == want


def test_sequences_are_read_in_place(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    token_sequences.write_sequences(docs, str(tmp_path / "a"), VOCABULARY, length=8)
    file = next(f for f in Path(tmp_path / "a").glob("part-*") if f.stat().st_size)
    before = pa.total_allocated_bytes()
    sequences, _ = token_sequences.open_sequences(pa.memory_map(str(file)))
    ids, _ = token_sequences.sequence(sequences, 0)
    assert not ids.flags.owndata and pa.total_allocated_bytes() == before


def test_no_documents_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (7, None)], "doc_id long, text string")
    token_sequences.write_sequences(docs, str(tmp_path / "a"), VOCABULARY)
    assert sorted(r.n_tokens for r in token_sequences.read_documents(spark, str(tmp_path / "a")).collect()) == [1, 2, 2]
    token_sequences.write_sequences(docs.limit(0), str(tmp_path / "b"), VOCABULARY)
    assert token_sequences.read_documents(spark, str(tmp_path / "b")).count() == 0


def test_document_token_ids(spark, tokenizer, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = token_sequences.document_token_ids(spark, sf0001).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == plain(tokenizer, docs)


def test_words_are_normalized_together(tokenizer):
    known, sizes = token_sequences.Encoder(tokenizer.to_str(), by_word=True), []
    normalizer = known.normalizer

    class Counted:
        def normalize_str(self, text):
            sizes.append(len(text))
            return normalizer.normalize_str(text)

    known.normalizer = Counted()
    # Made-up words; those of the second text hold white space that only the tokenizer sees.
    for text in (" ".join(f"Wört{i}" for i in range(3000)), "A B\xa0C \x85 É"):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert known.encode([text.encode()])[0].tolist() == want
    assert len(sizes) < 10
