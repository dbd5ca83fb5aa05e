"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are placed by the bytes that they spell, so that one may end inside a character.

Texts are aligned in units: a run of white space with what follows it.  No token of either tokenizer reaches
over the start of a unit, so equal units are aligned once and every text is put together from its units.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import documents
from feedsmith.session import stored

#: White space as tokenizer A's pattern sees it.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
DUMMY = "\u2581"
#: The most frequent id pairs, whose counts every task gets; those of all others are joined.
COMMON_PAIRS = 1 << 20
#: Units that a Python worker remembers.
KNOWN_UNITS = 300_000
#: Units encoded at a time, so that few of the tokenizers' results are held.
ADDED_UNITS = 4096
#: Characters of text aligned at a time.
BLOCK_CHARS = 1 << 22

_aligners: dict[int, Aligner] = {}


def byte_alphabet() -> dict[str, int]:
    """Byte of every character that byte-level vocabularies write for it.

    Printable Latin-1 characters stand for themselves, and the other bytes for the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts unit by unit, remembering the units that come first.

    Per known unit it holds the counts (tokens of A, tokens of B, groups, soundness), the groups as text, and
    the codes of all linked id pairs.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        # Spark runs a task per core; the tokenizers' own threads would only compete for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet, vocabulary = byte_alphabet(), self.a.get_vocab(False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if alphabet.keys() >= set(token):
                self.a_bytes[i] = bytes(map(alphabet.get, token))
        self.b_size = self.b.vocab_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(DUMMY, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        self.units = self._unit_pattern([p for i, p in enumerate(pieces) if not self.b.is_byte(i)])
        self.dummy = [self.b.piece_to_id(DUMMY)]
        #: Every id as text with what may follow it: another id of its group, the ids of B, or the next group.
        self.n_ids = max(self.b_size, len(self.a_bytes))
        self.names = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.n_ids)]
        self.name_lengths = np.array(list(map(len, self.names)))
        #: Type of a pair's code, which is the id of A times the vocabulary of B, plus the id of B.
        self.code = "I" if self.n_ids * self.b_size < 1 << 32 else "Q"
        self.index: dict[str, int] = {}
        self.counts, self.groups, self.pairs = np.zeros((0, 4), np.int64), [], []

    @staticmethod
    def _unit_pattern(pieces: list[str]) -> re.Pattern:
        """Pattern of a unit; white space that B joins with what precedes it does not start one."""
        if any(DUMMY in p.lstrip(DUMMY) for p in pieces):
            return re.compile(r".+", re.DOTALL)
        joined = {c for p in pieces if len(p) > 1 for c in re.findall(f"[{SPACES}]", p)}
        more = f"(?:[{''.join(map(re.escape, sorted(joined)))}][{SPACES}]*[^{SPACES}]*)*" if joined else ""
        return re.compile(f"[{SPACES}]+[^{SPACES}]*{more}")

    def _sound(self, units: list[str], a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """Whether the tokens of each unit give it back byte by byte."""
        spelled = [u.encode() for u in units]
        sound = np.ones(len(units), bool)
        for ids, n, known in ((a, n_a, self.a_bytes), (b, n_b, self.b_bytes)):
            tokens, at = list(map(known.__getitem__, ids.tolist())), np.cumsum(n).tolist()
            sound &= [b"".join(tokens[x:y]) == u for x, y, u in zip([0, *at], at, spelled)]
        return sound

    def _add(self, units: list[str]) -> None:
        """Align units, all at once as one row of bytes; those that their tokens do not give back are marked as broken."""
        own = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)]
        # B puts a space before every text but an empty one.  Where the unit has none, that token is left out again.
        found = self.b.encode([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        found = [self.dummy if u == " " else ids if u[0] == " " else ids[1:] for u, ids in zip(units, found)]
        a, b = (np.fromiter(chain.from_iterable(t), np.int64) for t in (own, found))
        n_a, n_b = (np.fromiter(map(len, t), np.int64, len(units)) for t in (own, found))
        sound = self._sound(units, a, n_a, b, n_b)
        a, b, n_a, n_b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)], n_a * sound, n_b * sound

        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        in_a, in_b = np.zeros((2, ends[-1] + 1), bool)
        in_a[a_ends] = in_b[b_ends] = True
        # Between two neighbouring ends of either tokenizer lies one token of each, and every linked pair shares one such stretch.
        cuts = np.flatnonzero(in_a | in_b)
        pairs = a[np.searchsorted(a_ends, cuts)] * self.b_size + b[np.searchsorted(b_ends, cuts)]
        pairs, pair_to = pairs.astype(self.code).tobytes(), np.searchsorted(cuts, ends, "right") * np.dtype(self.code).itemsize

        # Where tokens of both end, so does a group: its ids of A are written first, then those of B.
        last_a, last_b = in_b[a_ends], in_a[b_ends]
        a_to, b_to = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.concatenate([[0], b_to])[np.cumsum(last_a) - last_a]] = a + self.n_ids * last_a
        names[np.arange(len(b)) + a_to[np.cumsum(last_b) - last_b]] = b + 2 * self.n_ids * last_b
        groups = b"".join(map(self.names.__getitem__, names.tolist()))
        group_to = np.concatenate([[0], np.cumsum(self.name_lengths[names])])[np.cumsum(n_a + n_b)]

        n_groups = np.diff(np.searchsorted(np.flatnonzero(in_a & in_b), ends, "right"), prepend=0)
        self.index.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
        for out, joined, to in ((self.groups, groups, group_to.tolist()), (self.pairs, pairs, pair_to.tolist())):
            out += [joined[x:y] for x, y in zip([0, *to], to)]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, ~sound], 1)])

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[bytes]]:
        """Counts, hash of the groups and codes of the linked pairs of each text."""
        cut, known = [self.units.findall(" " + t) if t else [] for t in texts], len(self.groups)
        new = list(set(chain.from_iterable(cut)).difference(self.index))
        for at in range(0, len(new), ADDED_UNITS):
            self._add(new[at : at + ADDED_UNITS])
        found = [np.fromiter(map(self.index.__getitem__, u), np.int64, len(u)) for u in cut]
        found = [u[:0] if self.counts[u, 3].any() else u for u in found]
        sums = np.array([self.counts[u, :3].sum(0) for u in found], np.int64).reshape(-1, 3)
        found = [u.tolist() for u in found]
        joined = (b"".join(map(self.groups.__getitem__, u)) for u in found)
        hashes = [hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in joined]
        pairs = [b"".join(map(self.pairs.__getitem__, u)) for u in found]
        if known > KNOWN_UNITS:
            self.counts = self.counts[:known]
            del self.groups[known:], self.pairs[known:]
            for unit in new:
                del self.index[unit]
        return sums, hashes, pairs


def aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizers; it outlives a task."""
    key = zlib.crc32(model, zlib.crc32(definition.encode()))
    if key not in _aligners:
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of as many rows at a time as hold ``BLOCK_CHARS``."""
    for b in batches:
        ids, texts, held = [], [], 0
        for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held > BLOCK_CHARS:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts


def pair_counts(aligned: DataFrame, code: str, b_size: int) -> DataFrame:
    """``(pair, n, best)``: how many links hold a pair of ids, and whether no other pair with its B id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, n = np.unique(np.frombuffer(b"".join(b.column(0).to_pylist()), code), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts, "token-pairs").withColumn("b", F.col("pair") % b_size)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pair-counts")


def align(
    docs: DataFrame, tokenizer_file: str, piece_model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of every text: a row per row of ``docs`` with its counts and a hash of its groups.

    ``n_groups`` counts the stretches between bytes where tokens of both end, ``n_links`` the pairs of tokens whose bytes
    overlap.  A pair of ids counts as often as links hold it in all texts; ``count_sum`` adds these counts over the links,
    and ``n_best`` counts links whose pair is the most frequent of its B id.  Texts that are null, empty, or that
    a tokenizer does not give back byte by byte have zeros and an empty hash.  Repeated rows each count and keep a row.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_model_file, "rb") as f:
        model = f.read()
    tokenizers = aligner(definition, model)
    code, b_size = tokenizers.code, tokenizers.b_size

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(definition, model)
        for ids, texts in _blocks(batches):
            sums, hashes, pairs = known.texts(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, sums.T), pa.array(hashes), pa.array(pairs, pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    placed = rows.mapInArrow(place, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary")
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()), "token-alignment")
    counts = pair_counts(placed, code, b_size)
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    codes, n, best = (common.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("pair", "n", "best"))
    codes = codes.astype(code)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores, left = [], []
            for pairs in b.column(1):
                own = np.frombuffer(pairs.as_buffer(), code)
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                hit = codes[at] == own
                at = at[hit]
                scores.append((len(own), int(best[at].sum()), int(n[at].sum())))
                left.append(own[~hit].astype(np.int64))
            columns = [pa.array(c, pa.int64()) for c in zip(*scores)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *columns, pa.array(left, pa.list_(pa.int64()))], ["row", "n_links", "n_best", "count_sum", "rare"]
            )

    # The scores stay in the order of the stored rows, but are matched by row number, which does not depend on it.
    scored = stored(
        placed.select("row", "pairs").mapInArrow(score, "row long, n_links long, n_best long, count_sum long, rare array<long>"),
        "token-alignment-scores",
    )
    rare = scored.where(F.size("rare") > 0).select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").count()
    more = rare.join(counts, "pair").select(
        "row", F.lit(0).alias("n_links"), (F.col("count") * F.col("best").cast("long")).alias("n_best"),
        (F.col("count") * F.col("n")).alias("count_sum"),
    )
    sums = scored.drop("rare").unionByName(more).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
    return placed.drop("pairs").join(sums, "row").select(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the sentence-piece tokens of all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(
        documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
