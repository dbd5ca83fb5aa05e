"""Find benchmark items that leaked into a training corpus, edited copies included.

Pairs of neighbouring words serve as seeds.  An edit that breaks a pair costs at least as much score, so an item
needs only one seed more than the points that a leak may lose; its pairs that are rarest in the corpus are taken.
A document that holds a seed is aligned with the item around that place by Smith-Waterman, and the alignment score decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import documents

TOKEN = re.compile(r"[^\W_]+")
#: Least alignment score of a leak: fewer words in common say nothing, however short the item is.
MIN_WORDS = 3
#: Least similarity of a leak: alignment score over the item's length.
MIN_SIMILARITY = 0.5
#: Characters of benchmark text searched for in one pass over the corpus.
BLOCK_CHARS = 5_000_000
#: Cells of alignment rows that are computed together.
LANE_CELLS = 200_000

Pair = tuple[str, str]


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of passage and item pairs: match 1, mismatch and gap -1.

    All pairs advance together, one passage word at a time.  A row's gaps along the item are
    a running maximum, so no cell is visited in Python.
    """
    width, height = max(map(len, items)), max(map(len, passages))
    item = np.full((len(items), width), -1)
    passage = np.full((len(items), height), -2)
    for k, (p, q) in enumerate(zip(passages, items)):
        passage[k, : len(p)] = p
        item[k, : len(q)] = q
    steps = np.arange(width, dtype=np.int32)
    above = np.zeros((len(items), width + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for i in range(height):
        row = np.maximum(above[:, :-1] + np.where(item == passage[:, i, None], 1, -1), above[:, 1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps, 1) - steps, 0)
        above[:, 1:] = row
        np.maximum(best, row.max(1), out=best)
    return best


def _windows(hits: list[tuple[int, int]], size: int, slack: int) -> list[tuple[int, int]]:
    """Word ranges of a document to align, from seed hits ``(place, place in the item)``.

    ``slack`` words more are taken on both sides, for words that were added.
    """
    out: list[list[int]] = []
    for start in sorted(p - q for p, q in hits):
        low, high = max(0, start - slack), start + size + slack
        if out and start - slack <= out[-1][2]:
            out[-1][1:] = high, start
        else:
            out.append([low, high, start])
    return [(low, high) for low, high, _ in out]


def _count_pairs(docs: DataFrame, pairs: set[Pair]) -> Counter:
    """How often each of ``pairs`` occurs in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, found = shared.value, Counter()
        for b in batches:
            for text in b.column(0):
                found.update(filter(wanted.__contains__, pairwise(tokens(text.as_py()))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([" ".join(g) for g in found], pa.string()), pa.array(list(found.values()), pa.int64())],
            ["pair", "n"],
        )

    rows = docs.select("text").mapInArrow(counted, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return Counter({tuple(r.pair.split(" ")): r.n for r in rows.toLocalIterator()})


def _spare(size: int, min_words: int, min_similarity: float) -> int:
    """Points of its full score that a leaked item of ``size`` words may lack; below 0, it cannot be one."""
    return size - max(min_words, ceil(size * min_similarity - 1e-9))


def _rare_seeds(item: list[str], common: Counter, spare: int) -> list[tuple[Pair, int]]:
    """The ``spare + 1`` rarest word pairs of an item, with their places: losing ``spare`` points breaks no more pairs."""
    return sorted(zip(pairwise(item), count()), key=lambda x: (common[x[0]], x[1]))[: spare + 1]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Leaked items: ``(doc_id, item_id, similarity, start_word, end_word)``, one row per document row and item.

    ``similarity`` is the best alignment score over the item's words: 1 for a verbatim copy; each word changed,
    added or left out costs up to two words.  Every item is found that reaches ``min_similarity`` and a score of
    ``min_words`` (2 or more), wherever its edits are and however common the passage is.  The word range is the one
    that was aligned.  Case and punctuation are ignored.  Null texts and items with fewer than ``min_words`` words match nothing.

    The benchmark is searched for in blocks of at most ``block_chars`` characters (a longer item is a block of its own), each in one pass
    over the corpus, so what is sent to the executors stays bounded.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).where("text IS NOT NULL").orderBy("item_id", "text")
    found = None
    for block in _blocks(items, block_chars):
        leaks = _search(docs, block, min_words, min_similarity)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, list[str]]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, tokens(row.text)))
        size += len(row.text)
    yield block


def _search(docs: DataFrame, items: list[tuple[int, list[str]]], min_words: int, min_similarity: float) -> DataFrame:
    spares = [_spare(len(item), min_words, min_similarity) for _, item in items]
    pairs = {g for (_, item), spare in zip(items, spares) if spare >= 0 for g in pairwise(item)}
    common = _count_pairs(docs, pairs) if pairs else Counter()
    seeds: dict[Pair, list[tuple[int, int]]] = defaultdict(list)
    for k, (_, item) in enumerate(items):
        for pair, place in _rare_seeds(item, common, spares[k]) if spares[k] >= 0 else ():
            seeds[pair].append((k, place))
    codes = {w: i for i, w in enumerate(sorted({w for _, item in items for w in item}))}
    coded = [np.array([codes[w] for w in item], np.int64) for _, item in items]
    shared = docs.sparkSession.sparkContext.broadcast((dict(seeds), codes, coded, spares, [i for i, _ in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, codes, coded, spares, ids = shared.value
        pending: list[tuple[int, int, int, int, np.ndarray]] = []  # row, item, first word, last word, passage
        row = 0
        names: dict[int, int | None] = {}

        def scored() -> pa.RecordBatch:
            pending.sort(key=lambda x: (len(coded[x[1]]), len(x[4])))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            at = 0
            while at < len(pending):
                lanes = max(1, LANE_CELLS // len(coded[pending[min(at + 255, len(pending) - 1)][1]]))
                part = pending[at : at + min(lanes, 256)]
                at += len(part)
                for (r, k, low, high, _), score in zip(part, align([x[4] for x in part], [coded[x[1]] for x in part])):
                    similarity = float(score) / len(coded[k])
                    if score >= len(coded[k]) - spares[k] and similarity > best.get((r, k), (0.0,))[0]:
                        best[r, k] = (similarity, low, high)
            out = [{"doc_id": names[r], "item_id": ids[k], "similarity": s, "start_word": low, "end_word": high} for (r, k), (s, low, high) in best.items()]
            pending.clear()
            names.clear()
            return pa.RecordBatch.from_pylist(out, schema)

        for b in batches:
            for doc_id, text in zip(b.column(0), b.column(1)):
                row += 1
                w = tokens(text.as_py())
                hits = defaultdict(list)
                for place, pair in enumerate(pairwise(w)):
                    if pair in seeds:
                        for k, q in seeds[pair]:
                            hits[k].append((place, q))
                for k, own in hits.items():
                    names[row] = doc_id.as_py()
                    for low, high in _windows(own, len(coded[k]), spares[k]):
                        pending.append(
                            (
                                row,
                                k,
                                low,
                                min(high, len(w)),
                                np.array([codes.get(x, -3) for x in w[low:high]], np.int64),
                            )
                        )
                if len(pending) > 20_000:
                    yield scored()
            yield scored()

    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("item_id", pa.int64()),
            ("similarity", pa.float64()),
            ("start_word", pa.int64()),
            ("end_word", pa.int64()),
        ]
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, "doc_id long, item_id long, similarity double, start_word long, end_word long")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or edited, with the item and the similarity."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
