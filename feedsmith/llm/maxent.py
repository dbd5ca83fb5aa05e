"""A hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it, times that of the word within its
class.  The class comes from a softmax over hashed n-gram and skip features.  Its weights are trained by
all tasks side by side: each follows the gradient over its share of the documents, and the changes are averaged.
Within a class, words have their smoothed corpus frequencies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import documents, fold
from feedsmith.session import stored

CLASS_BITS = 5
CLASSES = 1 << CLASS_BITS
#: Feature weights: hash buckets times classes, whatever the size of the corpus.
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: Each round trains on its share of the documents, so one pass over the corpus is made.
ROUNDS = 2
RATE = 0.5
STEP_TOKENS = 4096
#: The most frequent words are looked up in the task; the counts of all others are joined.
HEAD_WORDS = 200_000
END = b"\n"
#: Distinct words that a task counts, or keeps the codes of, before it hands them on or starts anew.
COUNTED_WORDS = CODED_WORDS = 500_000
HEAD_SHIFT = 32 + CLASS_BITS
#: Code that stands twice before every text.
START = np.int64(1 << 60)
#: Odd multipliers that spread codes over the buckets, one per feature: the last word, the one before it (a skip), and both together.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text and one end."""
    out = (text or b"").lower().split()
    out.append(END)
    return out


class _Codes(dict):
    """Code of a word: a hash, and its class in the lowest bits.  Words with the same ending share a class.

    Above the hash stands the place of a word in ``head``, from 1; other words have none.
    """

    def __init__(self, head: list[bytes] = ()):
        super().__init__()
        self.head = {w: i << HEAD_SHIFT for i, w in enumerate(head, 1)}

    def __missing__(self, word: bytes) -> int:
        self[word] = code = self.head.get(word, 0) | crc32(word) << CLASS_BITS | crc32(word[-3:]) % CLASSES
        return code


def word_class(word: bytes) -> int:
    return crc32(word[-3:]) % CLASSES


def _contexts(codes: np.ndarray) -> np.ndarray:
    """Feature buckets ``[word, feature]`` of all words after the first two."""
    h = (codes & (START | (1 << HEAD_SHIFT) - CLASSES)).astype(np.uint64)
    last, second = h[1:-1] * SPREAD[0], h[:-2] * SPREAD[1]
    return (np.stack([last, second, (last ^ second) * SPREAD[2]], 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)


def _steps(
    texts: Iterator[list[bytes]], codes: _Codes, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets, codes and text numbers of all words, ``size`` words or less at a time."""

    def cut(held: list[np.ndarray], first: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        joined = np.concatenate(held)
        owner = np.repeat(np.arange(first, first + len(held)), [len(h) for h in held])
        for i in range(0, len(joined) - 2, size):
            part = joined[i : i + size + 2]
            real = part[2:] != START
            yield _contexts(part)[real], part[2:][real], owner[i + 2 : i + size + 2][real]

    held: list[np.ndarray] = []
    first = count = 0
    for text in texts:
        own = np.full(len(text) + 2, START)
        own[2:] = np.fromiter(map(codes.__getitem__, text), np.int64, len(text))
        held.append(own)
        count += len(own)
        if count >= size:
            yield from cut(held, first)
            first, held, count = first + len(held), [], 0
            if len(codes) > CODED_WORDS:
                codes.clear()
    if held:
        yield from cut(held, first)


def _odds(weights: np.ndarray, bias: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Log odds ``[word, class]``, not normalised."""
    z = weights[buckets[:, 0]]
    for f in range(1, buckets.shape[1]):
        z += weights[buckets[:, f]]
    z += bias
    return np.minimum(z, 60, out=z)


def class_logs(weights: np.ndarray, bias: np.ndarray, buckets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log of the probability of every word's class."""
    z = _odds(weights, bias, buckets)
    own = z[np.arange(len(classes)), classes]
    return own - np.log(np.exp(z, out=z).sum(1))


def train_share(weights: np.ndarray, bias: np.ndarray, texts: Iterator[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that one task's texts touch, and how gradient steps over them change the weights."""
    own, squares, codes = weights.copy(), np.full(BUCKETS, 1e-2, np.float32), _Codes()
    place, columns = np.zeros(BUCKETS, np.int64), np.arange(CLASSES)
    for buckets, found, _ in _steps(texts, codes, STEP_TOKENS):
        classes = found & (CLASSES - 1)
        error = _odds(own, bias, buckets)
        np.exp(error, out=error)
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(classes)), classes] -= 1
        place[buckets] = 1
        at = np.flatnonzero(place)
        place[at] = np.arange(0, len(at) * CLASSES, CLASSES)
        cells = [(place[buckets[:, f], None] + columns).ravel() for f in range(buckets.shape[1])]
        place[at] = 0
        flat = error.astype(np.float64).ravel()
        gradient = sum(np.bincount(c, flat, len(at) * CLASSES) for c in cells).astype(np.float32).reshape(-1, CLASSES)
        squares[at] += np.einsum("ij,ij->i", gradient, gradient)
        own[at] -= gradient * (RATE / np.sqrt(squares[at]))[:, None]
    touched = np.flatnonzero(squares > 1e-2)
    return touched, own[touched] - weights[touched]


@dataclass(frozen=True)
class Model:
    """Class weights, and the size and number of distinct words of every class."""

    weights: np.ndarray
    tokens: np.ndarray
    distinct: np.ndarray

    @property
    def bias(self) -> np.ndarray:
        """Log shares of the classes: without other features, the model is the smoothed word frequency."""
        mass = self.tokens + self.distinct + 1
        return np.log(mass / mass.sum()).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word of the corpus: ``(word, class, n)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            columns = [
                pa.array(list(found), pa.binary()),
                pa.array([word_class(w) for w in found], pa.int32()),
                pa.array(list(found.values()), pa.int64()),
            ]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "class", "n"])

        for b in batches:
            for text in b.column(0):
                found.update(words(text.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, class int, n long")
    return rows.groupBy("word", "class").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Train on every document once: each round takes the documents of one hash share."""
    sizes = np.zeros((2, CLASSES))
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("n").alias("v")).collect():
        sizes[:, r["class"]] = r.n, r.v
    model = Model(np.zeros((BUCKETS, CLASSES), np.float32), *sizes)
    share = F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(rounds))
    means = [F.avg(F.get("change", i)).alias(f"c{i}") for i in range(CLASSES)]
    for r in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = shared.value
            at, change = train_share(m.weights, m.bias, (words(t.as_py()) for b in batches for t in b.column(0)))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(change.ravel()), CLASSES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.astype(np.int32)), flat.cast(pa.list_(pa.float32()))], ["bucket", "change"]
            )

        rows = docs.where(share == r).select(
            F.col("text").cast("binary").alias("text")
        ).mapInArrow(train, "bucket int, change array<float>")
        table = rows.groupBy("bucket").agg(*means).toArrow()
        if table.num_rows:
            weights = model.weights.copy()
            weights[table.column(0).to_numpy()] += np.stack(
                [c.to_numpy() for c in table.columns[1:]], 1
            ).astype(np.float32)
            model = Model(weights, *sizes)
    return model


def _least_count(counts: DataFrame, words: int) -> int:
    """A count that at most ``words`` words reach, from a histogram with steps of a sixteenth of an octave."""
    step = F.floor(16 * F.log2("n")).cast("int").alias("step")
    total, least = 0, None
    for r in sorted(
        counts.groupBy(step).agg(F.count("n").alias("words"), F.min("n").alias("least")).collect(), reverse=True
    ):
        total += r.words
        if total > words:
            break
        least = r.least
    return least or 1 << 62


def score_texts(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text, one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (words that the corpus has), ``train_tokens``, ``base_score`` by smoothed
    word frequencies and ``score`` by the model.  A null text is empty and has only its end.  The most frequent
    words, at most ``HEAD_WORDS``, are sent to all tasks; the counts of the others are joined.
    """
    n_words, n_distinct = int(model.tokens.sum()), int(model.distinct.sum())
    top = counts.where(F.col("n") >= _least_count(counts, HEAD_WORDS)).select("word", "n").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, top.column(0).to_pylist(), np.log10(top.column(1).to_numpy() + 1.0))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, head, logs = shared.value
        codes, logs = _Codes(head), np.append(0.0, logs)
        within = np.log10(m.tokens + m.distinct + 1)
        for b in batches:
            sizes = np.zeros(b.num_rows, np.int64)
            known, sums, context = np.zeros_like(sizes), np.zeros(b.num_rows), np.zeros(b.num_rows)
            rare, times, ends = [], [], [0]

            def read() -> Iterator[list[bytes]]:
                for k, text in enumerate(b.column(1)):
                    own = words(text.as_py())
                    sizes[k] = len(own)
                    found = Counter(filterfalse(codes.head.__contains__, own))
                    rare.extend(found)
                    times.extend(found.values())
                    ends.append(len(rare))
                    yield own

            for buckets, found, owner in _steps(read(), codes, 2 * STEP_TOKENS):
                classes, place = found & (CLASSES - 1), found >> HEAD_SHIFT
                context += np.bincount(
                    owner, class_logs(m.weights, m.bias, buckets, classes) / np.log(10) - within[classes], b.num_rows
                )
                sums += np.bincount(owner, logs[place], b.num_rows)
                known += np.bincount(owner, place > 0, b.num_rows).astype(np.int64)
            pairs = pa.StructArray.from_arrays(
                [pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "n"]
            )
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *map(pa.array, (sizes, known, sums, context)), lists],
                ["doc_id", "n_tokens", "known", "logs", "context", "rare"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    read = rows.mapInArrow(
        score,
        "doc_id long, n_tokens long, known long, logs double, context double, rare array<struct<word: binary, n: long>>",
    )
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = read.select("row", F.inline("rare")).withColumnRenamed("n", "times").join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return read.drop("rare").join(rare, "row", "left").select(
        *(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(n_words).cast("long").alias("train_tokens"),
        ),
        *(
            (logs - F.col("n_tokens") * F.log10(F.lit(float(n_words + n_distinct + 1)))).alias("base_score"),
            (logs + F.col("context")).alias("score"),
        ),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    known = docs.where(fold("doc_id", 7) != 2)
    counts = stored(count_words(known), "word-counts")
    scored = score_texts(docs, counts, fit(known, counts))
    return scored.select(
        "doc_id",
        (fold("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
