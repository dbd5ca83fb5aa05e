"""Toxic passages as maximum-scoring segments of token log-odds.

Words and stems get log-odds of toxic against clean documents under a Dirichlet prior.  A
linear-time scan finds every maximal segment whose tokens add up to a positive score,
and extreme-value statistics say how likely clean text of that length holds such scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import documents, fold, labels
from feedsmith.session import stored

TOKEN = re.compile(r"[^\W\d_]+")
#: Labelled documents, at most, that the model is fitted on.
SAMPLE_DOCS = 20_000
#: Words and stems, at most, that carry a positive score.
MAX_PIECES = 50_000
#: Letters of the stems that are scored beside whole words.
STEMS = (5, 6, 7)
#: Occurrences of a piece that count in one document.
MAX_REPEATS = 4
#: Pseudo-counts of the Dirichlet prior, dealt to pieces by their share in the sample.
PRIOR = 10_000.0
#: Standard errors by which a piece's log-odds must exceed zero.
MIN_Z = 3.0
#: Tokens of clean text in which one segment with a positive score may be expected.
CLEAN_LENGTH = 1000
COUNTS = ["piece", "n00", "n01", "n10", "n11"]
#: Score of every other token, so that clean text ends a segment.
DRIFT = -0.25

Segment = tuple[int, int, float]


def maximal_segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[Segment]:
    """All maximal scoring segments ``(first, last, score)`` of a token sequence.

    ``hits`` holds position and positive score of the scoring tokens in order; every token in
    between scores ``drift``.  Each candidate keeps a link to the nearest earlier one that
    starts lower, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, lower earlier one
    total, after = 0.0, 0
    for at, score in hits:
        total += drift * (at - after)
        after = at + 1
        first, low = at, total
        total += score
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
            j = len(found) - 1
        found.append((first, at, low, total, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def pieces(word: str) -> set[str]:
    """A word and its stems, so that inflected and rare forms share evidence."""
    return {word} | {word[:n] + "-" for n in STEMS if len(word) >= n}


def _tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


@dataclass(frozen=True)
class Model:
    """Scores of words and stems, with the extreme-value and calibration parameters that go with them."""

    scores: dict[str, float]
    decay: float
    offset: float = 0.0
    slope: float = 1.0

    def surprise(self, segments: list[Segment], n_tokens: int) -> float:
        """Minus the log of the number of such segments expected in clean text of this length."""
        length = math.log1p(n_tokens / CLEAN_LENGTH)
        if not segments:
            return -length
        top = max(s for _, _, s in segments)
        return self.decay * top + math.log(sum(math.exp(self.decay * (s - top)) for _, _, s in segments)) - length

    def score(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.offset + self.slope * surprise))))


class _Words(dict):
    """Score of a word: the largest among its pieces, or zero.  Looked up once per word."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = best = max(self.scores.get(p, 0.0) for p in pieces(word))
        return best


def _hits(tokens: list[str], words: _Words) -> list[tuple[int, float]]:
    """Positions and scores of scoring tokens; a token that repeats the one before it adds nothing."""
    scores = np.fromiter(map(words.__getitem__, tokens), float, len(tokens))
    return [(i, float(scores[i])) for i in np.flatnonzero(scores).tolist() if not i or tokens[i] != tokens[i - 1]]


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """Decay of segment scores in clean text: the positive root of E[exp(decay * score)] = 1."""
    values, share = np.append(scores, DRIFT), np.append(share, max(0.0, 1 - share.sum()))
    low, high = 0.0, 8.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if share @ np.exp(mid * values) < 1 else (low, mid)
    return max(high, 0.01)


def _counts(sample: DataFrame) -> DataFrame:
    """Occurrences of every piece by class and half: ``(piece, n00, n01, n10, n11)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [Counter(), Counter(), Counter(), Counter()]
            for toxic, half, text in zip(*(c.to_pylist() for c in b.columns)):
                own: Counter = Counter()
                for word, n in Counter(_tokens(text)).items():
                    for p in pieces(word):
                        own[p] += n
                side = found[2 * toxic + half]
                for p, n in own.items():
                    side[p] += min(n, MAX_REPEATS)
            names = list(set().union(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([f[p] for p in names], pa.int64()) for f in found)], COUNTS
            )

    rows = sample.select("toxic", "half", "text").mapInArrow(
        count, "piece string, n00 long, n01 long, n10 long, n11 long"
    )
    return rows.groupBy("piece").agg(*(F.sum(c).alias(c) for c in COUNTS[1:]))


def _odds(counts: DataFrame, totals: dict[str, int], clean: list[str], toxic: list[str]) -> Model:
    """Pieces whose log-odds under the Dirichlet prior exceed zero by ``MIN_Z`` standard errors."""
    n0, n1 = sum(totals[c] or 0 for c in clean), sum(totals[c] or 0 for c in toxic)
    y0, y1 = sum(F.col(c) for c in clean), sum(F.col(c) for c in toxic)
    prior = (y0 + y1) * (PRIOR / max(1, n0 + n1))
    side = lambda y, n: F.log((y + prior) / (F.lit(n + PRIOR) - y - prior))
    rows = counts.where((y1 > 0) & (y0 + y1 < 0.5 * (n0 + n1))).select(
        "piece",
        y0.alias("clean"),
        (side(y1, n1) - side(y0, n0)).alias("odds"),
        F.sqrt(1 / (y1 + prior) + 1 / (y0 + prior)).alias("error"),
    )
    found = rows.where(F.col("odds") > MIN_Z * F.col("error")).orderBy(
        F.desc(F.col("odds") / F.col("error")), "piece"
    ).limit(MAX_PIECES).collect()
    scores = {r.piece: r.odds for r in found}
    words = [r for r in found if not r.piece.endswith("-")]
    return Model(
        scores, _decay(np.array([r.odds for r in words]), np.array([(r.clean + 0.5) / (n0 + 1) for r in words]))
    )


def fit(docs: DataFrame, marks: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """A model from labelled documents; ``marks`` holds ``(doc_id, toxic)`` of those to learn from.

    A hash-random sample of at most ``sample_docs`` labelled documents is used, and at most
    ``MAX_PIECES`` words and stems score.  Each half of the sample is scored by a model of the other
    half for calibration, so that chance words of the sample don't count as evidence.
    Null labels are ignored.  With labels of one kind only, every score is that kind's.
    """
    picked = marks.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    half = (F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))).cast("int")
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
            "doc_id", "toxic", half.alias("half"), "text"
        ),
        "toxicity-sample",
    )
    kinds = {r.toxic for r in sample.select("toxic").distinct().collect()}
    if kinds != {0, 1}:
        return Model({}, 1.0, 500.0 if kinds == {1} else -500.0, 0.0)
    counts = stored(_counts(sample), "toxicity-counts")
    totals = counts.agg(*(F.sum(c).alias(c) for c in COUNTS[1:])).first().asDict()
    known = []
    for own, clean, toxic in ((0, "n01", "n11"), (1, "n00", "n10")):
        other = _odds(counts, totals, [clean], [toxic])
        scored = score_passages(sample.where(F.col("half") == own), other, keep=["toxic"])
        known += scored.select("surprise", "toxic").collect()
    offset, slope = _logistic(np.array([r.surprise for r in known]), np.array([r.toxic for r in known], float))
    return replace(_odds(counts, totals, ["n00", "n01"], ["n10", "n11"]), offset=offset, slope=slope)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Offset and slope of a logistic curve by Newton steps; the slope is not negative."""
    a = np.stack([np.ones_like(x), x], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
        w = w + np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), max(0.0, float(w[1]))


def score_passages(docs: DataFrame, model: Model, keep: Sequence[str] = ()) -> DataFrame:
    """Toxicity of every text, one row per row of ``docs``.

    Returns ``doc_id``, the columns named in ``keep``, ``score``, ``predicted``, ``surprise``,
    ``n_tokens`` and ``passages``: every maximal segment as ``(start, end, score)`` in characters,
    end exclusive.  Whole texts are scanned.  Null and empty texts have no tokens and get the
    score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        words = _Words(m.scores)
        for b in batches:
            out = []
            for text in b.column(0):
                text = text.as_py()
                tokens = _tokens(text)
                segments = maximal_segments(_hits(tokens, words))
                surprise = m.surprise(segments, len(tokens))
                spans = [(t.start(), t.end()) for t in TOKEN.finditer(text)] if segments else []
                if len(spans) != len(tokens):  # lower-casing may change how many letters a character has
                    spans = [(0, len(text or ""))] * len(tokens)
                passages = [{"start": spans[i][0], "end": spans[j][1], "score": s} for i, j, s in segments]
                score = m.score(surprise)
                out.append(
                    {
                        "score": score,
                        "predicted": int(score >= 0.5),
                        "surprise": surprise,
                        "n_tokens": len(tokens),
                        "passages": passages,
                    }
                )
            yield pa.RecordBatch.from_arrays(
                [*b.columns[1:], *pa.RecordBatch.from_pylist(out, schema).columns], [*b.schema.names[1:], *schema.names]
            )

    schema = pa.schema(
        [
            *(("score", pa.float64()), ("predicted", pa.int32()), ("surprise", pa.float64()), ("n_tokens", pa.int64())),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
        ]
    )
    rows = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), *keep)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(
        scan,
        f"{kept}, score double, predicted int, surprise double, n_tokens long, passages array<struct<start int, end int, score double>>",
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    model = fit(docs, labels(spark, data_dir).where(fold("doc_id", 5) != 0))
    scored = score_passages(docs, model)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "n_tokens", "passages"
    )
