"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language accepts exactly the strings that occur in it.
A document is cut into phrases, each the longest match from where the last one ended.  The language whose text
needs the fewest phrases, normalised by the bits it takes to point into that text, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.text import documents, fold

UNDETERMINED = "und"
#: Labelled documents per language, and characters of their text, at most, that an automaton is built from.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 40_000
#: Characters after which a phrase is cut, so that long texts are parsed side by side.
BLOCK = 512
#: Characters parsed together.
CHUNK = 500_000
SPACE, OTHER, PAD = 0, 1, 2


def suffix_automaton(codes: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions ``[state, code]`` of the smallest automaton that accepts all substrings; 0 is no transition.

    State 1 is the start.
    """
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for c in codes.tolist():
        state = len(moves)
        moves.append({})
        link.append(1)
        length.append(length[last] + 1)
        p = last
        while p and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    table = np.zeros((len(moves), alphabet), np.int32)
    for s, out in enumerate(moves):
        for c, to in out.items():
            table[s, c] = to
    return table


@dataclass(frozen=True)
class Model:
    """Automata of all languages in one table, with the bits that a phrase costs in each.

    ``codes`` maps a code point to its letter; all other characters are one space.  An entry of
    ``table`` holds the place of the next state's row, doubled, plus 1 if a new phrase starts.  A parse
    starts in the first row of its language, as it does after a letter that the language lacks.
    """

    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def _letter_codes(texts: list[str]) -> tuple[np.ndarray, int]:
    letters = sorted({c for t in texts for c in t.lower() if c.isalpha()})
    number = {c: i + 3 for i, c in enumerate(letters)}
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            codes[point] = number.get(c.lower(), OTHER)
    return codes, len(letters) + 3


def _encode(text: str, codes: np.ndarray) -> np.ndarray:
    """Letter codes of a text; runs of other characters become one space."""
    own = codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = own != SPACE
    keep[1:] |= own[:-1] != SPACE
    return own[keep]


def build(samples: dict[str, str]) -> Model:
    """A model from labelled text per language."""
    languages = sorted(samples)
    codes, alphabet = _letter_codes(list(samples.values()))
    tables, starts, base = [], [], 0
    for language in languages:
        own = _encode(samples[language], codes)
        moves = suffix_automaton(own, alphabet).astype(np.int64)
        fresh = moves == 0
        moves[fresh] = np.broadcast_to(moves[1], moves.shape)[fresh]
        rows = (base + moves) * alphabet * 2 + fresh
        rows[:, PAD] = base * alphabet * 2
        tables.append(rows)
        starts.append(base * alphabet)
        base += len(moves)
    bits = np.array([np.log2(len(samples[x]) + 2) for x in languages])
    table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int64)
    return Model(
        languages,
        codes,
        table.astype(np.int32 if base * alphabet < 1 << 30 else np.int64),
        np.array(starts, np.int64),
        bits,
    )


def phrases(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Phrases ``[text, language]`` that cross-parsing needs; a phrase also ends after every ``BLOCK`` characters."""
    counts = np.zeros((len(texts), len(model.languages)), np.int64)
    blocks = [(k, t[i : i + BLOCK]) for k, t in enumerate(texts) for i in range(0, len(t), BLOCK)]
    blocks.sort(key=lambda b: -len(b[1]))
    if not blocks:
        return counts
    owner = np.array([k for k, _ in blocks])
    sizes = np.array([len(b) for _, b in blocks])
    grid = np.full((len(blocks), sizes[0]), PAD, np.int32)
    for row, (_, b) in zip(grid, blocks):
        row[: len(b)] = b
    columns = np.ascontiguousarray(grid.T)
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    for k, start in enumerate(model.starts):
        state = np.full(len(blocks), start, model.table.dtype)
        new = np.zeros(len(blocks), np.int32)
        for column, n in zip(columns, active.tolist()):
            step = model.table[state[:n] + column[:n]]
            new[:n] += step & 1
            state[:n] = step >> 1
        np.add.at(counts[:, k], owner, new)
    return counts


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """A model from documents with a text and a ``lang``.

    Each language is learned from at most ``sample_docs`` documents, picked by a hash of their ids, and
    from at most ``sample_chars`` characters of them.
    """
    known = docs.where("lang IS NOT NULL AND char_length(text) > 0 AND doc_id IS NOT NULL")
    key = F.xxhash64("doc_id")
    picked = known.groupBy("lang", F.pmod(key, F.lit(sample_docs)).alias("slot")).agg(
        F.min_by("doc_id", F.struct(key, "doc_id")).alias("doc_id")
    )
    rows = known.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id").select(
        "lang", "doc_id", F.substring("text", 1, sample_chars).alias("text")
    )
    samples: dict[str, str] = {}
    for r in sorted(rows.collect(), key=lambda r: (r.lang, r.doc_id, r.text)):
        own = samples.get(r.lang, "")
        samples[r.lang] = own + (r.text + "\n")[: sample_chars - len(own)]
    return build(samples)


def classify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with the language of every text: ``lang_pred`` and ``score``, which replace input columns of these names.

    ``score`` is the winner's share when each language is as likely as its phrases are short to write down; it is
    near 1 unless the text is very short.  Equal languages go to the first by name.  A text that is null or has
    no letter is ``und`` with score 0, as is every text when no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            names: list[str] = []
            scores: list[float] = []
            held, size = [], 0

            def decide() -> None:
                pieces = [(k, p) for k, t in enumerate(held) for p in t]
                found = np.zeros((len(held), len(m.languages)))
                np.add.at(found, np.array([k for k, _ in pieces], int), phrases([p for _, p in pieces], m))
                cost = found * m.bits
                letters = [any((p != SPACE).any() for p in t) for t in held]
                for row, real in zip(cost, letters):
                    if not real or not m.languages:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    best = int(row.argmin())
                    names.append(m.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(row[best] - row, -1000.0)).sum()))

            for text in b.column(text_at):
                text = text.as_py() or ""
                parts = []
                for i in range(0, len(text), CHUNK):
                    parts.append(_encode(text[i : i + CHUNK], m.codes).astype(np.uint16))
                held.append(parts)
                size += len(text)
                if size >= CHUNK:
                    decide()
                    held, size = [], 0
            decide()
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*b.schema.names, "lang_pred", "score"],
            )

    rows = docs.drop("lang_pred", "score")
    text_at = rows.columns.index(text_col)
    return rows.mapInArrow(
        judge,
        T.StructType(
            [*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    found = classify(docs.select("doc_id", "text"), fit(docs.where(fold("doc_id", 3) != 1)))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
