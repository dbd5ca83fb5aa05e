"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints of word shingles are compared exactly, tile against tile, with
numpy exclusive-or and bit counts.  Two fingerprints within ``radius`` bits
agree wholly on one of ``radius + 1`` bit ranges, so only fingerprints that
share such a range meet in a task.  There, tiles are sorted by population count
and a pair of tiles whose counts differ by more than the radius is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import documents
from feedsmith.operators.components import connected_components
from feedsmith.session import stored

SHINGLE_WORDS = 3
RADIUS = 2
#: Rows of a tile; a tile pair is compared in one numpy step.
TILE = 512
#: Distinct fingerprints that may meet in one group before it is split over several tasks.
GROUP_ROWS = 32_768
#: Bytes of text split into words at a time, so that a very long text needs little memory.
BLOCK_BYTES = 1 << 22


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in blocks cut at white space."""
    start = 0
    while len(data) - start > BLOCK_BYTES:
        end = max(data.rfind(c, start, start + BLOCK_BYTES) for c in (b" ", b"\n", b"\t", b"\r"))
        if end <= start:
            break
        yield data[start:end].split()
        start = end
    yield data[start:].split()


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased; shingles are ``width`` consecutive words and
    count as often as they occur.  A text with fewer words is one shingle; a null
    text or one without words has fingerprint zero.
    """
    carry: list[bytes] = []
    ones, total = np.zeros(64, np.int64), 0
    for block in _word_blocks((text or b"").lower()):
        words = carry + block
        n = len(words) - width + 1
        if n > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
            for at in range(0, n, 65_536):
                part = hashes[at : at + 65_536]
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += n
            carry = words[n:]
        else:
            carry = words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carry), 42) if carry else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, width: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fp)``, one row per row of ``docs``; ``fp`` holds the 64 bits as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t.as_py(), width) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects what the links ``a[i]-b[i]`` connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all() and (root[i] == root[j]).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def tiled_links(group: np.ndarray, fp: np.ndarray, radius: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links that span all pairs of one group within ``radius`` bits.

    Rows are sorted by group.  Each tile of rows is compared with itself and with the
    tiles after it as far as its last group reaches.
    """
    ones = np.bitwise_count(fp).astype(np.int64)
    order = np.lexsort((ones, group))
    group, fp, ones = group[order], fp[order], ones[order]
    left, right = [fp[:0]], [fp[:0]]
    starts = range(0, len(fp), tile)
    low = [ones[s : s + tile].min() for s in starts]
    high = [ones[s : s + tile].max() for s in starts]
    for i, s in enumerate(starts):
        last = group[min(s + tile, len(fp)) - 1]
        for j in range(i, len(low)):
            t = j * tile
            if j > i and group[t] != last:
                break
            if low[j] - high[i] > radius or low[i] - high[j] > radius:
                continue
            near = np.bitwise_count(fp[s : s + tile, None] ^ fp[None, t : t + tile]) <= radius
            near &= group[s : s + tile, None] == group[None, t : t + tile]
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(x):
                x, y = spanning_links(fp[s + x], fp[t + y])
                left.append(x)
                right.append(y)
    return np.concatenate(left), np.concatenate(right)


def near_links(fps: DataFrame, radius: int = RADIUS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other.

    Within a dense group only a spanning set of links is returned.  A bit range
    shared by more than ``group_rows`` fingerprints is dealt to tiles, and each
    pair of tiles is compared in a task of its own.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    parts = [F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(F.shiftleft("fp", 64 - hi), 64 - hi + lo).alias("bits")) for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
    rows = fps.select("fp", F.inline(F.array(*parts)))
    large = rows.groupBy("part", "bits").count().where(F.col("count") > group_rows).select(
        "part", "bits", F.ceil(F.col("count") / group_rows).alias("tiles")
    )
    own = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    pairs = F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
            lambda t: F.least(t, own) * F.col("tiles") + F.greatest(t, own),
        )
    )
    dealt = rows.join(large, ["part", "bits"], "left").select("fp", "part", "bits", F.explode(pairs).alias("pair"))
    dealt = dealt.select(F.xxhash64("part", "bits", "pair").alias("grp"), "fp")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, fp = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(n: int) -> pa.RecordBatch:
            a, b = tiled_links(group[:n], fp[:n], radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            group = np.concatenate([group, batch.column(0).to_numpy()])
            fp = np.concatenate([fp, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield links(whole)
                group, fp = group[whole:], fp[whole:]
        if len(group):
            yield links(len(group))

    return dealt.repartition("grp").sortWithinPartitions("grp").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Component of every document: ``(doc_id, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    a component holds everything reachable over links.  ``component_id`` is its smallest id.
    Null, empty and blank texts share fingerprint zero and are linked like
    any other.  Repeated rows each keep a row.  Documents without an id get the smallest
    id of their component, or null if it has none.
    """
    fps = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    classes = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    near = connected_components(near_links(classes, radius)).withColumnRenamed("node", "fp")
    placed = classes.join(near, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("fp", "component_id")
    return fps.join(placed, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, at most two differing bits."""
    return near_duplicates(documents(spark, data_dir))
