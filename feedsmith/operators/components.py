"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node: ``(node, component)``.

    ``component`` is the smallest node of the component.  Links are undirected;
    repeated links and self-links change nothing, and links with a null end are
    ignored.  A node named only in self-links is its own component.

    Large-star and small-star steps alternate: each re-hangs the neighbours of
    every node on the smallest node it knows, so a chain of n nodes needs about
    log n rounds, and the loop runs until nothing changes.  Minima are partial
    aggregates and the joins can be split, so a hub with millions of links
    does not meet in one task.  Each round is written to the shared work folder.
    """
    spark = links.sparkSession
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    alone = pairs.where("u = v").select("u", "v")
    tree = stored(
        pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    seen = _signature(tree)
    while seen[0]:
        tree = stored(_small_star(_large_star(tree)), "links")
        now = _signature(tree)
        if now == seen:
            break
        seen = now
    roots = tree.select(F.col("v").alias("u"), "v")
    out = tree.unionByName(roots).unionByName(alone)
    return out.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def _signature(tree: DataFrame) -> tuple:
    """Row count and order-free checksums of a set of links."""
    h = F.xxhash64("u", "v")
    row = tree.agg(F.count("u"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(tree: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = tree.select("u", "v").unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = tree.groupBy("u").agg(F.min("v").alias("m"))
    hung = tree.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
