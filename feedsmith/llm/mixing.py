"""Mix the sources of a corpus to target weights, measured in words.

Every document gets a hash-random key.  Within its source, documents are taken
in key order, and prefix sums of their sizes cut the order at the source's
exact budget.  A source with a budget above its size is repeated in epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedsmith.llm.text import WORD, documents
from feedsmith.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
#: Ranges of the hash key; each is summed first, so no source's rows meet in one task.
KEY_RANGES = 4096
#: The place after a word; a text cut there falls into pieces of one word each.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source: ``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    words of the whole corpus.  No target exceeds ``max_epochs`` times its source; what is
    above goes to the other sources by weight, until none is above.  All targets are then
    ``min(max_epochs * source_size, level * weight)`` for one level.  A rising level reaches the
    caps in a known order; each count of capped sources gives a level, and any wrong
    count one that is too low, so the highest is right.

    The windows run over one row per source.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights)).cast("int") + 1)
    s = sizes.select(
        "source", "source_size", (F.col("source_size") * float(max_epochs)).alias("cap"), weight.alias("weight")
    )
    upto = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = upto.rowsBetween(W.unboundedPreceding, -1), upto.rowsBetween(0, W.unboundedFollowing)
    whole = W.orderBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = (
        F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    s = s.withColumn("level", level)
    target = F.least("cap", F.max("level").over(whole) * F.col("weight"))
    return s.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Words that the mix takes of every document: ``(doc_id, size, source_size, target, taken)``.

    ``size`` counts the document's words; a null text has none.  ``taken`` counts repeats: a
    document is taken whole in every full epoch of its source, and in the last epoch
    up to the budget, so the one document at the cut gives only its first words.
    The words taken of a source add up to its rounded target.  The order depends on the ids alone, so
    reruns agree.  Repeated rows each count; a null source is a source of its own.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit("mix"), F.col(id_col)).alias("key"),
        ).withColumn("key_range", F.pmod(F.shiftright("key", 20), F.lit(KEY_RANGES))),
        "document-sizes",
    )
    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs
    )
    earlier = W.partitionBy("source").orderBy("key_range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    plan = ranges.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    plan = plan.select(
        F.col("source").alias("s"), F.col("key_range").alias("r"), "range_start", "source_size", "target"
    )

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("key_range") == F.col("r")))
    within = W.partitionBy("source", "key_range").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least("size", budget - epochs * F.col("source_size") - start))
    return placed.select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken")
    )


def mixture_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed 5 : 2 : 1."""
    return mix(documents(spark, data_dir))


def emit_mix(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each document once per epoch that takes it, with a column ``epoch``.

    In the epoch that takes only a part, the text ends after the words taken.  Documents that the
    mix does not take are left out, as are those without words.  An input column
    named ``epoch`` is replaced.
    """
    t = taken.where("taken > 0").select(
        F.col("doc_id").alias("_taken_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken")
    ).dropDuplicates(["_taken_id"])
    rows = docs.drop("epoch").join(t, F.col(id_col).eqNullSafe(F.col("_taken_id")))
    rows = rows.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int")))
    )
    left = F.col("_taken") - (F.col("epoch") - 1) * F.col("_size")
    ended = F.split(F.col(text_col), WORD_END, -1)
    text = F.when(left >= F.col("_size"), F.col(text_col)).otherwise(
        F.array_join(F.slice(ended, 1, left.cast("int")), "")
    )
    return rows.withColumn(text_col, text).drop("_taken_id", "_size", "_taken")
