"""The listing mapping: keyed listing records plus review scores -> ten columns.

The mapping is one ordered list of ``(name, expression)`` pairs applied in a
single ``select``; Catalyst collapses it into one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions import columns as C
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import avg_review_score
from feedsmith.schemas import CONTRACT_SCHEMA, JOIN_KEY, NAME_LOCALES


def contract_mapping(
    key: str = JOIN_KEY,
    id_prefix: str = C.DEFAULT_ID_PREFIX,
    locales: Sequence[str] = NAME_LOCALES,
    currency_default: str = C.DEFAULT_CURRENCY,
    price_from_feed: bool = False,
    default_score: float | None = None,
) -> list[tuple[str, Column]]:
    """Ordered output columns of the standardized table.

    ``price_from_feed`` takes ``usd_price`` from the feed's ``price`` (0.0 when
    missing) instead of the constant 0.0.  ``default_score`` replaces a null
    ``review_score`` after the join, so the default never enters a mean.
    """
    name = C.property_name(locales)
    score = F.col("review_score")
    if default_score is not None:
        score = F.coalesce(score, F.lit(float(default_score)))
    price = C.usd_price(F.col("price") if price_from_feed else None)
    cols = [
        ("id", C.prefixed_id(key, id_prefix)),
        ("feed_provider_id", C.provider_id(key)),
        ("property_name", name),
        ("property_slug", C.slugify(name)),
        ("country_code", C.country_code()),
        ("currency", C.default_currency("currency", currency_default)),
        ("usd_price", price),
        ("star_rating", C.star_rating()),
        ("review_score", score.cast("double")),
        ("published", C.published()),
    ]
    return cols


def project_contract(joined: DataFrame, keep: Sequence[str] = (), **options) -> DataFrame:
    """Exactly the ten contract columns, in order and with contract types, then the feed columns named in ``keep``."""
    mapping = contract_mapping(**options)
    cols = [expr.cast(f.dataType).alias(name) for (name, expr), f in zip(mapping, CONTRACT_SCHEMA.fields)]
    return joined.select(*cols, *keep)


def left_enrich(keyed: DataFrame, scores: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Left equi-join of keyed listings to per-key scores.

    ``scores`` is unique per key, so the listing row count is unchanged.  No
    join hint: the score table grows with the review feed, so the strategy is
    left to the optimizer and to adaptive execution, which switches to a
    broadcast join only when the measured size of the score side is small.
    """
    return keyed.join(scores, on=key, how="left")


def standardize(
    listings: DataFrame,
    reviews: DataFrame,
    sort: bool = True,
    **options,
) -> DataFrame:
    """Listing and review feeds (with ``id``) -> the ten-column table.

    Steps: rename keys, drop listing rows with a null key, pool review scores
    per key, left-join, project the contract and sort by the text id.
    """
    keyed = drop_missing_keys(rename_key(listings))
    scores = avg_review_score(drop_missing_keys(rename_key(reviews)))
    out = project_contract(left_enrich(keyed, scores), **options)
    return sort_by_id(out) if sort else out


def sort_by_id(df: DataFrame) -> DataFrame:
    """Global ascending sort on the string id (code-point order)."""
    return df.orderBy(F.col("id").asc())


def numbered_by_id(df: DataFrame, col: str = "id") -> DataFrame:
    """``(pos, id)`` with pos the 1-based position in ascending id order.

    A window ordered over the whole table would pull every row into one task.
    Instead the ids are range-sorted across many tasks and each row is tagged
    with its task and its index in the task; that tagged result is
    checkpointed once, so the per-task row counts and the rows come from the
    same materialization (a recomputation could cut the ranges differently).
    The counts become offsets: one small row per task, a size bounded by the
    number of tasks, so they are broadcast back.
    """
    from pyspark.sql import Window

    from feedsmith.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = (
        df.select(F.col(col).alias("id"))
        .orderBy(F.col("id").asc())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna({"_before": 0})
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("long").alias("pos"),
        "id",
    )
