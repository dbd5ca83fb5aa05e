"""What guests thought of each version of a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith import session
from feedsmith.functions import columns as C
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import score_from_totals
from feedsmith.plans.listings import version_history
from feedsmith.schemas import JOIN_KEY
from feedsmith.sources import tables


def scores_by_version(versions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every version of a listing with the reviews posted while it held, and the mean of the version before it.

    ``versions`` holds ``(source_id, valid_from)``, one row per listing and start, and is read twice; a version holds until
    the next one starts.  Reviews are first added up per listing and day, or from the version on that began earlier that
    day.  So a listing with very many reviews is put in order by days and versions only.
    """
    starts = versions.groupBy(JOIN_KEY, C.utc_day("valid_from").alias("day")).agg(F.collect_set("valid_from").alias("starts"))
    elements = drop_missing_keys(rename_key(reviews)).select(JOIN_KEY, F.inline("reviews"))
    scored = elements.where("posted_at IS NOT NULL AND score IS NOT NULL").withColumn("day", C.utc_day("posted_at"))
    begun = F.array_max(F.filter("starts", lambda s: s <= F.col("posted_at")))
    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400)
    totals = scored.join(starts, [JOIN_KEY, "day"], "left").groupBy(JOIN_KEY, F.coalesce(begun, midnight).alias("at")).agg(
        F.count("score").alias("scored"), F.sum("score").alias("score_sum")
    )
    none = lambda kind: F.lit(None).cast(kind)
    marks = versions.select(
        JOIN_KEY, F.col("valid_from").alias("at"), none("long").alias("scored"), none("double").alias("score_sum")
    )
    # Only versions come without totals.  Totals and the version that begins at the same moment are peers, so the
    # range takes that version in.
    until = Window.partitionBy(JOIN_KEY).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.max(F.when(F.col("scored").isNull(), F.col("at"))).over(until)
    placed = marks.unionByName(totals).select(JOIN_KEY, held.alias("valid_from"), "scored", "score_sum")
    # Totals from before the first version belong to none.
    found = placed.where("valid_from IS NOT NULL OR scored IS NULL").groupBy(JOIN_KEY, "valid_from").agg(
        F.coalesce(F.sum("scored"), F.lit(0)).cast("long").alias("scored"), F.sum("score_sum").alias("score_sum")
    )
    means = found.select(JOIN_KEY, "valid_from", "scored", score_from_totals().alias("review_score"))
    in_order = Window.partitionBy(JOIN_KEY).orderBy("valid_from")
    return means.select(
        *(JOIN_KEY, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "scored", "review_score"),
        F.lag("review_score").over(in_order).alias("previous_score"),
    )


def review_score_by_listing_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a new name, price, country, currency or star rating was followed by better reviews."""
    versions = session.stored(version_history(tables.listings(spark, data_dir)), "listing-versions")
    return scores_by_version(versions, tables.reviews(spark, data_dir))
