"""Review-feed operators: explode, per-key totals and the pooled mean score.

The pooled mean is computed from per-key totals (number of non-null scores and
their sum) rather than from per-record means.  Spark aggregates these totals
partially inside each map task before the shuffle, so a key that holds a
large share of all review records still sends one row per task, not one row
per review, to its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.schemas import JOIN_KEY


def explode_reviews(reviews: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """One row per review element; a null or empty array gives one null row."""
    return reviews.select(
        F.col(key),
        F.explode_outer("reviews").alias("review"),
        F.col("received_at"),
    ).select(
        key,
        F.col("review.score").alias("score"),
        F.col("review.posted_at").alias("posted_at"),
        "received_at",
    )


def review_totals(reviews: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Per key: review records, non-null scores and their sum.

    ``records`` counts feed rows (repeated rows count each time): every
    record yields its first element at position 0, or one null-position row
    when its array is null or empty.  ``score_sum`` is null when the key has
    no score, as an SQL sum of no values.  The explode stays inside the
    generated code of the partial aggregation.
    """
    exploded = reviews.select(F.col(key), F.posexplode_outer("reviews").alias("pos", "r"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy(key).agg(
        F.count_if(first).alias("records"),
        F.count("r.score").alias("scored"),
        F.sum("r.score").alias("score_sum"),
    )


def score_from_totals(scored: str = "scored", score_sum: str = "score_sum"):
    """Pooled mean from totals; null when no score was seen."""
    return F.when(F.col(scored) > 0, F.col(score_sum) / F.col(scored))


def avg_review_score(reviews: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Pooled mean of all non-null scores per key; null keys form one group."""
    return review_totals(reviews, key).select(
        key, score_from_totals().alias("review_score")
    )
