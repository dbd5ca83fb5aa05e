"""Analyses of the listing and review feeds and of the standardized table.

Each function takes DataFrames and returns a lazy DataFrame.  Grouped counts
rely on Spark's partial (map-side) aggregation, so skewed keys are reduced to
one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.functions import columns as C
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import explode_reviews, review_totals, score_from_totals
from feedsmith.schemas import JOIN_KEY, PROPERTY_FLAT_PATHS, nested


def keyed_listings(listings: DataFrame) -> DataFrame:
    return drop_missing_keys(rename_key(listings))


def project_nested_fields(listings: DataFrame) -> DataFrame:
    """Flat columns read from nested paths of the listing feed."""
    df = rename_key(listings)
    return df.select(
        JOIN_KEY,
        nested(("name", "en-us")).alias("name_en_us"),
        nested(C.CITY_PATH).alias("city"),
        nested(C.TRADER_COUNTRY_PATH).alias("trader_country"),
        nested(C.LOCATION_COUNTRY_PATH).alias("location_country"),
        nested(C.STARS_PATH).alias("stars"),
    )


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Every declared path of the listing feed as a flat column."""
    df = rename_key(listings)
    return df.select(
        JOIN_KEY,
        *[nested(path).alias(name) for name, path in PROPERTY_FLAT_PATHS],
        "received_at",
    )


def share_of_total(df: DataFrame, count_col: str, out: str) -> DataFrame:
    """Add ``count / sum(count)`` over a small grouped result."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, F.col(count_col) / total)


def country_partition_sizes(standardized: DataFrame) -> DataFrame:
    """Standardized rows per country code and their share of all rows.

    The window runs over the grouped result, one row per distinct code.
    """
    grouped = standardized.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(grouped, "rows", "share").select(
        "country_code", F.col("rows").cast("long"), F.col("share").cast("double")
    )


def review_score_by_country(standardized: DataFrame) -> DataFrame:
    return standardized.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("review_score").alias("scored_rows"),
        F.avg("review_score").alias("avg_review_score"),
    ).select(
        "country_code",
        "rows",
        "scored_rows",
        (F.col("rows") - F.col("scored_rows")).alias("unscored_rows"),
        "avg_review_score",
    )


def top_reviewed_listings(reviews: DataFrame, top: int = 100) -> DataFrame:
    """Ids ranked by number of scored reviews, ties at the cut kept.

    The cut value is the ``top``-th largest count, found with a bounded
    top-k (each task keeps ``top`` rows).  Every id at or above it is kept;
    however many ids tie at the cut, no window runs over them.  A rank is
    one plus the number of kept ids with a larger count, taken from the
    distinct counts of the kept ids: at most ``top`` values, so that small
    table is broadcast.
    """
    totals = review_totals(drop_missing_keys(rename_key(reviews))).where(F.col("scored") > 0)
    totals = totals.select(JOIN_KEY, "scored", score_from_totals().alias("review_score"))
    spark = reviews.sparkSession
    kept = spark.sql(
        """
        SELECT t.* FROM {t} t
        WHERE t.scored >= (SELECT coalesce(min(scored), 0) FROM
                           (SELECT scored FROM {t} ORDER BY scored DESC LIMIT {k}))
        """,
        t=totals,
        k=int(top),
    )
    levels = kept.groupBy("scored").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.col("scored").desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = levels.select("scored", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), "scored").select(JOIN_KEY, "scored", "review_score", "rank")


def review_elements(reviews: DataFrame) -> DataFrame:
    """One row per review element (records without elements give none)."""
    df = rename_key(reviews)
    return df.select(JOIN_KEY, F.explode("reviews").alias("r"), "received_at").select(
        JOIN_KEY, F.col("r.score").alias("score"), F.col("r.posted_at").alias("posted_at"), "received_at"
    )


def daily_review_volume(reviews: DataFrame) -> DataFrame:
    return review_elements(reviews).groupBy(C.utc_day("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"),
    )


def listing_price_stats(listings: DataFrame) -> DataFrame:
    keyed = keyed_listings(listings)
    return keyed.groupBy(
        C.country_code().alias("country_code"), C.default_currency().alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def dropped_row_count(listings: DataFrame) -> DataFrame:
    return listings.agg(F.count_if(F.col("id").isNull()).cast("long").alias("dropped_rows_missing_source_id"))


_NULL_PROFILE_PATHS = (
    ("id", ("id",)),
    ("name.en-us", ("name", "en-us")),
    ("name.de", ("name", "de")),
    ("name.fr", ("name", "fr")),
    ("name.es", ("name", "es")),
    ("description.trader.address.city", C.CITY_PATH),
    ("description.trader.address.country", C.TRADER_COUNTRY_PATH),
    ("location.country", C.LOCATION_COUNTRY_PATH),
    ("currency", ("currency",)),
    ("rating.stars", C.STARS_PATH),
    ("price", ("price",)),
)


def _profile(df: DataFrame, feed: str, paths) -> DataFrame:
    """One pass over ``df``: per path, null and empty counts, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (_, (col, empty)) in enumerate(paths):
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(empty).alias(f"e{i}"))
    agg = df.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("path"), F.col(f"n{i}").alias("null_rows"), F.col(f"e{i}").alias("empty_rows"))
        for i, (name, _) in enumerate(paths)
    ]
    return agg.select(F.col("rows"), F.posexplode(F.array(*entries)).alias("i", "p")).select(
        F.lit(feed).alias("feed"),
        "p.path",
        F.col("rows").cast("long"),
        F.col("p.null_rows").cast("long").alias("null_rows"),
        F.col("p.empty_rows").cast("long").alias("empty_rows"),
    )


def feed_null_profile(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Null and empty counts per field path of both feeds."""
    lpaths = []
    for name, path in _NULL_PROFILE_PATHS:
        col = nested(path)
        empty = col == F.lit("") if name not in ("rating.stars", "price") else F.lit(False)
        lpaths.append((name, (col, F.coalesce(empty, F.lit(False)))))
    rpaths = [
        ("id", (F.col("id"), F.coalesce(F.col("id") == F.lit(""), F.lit(False)))),
        ("reviews", (F.col("reviews"), F.coalesce(F.size("reviews") == 0, F.lit(False)))),
    ]
    return _profile(listings, "listings", lpaths).unionByName(_profile(reviews, "reviews", rpaths))


def _repeats(df: DataFrame, source: str) -> DataFrame:
    """Rows, distinct rows and repeats; nulls equal, arrays element by element."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def exact_repeated_records(listings: DataFrame, reviews: DataFrame, feed_lines: DataFrame) -> DataFrame:
    lines = feed_lines.where(F.col("body").isNotNull()).select("feed", "body")
    return (
        _repeats(listings, "listings")
        .unionByName(_repeats(reviews, "reviews"))
        .unionByName(_repeats(lines, "feed_lines"))
    )


def duplicate_listing_keys(listings: DataFrame) -> DataFrame:
    """Ids delivered more than once, with the number of distinct versions.

    Two aggregation levels: distinct rows per id first, then per id.  Both
    are partial aggregations, so repeated deliveries of one hot id are folded
    inside each task.
    """
    keyed = listings.where(F.col("id").isNotNull())
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(F.col("id").alias(JOIN_KEY))
        .agg(
            F.sum("_n").alias("records"),
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("records") > 1)
        .select(
            JOIN_KEY,
            F.col("records").cast("long"),
            F.col("versions").cast("long"),
            "first_received_at",
            "last_received_at",
        )
    )


def orphan_review_keys(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review keys with no listing row of the same exact id (anti join)."""
    totals = review_totals(drop_missing_keys(rename_key(reviews)))
    listing_keys = keyed_listings(listings).select(JOIN_KEY).distinct()
    return totals.join(listing_keys, JOIN_KEY, "left_anti").select(
        JOIN_KEY, F.col("records").cast("long"), F.col("scored").cast("long")
    )


def listings_without_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    keyed = keyed_listings(listings).groupBy(JOIN_KEY).agg(F.count(F.lit(1)).alias("records"))
    # Distinct first: a key holding a large share of the review records is
    # folded inside each task instead of filling one partition of the join.
    review_keys = drop_missing_keys(rename_key(reviews)).select(JOIN_KEY).distinct()
    return keyed.join(review_keys, JOIN_KEY, "left_anti").select(JOIN_KEY, F.col("records").cast("long"))


def slug_collisions(standardized: DataFrame) -> DataFrame:
    slugs = standardized.where(F.col("property_slug").isNotNull() & (F.col("property_slug") != ""))
    return (
        slugs.groupBy("property_slug")
        .agg(
            F.count_distinct("feed_provider_id").alias("listing_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("listing_ids") >= 2)
        .select("property_slug", F.col("listing_ids").cast("long"), F.col("rows").cast("long"))
    )


def empty_slug_listings(standardized: DataFrame) -> DataFrame:
    return standardized.where(F.col("property_slug") == "").select(
        "feed_provider_id", "property_name", "country_code"
    )


def currency_values(listings: DataFrame, default: str = C.DEFAULT_CURRENCY) -> DataFrame:
    return listings.groupBy("currency").agg(F.count(F.lit(1)).alias("rows")).select(
        "currency", F.col("rows").cast("long"), C.default_currency("currency", default).alias("output_currency")
    )


def rating_range_violations(
    listings: DataFrame,
    reviews: DataFrame,
    stars_range: tuple[float, float] = (0.0, 5.0),
    score_range: tuple[float, float] = (0.0, 10.0),
) -> DataFrame:
    stars = rename_key(listings).select(
        F.lit("stars").alias("kind"), JOIN_KEY, nested(C.STARS_PATH).alias("value")
    )
    stars = stars.where(F.col("value").isNotNull() & ~F.col("value").between(*stars_range))
    scores = review_elements(reviews).select(F.lit("score").alias("kind"), JOIN_KEY, F.col("score").alias("value"))
    scores = scores.where(F.col("value").isNotNull() & ~F.col("value").between(*score_range))
    return stars.unionByName(scores).groupBy("kind", JOIN_KEY, "value").agg(F.count(F.lit(1)).alias("rows"))


def late_reviews(reviews: DataFrame, allowed_days: int = 14) -> DataFrame:
    """Review elements posted more than ``allowed_days`` before delivery."""
    lag = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return (
        review_elements(reviews)
        .where(F.col("posted_at").isNotNull() & (lag > F.lit(allowed_days * 86_400_000_000)))
        .select(
            JOIN_KEY,
            "score",
            "posted_at",
            "received_at",
            F.floor(lag / F.lit(3_600_000_000)).cast("long").alias("lag_hours"),
        )
    )


def review_delivery_lag(reviews: DataFrame, allowed_days: int = 14, accuracy: int = 10_000) -> DataFrame:
    """Per UTC delivery day: how long the delivered reviews took to arrive.

    Over review elements with a posting time, repeated records counted each
    time: elements delivered that day, those later than ``allowed_days``,
    their share, the mean lag in hours and an approximate median of the lag
    in whole hours.  One partial aggregate per task and day, so the cost
    does not depend on how the days are skewed.
    """
    lag_micros = F.unix_micros("received_at") - F.unix_micros("posted_at")
    elements = review_elements(reviews).where(F.col("posted_at").isNotNull())
    elements = elements.select(
        C.utc_day("received_at").alias("delivery_day"),
        (lag_micros / F.lit(3_600_000_000)).alias("lag_hours"),
        (lag_micros > F.lit(allowed_days * 86_400_000_000)).alias("late"),
    )
    return elements.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("late").alias("late"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.percentile_approx(F.floor("lag_hours"), 0.5, accuracy).alias("p50_lag_hours"),
    ).select(
        "delivery_day",
        F.col("reviews").cast("long"),
        F.col("late").cast("long"),
        (F.col("late") / F.col("reviews")).alias("late_share"),
        "avg_lag_hours",
        F.col("p50_lag_hours").cast("long"),
    )


def explode_review_records(reviews: DataFrame) -> DataFrame:
    return explode_reviews(rename_key(reviews))


def feed_delivery_lag(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed file: its lines, the newest of them, and how long after that its first complete copy landed."""
    newest = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("newest_received_at")
    )
    landed = files.groupBy("file_name").agg(F.min("stored_at").alias("landed_at"))
    lag = (F.unix_micros("landed_at") - F.unix_micros("newest_received_at")) / 1e6
    return newest.join(landed, "file_name", "left").withColumn("lag_seconds", lag)


def version_history(listings: DataFrame) -> DataFrame:
    """Versions of every keyed listing: a new one starts where a tracked value differs from the record before.

    Of records delivered at the same time, the one with the greatest tracked values counts.
    """
    tracked = {
        "property_name": C.property_name(),
        "country_code": C.country_code(),
        "currency": C.default_currency(),
        "star_rating": C.star_rating(),
        "price": F.col("price"),
    }
    values = F.struct(*(c.alias(n) for n, c in tracked.items()))
    records = keyed_listings(listings).groupBy(JOIN_KEY, "received_at").agg(F.max(values).alias("v"))
    in_order = Window.partitionBy(JOIN_KEY).orderBy("received_at")
    starts = records.withColumn("before", F.lag("v").over(in_order)).where(~F.col("v").eqNullSafe(F.col("before")))
    return starts.select(
        JOIN_KEY,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        "v.*",
    )


def rolling_scores(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per key and posting day with scores: scores and their mean over that day and the ``days - 1`` before it."""
    elements = drop_missing_keys(rename_key(reviews)).select(JOIN_KEY, F.explode("reviews").alias("r"))
    scored = elements.where("r.score IS NOT NULL AND r.posted_at IS NOT NULL")
    daily = scored.groupBy(JOIN_KEY, C.utc_day("r.posted_at").alias("day")).agg(
        F.count("r.score").alias("n"), F.sum("r.score").alias("total")
    )
    recent = Window.partitionBy(JOIN_KEY).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select(
        JOIN_KEY,
        "day",
        F.sum("n").over(recent).alias("scored"),
        (F.sum("total").over(recent) / F.sum("n").over(recent)).alias("review_score"),
    )
