"""Sketch-based summaries, duplicate-listing clusters and country imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.functions import columns as C
from feedsmith.operators.components import connected_components
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.standardize import standardize
from feedsmith.plans.listings import review_elements
from feedsmith.schemas import JOIN_KEY, NAME_LOCALES, nested
from feedsmith.sources import tables


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(tables.listings(spark, data_dir), tables.reviews(spark, data_dir), sort=False)


# Sketches ---------------------------------------------------------------------------


def distinct_listings_by_country(standardized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing keys per country code.

    Each task builds one small sketch per group and only sketches are
    shuffled, so the cost does not grow with the number of keys per group.
    """
    return standardized.groupBy("country_code").agg(
        F.approx_count_distinct("feed_provider_id", rsd).cast("double").alias("distinct_listings")
    )


def approx_distinct_listings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_listings_by_country(_standardized(spark, data_dir))


def review_score_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC posting day: exact count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy``) and returns values that occur in the data.
    """
    scored = review_elements(reviews).where(F.col("score").isNotNull() & F.col("posted_at").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return scored.groupBy(C.utc_day("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("day", F.col("n").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_review_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_score_quantiles(tables.reviews(spark, data_dir))


def hot_review_keys(reviews: DataFrame, threshold: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Keys holding at least ``threshold`` of all keyed review records.

    One pass with a frequent-items sketch: each task tracks at most ``tracked`` keys, whatever the number
    of keys, and a count is off by at most about 1.4 / ``tracked`` of all records.
    """
    keyed = drop_missing_keys(rename_key(reviews))
    top = F.expr(f"approx_top_k({JOIN_KEY}, {int(1 / threshold) + 1}, {tracked})")
    found = keyed.agg(top.alias("top"), F.count(F.lit(1)).cast("double").alias("n")).select("n", F.inline("top"))
    share = F.col("count") / F.col("n")
    return found.where(share >= threshold).select(F.col("item").alias(JOIN_KEY), share.alias("est_share"))


def approx_hot_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_review_keys(tables.reviews(spark, data_dir))


# Duplicate-listing clusters ------------------------------------------------------------


def cluster_listings(standardized: DataFrame) -> DataFrame:
    """Cluster listing keys that share a non-empty slug and country code."""
    linked = standardized.where(
        F.col("property_slug").isNotNull()
        & (F.col("property_slug") != "")
        & F.col("country_code").isNotNull()
        & (F.col("country_code") != "")
    ).select(F.col("feed_provider_id").alias("node"), F.struct("property_slug", "country_code").alias("grp"))
    # A group is linked as a star around its least member, so no pairs are made.
    centre = linked.groupBy("grp").agg(F.min("node").alias("centre"))
    labels = connected_components(linked.join(centre, "grp"), "node", "centre").withColumnRenamed("component", "label")
    nodes = standardized.select(F.col("feed_provider_id").alias("node")).distinct()
    assigned = nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("cluster_id")
    )
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select(
        F.col("node").alias("feed_provider_id"), "cluster_id", F.col("cluster_size").cast("long")
    )


def cluster_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_listings(_standardized(spark, data_dir))


# Country imputation -----------------------------------------------------------------------

# Weight of each kind of evidence in the vote for a country.
FEATURE_WEIGHTS = {"city": 3.0, "currency": 1.0, "locale": 0.5}

# Pseudo-count that pulls a rarely seen value's country shares toward the
# overall shares, so a city seen twice does not outvote everything else.
SHRINKAGE = 20.0


def _features(keyed: DataFrame) -> DataFrame:
    """``(source_id, country, feature, value)`` rows of keyed listing records.

    Country labels are trimmed and upper-cased.
    """
    city = F.lower(F.trim(nested(C.CITY_PATH)))
    currency = F.upper(F.trim(F.col("currency")))
    locales = F.array(
        *[F.when(nested(("name", loc)).isNotNull(), F.lit(loc)) for loc in NAME_LOCALES]
    )
    base = keyed.select(
        JOIN_KEY,
        F.upper(F.trim(C.country_code())).alias("country"),
        F.array(
            F.struct(F.lit("city").alias("feature"), city.alias("value")),
            F.struct(F.lit("currency").alias("feature"), currency.alias("value")),
        ).alias("f1"),
        F.transform(
            F.array_compact(locales), lambda x: F.struct(F.lit("locale").alias("feature"), x.alias("value"))
        ).alias("f2"),
    )
    return base.select(JOIN_KEY, "country", F.explode(F.concat("f1", "f2")).alias("f")).select(
        JOIN_KEY, "country", "f.feature", "f.value"
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))


def country_model(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts learned from rows whose country is known.

    Returns ``(counts, shares)``: per (feature, value, country) the count and
    the value's total, and each country's share of all known rows.
    """
    known = features.where(F.col("country").isNotNull() & (F.col("country") != ""))
    per_country = known.groupBy("feature", "value", "country").agg(F.count(F.lit(1)).alias("n"))
    per_value = known.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("total"))
    counts = per_country.join(per_value, ["feature", "value"])
    rows = known.select(JOIN_KEY, "country").distinct().groupBy("country").agg(F.count(F.lit(1)).alias("c"))
    shares = rows.select("country", (F.col("c") / F.sum("c").over(Window.partitionBy())).alias("share"))
    return counts, shares


def predict_countries(features: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Most likely country per key from its feature values.

    Each feature value gives a shrunken estimate
    ``p(c) = (n(value, c) + m * share(c)) / (n(value) + m)``, and a key's score
    for ``c`` is the weighted sum over its values.  That sum splits into
    ``share(c) * K`` (K depends on the key only) plus the counted part, so a
    country never seen with any of the key's values scores at most as high as
    the most common country.  Only countries seen with a value, and the most
    common one, are therefore scored: keys are never paired with every
    country.
    """
    counts, shares = model
    m = F.lit(SHRINKAGE)
    weights = F.create_map(*[x for k, w in FEATURE_WEIGHTS.items() for x in (F.lit(k), F.lit(w))])
    w = weights[F.col("feature")]
    values = features.select(JOIN_KEY, "feature", "value").distinct()
    totals = counts.select("feature", "value", "total").distinct()
    k = (
        values.join(totals, ["feature", "value"], "left")
        .groupBy(JOIN_KEY)
        .agg(F.sum(w * m / (F.coalesce(F.col("total"), F.lit(0)) + m)).alias("k"))
    )
    counted = (
        values.join(counts, ["feature", "value"])
        .groupBy(JOIN_KEY, "country")
        .agg(F.sum(w * F.col("n") / (F.col("total") + m)).alias("counted"), F.collect_set("feature").alias("evidence"))
    )
    spark = features.sparkSession
    fallback = spark.sql(
        """
        SELECT k.source_id, (SELECT country FROM {s} ORDER BY share DESC, country LIMIT 1) AS country,
               CAST(0.0 AS DOUBLE) AS counted, CAST(array() AS ARRAY<STRING>) AS evidence
        FROM {k} k
        """,
        s=shares,
        k=k,
    )
    candidates = counted.unionByName(fallback).groupBy(JOIN_KEY, "country").agg(
        F.sum("counted").alias("counted"), F.flatten(F.collect_list("evidence")).alias("evidence")
    )
    scored = candidates.join(shares, "country").join(k, JOIN_KEY).select(
        JOIN_KEY, "country", "evidence", (F.col("share") * F.col("k") + F.col("counted")).alias("score")
    )
    return scored.groupBy(JOIN_KEY).agg(
        F.max_by(F.struct("country", "score", "evidence"), F.struct("score", F.col("country"))).alias("best"),
        F.sum("score").alias("all_scores"),
    ).select(
        JOIN_KEY,
        F.col("best.country").alias("predicted_country"),
        (F.col("best.score") / F.col("all_scores")).alias("confidence"),
        F.array_sort(F.array_distinct(F.col("best.evidence"))).alias("evidence"),
    )


def impute_countries(listings: DataFrame) -> DataFrame:
    """Predicted country for keyed listings whose resolved country code is null.

    One row per such listing key: the number of its records, the predicted
    code (null when none of its city, currency or locales was ever seen with a
    known country), the share of the vote it won and the evidence used.
    """
    keyed = drop_missing_keys(rename_key(listings))
    features = _features(keyed)
    model = country_model(features)
    missing = keyed.where(C.country_code().isNull()).groupBy(JOIN_KEY).agg(F.count(F.lit(1)).alias("rows"))
    targets = features.join(missing.select(JOIN_KEY), JOIN_KEY, "left_semi")
    # Keys with the same features get the same answer, so each combination is scored once.
    combined = targets.groupBy(JOIN_KEY).agg(
        F.array_sort(F.collect_set(F.struct("feature", "value"))).alias("features")
    )
    combined = combined.withColumn("combination", F.sha2(F.to_json("features"), 256))
    distinct = combined.groupBy("combination").agg(F.min("features").alias("features"))
    predicted = predict_countries(distinct.select(F.col("combination").alias(JOIN_KEY), F.inline("features")), model)
    predicted = combined.select(JOIN_KEY, "combination").join(
        predicted.withColumnRenamed(JOIN_KEY, "combination"), "combination"
    )
    return missing.join(predicted, JOIN_KEY, "left").select(
        F.col(JOIN_KEY).alias("feed_provider_id"),
        F.col("rows").cast("long"),
        "predicted_country",
        "confidence",
        F.coalesce(F.col("evidence"), F.array().cast("array<string>")).alias("evidence"),
    )


def holdout_accuracy(listings: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Accuracy of the country vote on keys whose known country is hidden.

    Keys are split by a hash of the key, so the split is stable across runs.
    Returns one row: held-out keys, keys predicted, correct predictions, and
    the accuracy of always guessing the most common country, for comparison.
    """
    keyed = drop_missing_keys(rename_key(listings))
    features = _features(keyed)
    held = (F.abs(F.xxhash64(F.col(JOIN_KEY))) % 100) < holdout_percent
    known = features.where(F.col("country").isNotNull() & (F.col("country") != ""))
    train, test = known.where(~held), known.where(held)
    truth = test.groupBy(JOIN_KEY).agg(F.max_by("country", "country").alias("truth"))
    predicted = predict_countries(test, country_model(train))
    scored = truth.join(predicted, JOIN_KEY, "left")
    counts = train.groupBy("country").agg(F.count_distinct(JOIN_KEY).alias("n"))
    return listings.sparkSession.sql(
        """
        SELECT count(*) AS held_out,
               count(predicted_country) AS predicted,
               count_if(predicted_country = truth) AS correct,
               count_if(truth = (SELECT country FROM {c} ORDER BY n DESC, country LIMIT 1)) AS majority_correct
        FROM {s}
        """,
        s=scored,
        c=counts,
    )


def impute_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_countries(tables.listings(spark, data_dir))
