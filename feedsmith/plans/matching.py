"""Listings that belong together though their keys or names differ: similar names, merged duplicates, clean keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith import session
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import avg_review_score, review_totals, score_from_totals
from feedsmith.operators.standardize import left_enrich, project_contract, standardize
from feedsmith.plans.approximate import cluster_listings
from feedsmith.plans.refine import trim_white_space
from feedsmith.schemas import CONTRACT_COLUMNS, JOIN_KEY
from feedsmith.sources import tables

# Similar names -----------------------------------------------------------------------------------


def name_words(name: Column) -> Column:
    """The distinct words of a name in lower case, by code point: runs of letters, marks and numbers."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))))


def listings_by_name(standardized: DataFrame) -> DataFrame:
    """``(words, feed_provider_id)``: the distinct listings of every set of words, joined with spaces."""
    named = standardized.select(F.array_join(name_words(F.col("property_name")), " ").alias("words"), "feed_provider_id")
    return named.where("words <> ''").distinct()


def similar_names(by_name: DataFrame, fifths: int = 4) -> DataFrame:
    """Pairs of names that share at least ``fifths`` fifths of their words, with the listings of each."""
    names = by_name.groupBy("words").agg(F.count(F.lit(1)).alias("listings"))
    names = names.withColumn("w", F.split("words", " ")).withColumn("n", F.size("w"))
    # A name of n words can only resemble one with a word more or less if n / (n + 1) is similar enough.
    names = session.stored(names.where(F.col("n") * 5 >= fifths * (F.col("n") + 1)), "listing-names")
    # The most words of which a similar name lacks two at most.
    short = 14 // max(1, 5 - fifths)
    met = _short_names_met(names.where(F.col("n") <= short), fifths, short).unionByName(
        _long_names_met(names.where(F.col("n") * 5 >= fifths * (short + 1)), fifths, short)
    )
    shared = F.size(F.array_intersect(F.split("words_a", " "), F.split("words_b", " ")))
    counted = met.distinct().withColumn("shared", shared)
    counted = counted.withColumn("either", F.col("n_a") + F.col("n_b") - F.col("shared"))
    return counted.where(F.col("shared") * 5 >= fifths * F.col("either")).select(
        "words_a", "words_b", (F.col("shared") / F.col("either")).alias("similarity"), "listings_a", "listings_b"
    )


def _short_names_met(names: DataFrame, fifths: int, short: int) -> DataFrame:
    """Pairs of names of up to ``short`` words that are equal once each has lost its own few words.

    A name that loses p words and a name that loses q are similar if the c words left are enough: 5c is at least
    ``fifths`` times c + p + q.  Names meet on the words left, p and q, so only similar names are ever compared,
    however many names there are and however few words they are made of.
    """
    # Words i and j are left out; n stands for none.
    cut = names.withColumn("i", F.explode(F.sequence(F.lit(0), "n"))).withColumn("j", F.explode(F.sequence("i", "n")))
    cut = cut.where("i < j OR i = n").withColumn("p", (F.col("i") < F.col("n")).cast("int") + (F.col("j") < F.col("n")).cast("int"))
    cut = cut.withColumn("c", F.col("n") - F.col("p")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(2))))
    cut = cut.where((F.col("p") + F.col("q") > 0) & (F.col("c") + F.col("q") <= short))
    cut = cut.where(F.col("c") * 5 >= fifths * (F.col("c") + F.col("p") + F.col("q")))
    left = F.xxhash64(F.filter("w", lambda _, k: (k != F.col("i")) & (k != F.col("j"))))
    keyed = cut.select("words", "listings", "n", "p", "q", left.alias("left"))
    name = F.struct("words", "listings", "n")
    a = keyed.where("p <= q").select("left", "p", "q", name.alias("a"))
    b = keyed.where("p >= q").select("left", F.col("q").alias("p"), F.col("p").alias("q"), name.alias("b"))
    met = a.join(b, ["left", "p", "q"]).where("p < q OR a.words < b.words")
    first, last = F.least("a", "b"), F.greatest("a", "b")
    return met.select(*[v[c].alias(f"{c}_{s}") for s, v in (("a", first), ("b", last)) for c in ("words", "listings", "n")])


def _long_names_met(names: DataFrame, fifths: int, short: int) -> DataFrame:
    """Pairs of names that may be similar, one of them of more than ``short`` words.

    A set-similarity join with prefix filtering.  Words are ordered from rare to frequent.  Two similar names of n and
    m words share at least s(n) and s(m) words, s(n) being n times the least similarity, rounded up.  So they have two
    words in common among the first n - s(n) + 2 of the one and the first m - s(m) + 2 of the other, and only names that
    have such a pair of rare words in common are compared.  A frequent word alone never brings names together.
    """
    uses = names.select(F.explode("w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    ranked = names.select("words", "listings", "n", F.explode("w").alias("word")).join(uses, "word")
    ordered = ranked.groupBy("words", "listings", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("w"))
    first = F.slice(F.col("w.word"), F.lit(1), F.least("n", F.col("n") - F.ceil(F.col("n") * fifths / 5).cast("int") + 2))
    pairs = F.flatten(
        F.transform(first, lambda a, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda b: F.array_sort(F.array(a, b))))
    )
    keyed = ordered.select("words", "listings", "n", F.explode(pairs).alias("pair"))
    a, b = (keyed.select("pair", *[F.col(c).alias(f"{c}_{s}") for c in ("words", "listings", "n")]) for s in "ab")
    near = (F.least("n_a", "n_b") * 5 >= fifths * F.greatest("n_a", "n_b")) & (F.col("words_a") < F.col("words_b"))
    return a.join(b, (a["pair"] == b["pair"]) & near & (F.greatest("n_a", "n_b") > short)).drop("pair")


def similar_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that share at least 80% of their words; the listings of every name are stored beside the result."""
    path = session.work_path(spark, "similar_listing_names") + "/listings_by_name"
    listings, reviews = tables.listings(spark, data_dir), tables.reviews(spark, data_dir)
    listings_by_name(standardize(listings, reviews, sort=False)).write.parquet(path)
    return similar_names(spark.read.schema("words string, feed_provider_id string").parquet(path))


# One row per property ------------------------------------------------------------------------------


def merge_clusters(listings: DataFrame, reviews: DataFrame, clusters: DataFrame) -> DataFrame:
    """One standardized row per cluster of listing keys, from its newest record, scored by the reviews of all its keys.

    ``clusters`` holds ``(feed_provider_id, cluster_id)``, each key once.  Of records delivered at the same time, the one
    whose standardized columns come last is kept.
    """
    keys = clusters.select(F.col("feed_provider_id").alias(JOIN_KEY), "cluster_id")
    # Totals per key first: a key with very many reviews is one row when it meets its cluster.
    totals = review_totals(drop_missing_keys(rename_key(reviews))).join(keys, JOIN_KEY)
    pooled = totals.groupBy("cluster_id").agg(F.sum("scored").alias("scored"), F.sum("score_sum").alias("score_sum"))
    scores = pooled.select("cluster_id", score_from_totals().alias("pooled_score"))
    unscored = drop_missing_keys(rename_key(listings)).withColumn("review_score", F.lit(None).cast("double"))
    rows = project_contract(unscored, keep=("received_at",))
    columns = F.struct(*CONTRACT_COLUMNS)
    newest = rows.groupBy("feed_provider_id").agg(F.max(F.struct("received_at", columns.alias("row"))).alias("newest"))
    newest = newest.join(clusters.select("feed_provider_id", "cluster_id"), "feed_provider_id")
    kept = newest.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"), F.max("newest").alias("newest"))
    merged = kept.join(scores, "cluster_id", "left").select("cluster_id", "members", "newest.row.*", "pooled_score")
    return merged.withColumn("review_score", F.col("pooled_score")).drop("pooled_score")


def merge_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per property; ``published_ids`` in the work folder leads from every listing key to its published id."""
    root = session.work_path(spark, "merge_duplicate_listings")
    listings, reviews = tables.listings(spark, data_dir), tables.reviews(spark, data_dir)
    clusters = session.stored(cluster_listings(standardize(listings, reviews, sort=False)), "listing-clusters")
    merged = session.stored(merge_clusters(listings, reviews, clusters), "merged-listings")
    published = clusters.join(merged.select("cluster_id", F.col("id").alias("published_id")), "cluster_id")
    published.select("feed_provider_id", "published_id").write.parquet(f"{root}/published_ids")
    return merged


# Reviews by clean key ----------------------------------------------------------------------------------


def clean_key(key: Column) -> Column:
    """A listing key without outer white space, one leading ``L-``, and leading zeros that a digit follows."""
    return F.regexp_replace(F.regexp_replace(trim_white_space(key), r"\AL-", ""), r"\A0+(?=[0-9])", "")


def match_by_clean_key(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The standardized table, each listing scored by all reviews whose clean key equals its own."""
    cleaned = lambda rows: drop_missing_keys(rename_key(rows)).withColumn("clean", clean_key(F.col(JOIN_KEY)))
    scores = avg_review_score(cleaned(reviews), key="clean")
    return project_contract(left_enrich(cleaned(listings), scores, key="clean"))


def match_reviews_by_clean_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_by_clean_key(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))
