"""Named queries over a data folder, one function ``(spark, data_dir)`` each.

A data folder holds the landed tables as ``<name>.parquet``.  Every function
reads the tables it needs with their declared schemas and returns a lazy
DataFrame; jobs that publish or land data write below the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.functions import columns as C
from feedsmith.operators import payloads as P
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import avg_review_score as _avg_review_score
from feedsmith.operators.standardize import (
    left_enrich,
    numbered_by_id,
    standardize,
)
from feedsmith.plans import audit
from feedsmith.plans import listings as L
from feedsmith.schemas import JOIN_KEY
from feedsmith.session import stored
from feedsmith.sources import tables


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.listings(spark, data_dir), tables.reviews(spark, data_dir)


def _standardized(spark: SparkSession, data_dir: str, sort: bool = False, **options) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return standardize(listings, reviews, sort=sort, **options)


# Standardized table and its options ------------------------------------------------


def standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-column standardized listing table, sorted by id."""
    return _standardized(spark, data_dir, sort=True)


def project_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten contract columns from keyed listings and their review scores."""
    return _standardized(spark, data_dir, sort=False)


def default_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows with a missing review score defaulted to 0.0 after the join."""
    return _standardized(spark, data_dir, sort=True, default_score=0.0)


def default_usd_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows with usd_price taken from the feed price, else 0.0."""
    return _standardized(spark, data_dir, sort=True, price_from_feed=True)


def sort_by_string_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each standardized row in text order of its id."""
    return numbered_by_id(_standardized(spark, data_dir))


# Single steps of the mapping ------------------------------------------------------


def rename_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing feed with ``id`` renamed to ``source_id``."""
    return rename_key(tables.listings(spark, data_dir))


def drop_missing_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose id is not null, all columns unchanged."""
    return tables.listings(spark, data_dir).where(F.col("id").isNotNull())


def project_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.project_nested_fields(tables.listings(spark, data_dir))


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.keyed_listings(tables.listings(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select(JOIN_KEY, C.usd_price().alias("usd_price"), C.published().alias("published"))


def prefixed_id(spark: SparkSession, data_dir: str, prefix: str = C.DEFAULT_ID_PREFIX) -> DataFrame:
    return _keyed(spark, data_dir).select(JOIN_KEY, C.prefixed_id(JOIN_KEY, prefix).alias("id"))


def provider_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select(JOIN_KEY, C.provider_id(JOIN_KEY).alias("feed_provider_id"))


def locale_name_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_key(tables.listings(spark, data_dir)).select(JOIN_KEY, C.locale_name().alias("name"))


def compose_property_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_key(tables.listings(spark, data_dir)).select(JOIN_KEY, C.property_name().alias("property_name"))


def slugify_name(spark: SparkSession, data_dir: str) -> DataFrame:
    named = _keyed(spark, data_dir).select(JOIN_KEY, C.property_name().alias("property_name"))
    return named.select(JOIN_KEY, "property_name", C.slugify(F.col("property_name")).alias("property_slug"))


def resolve_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select(JOIN_KEY, C.country_code().alias("country_code"))


def default_currency(spark: SparkSession, data_dir: str, default: str = C.DEFAULT_CURRENCY) -> DataFrame:
    return _keyed(spark, data_dir).select(JOIN_KEY, C.default_currency("currency", default).alias("currency"))


def default_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select(JOIN_KEY, C.star_rating().alias("star_rating"))


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.explode_review_records(tables.reviews(spark, data_dir))


def avg_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _avg_review_score(rename_key(tables.reviews(spark, data_dir)))


def left_enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    scores = _avg_review_score(drop_missing_keys(rename_key(reviews)))
    keyed = L.keyed_listings(listings).select(JOIN_KEY, "received_at")
    return left_enrich(keyed, scores).select(JOIN_KEY, "received_at", "review_score")


# Run audit -------------------------------------------------------------------------


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return audit.stage_counts(listings, reviews).select(*audit.COUNT_COLUMNS[:4])


def dropped_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dropped_row_count(tables.listings(spark, data_dir))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return audit.schema_contract_check(listings, reviews)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return audit.run_summary(
        listings,
        reviews,
        tables.table_path(data_dir, "listings"),
        tables.table_path(data_dir, "reviews"),
    )


def validation_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.report_lines(run_summary(spark, data_dir))


# Feed and output analyses -----------------------------------------------------------


def country_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.country_partition_sizes(_standardized(spark, data_dir))


def review_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.review_score_by_country(_standardized(spark, data_dir))


def top_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.top_reviewed_listings(tables.reviews(spark, data_dir))


def daily_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_review_volume(tables.reviews(spark, data_dir))


def review_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: reviews delivered, late ones, and the lag behind posting."""
    return L.review_delivery_lag(tables.reviews(spark, data_dir))


def listing_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.listing_price_stats(tables.listings(spark, data_dir))


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return L.feed_null_profile(listings, reviews)


def exact_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return L.exact_repeated_records(listings, reviews, tables.feed_lines(spark, data_dir))


def duplicate_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_listing_keys(tables.listings(spark, data_dir))


def orphan_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return L.orphan_review_keys(listings, reviews)


def listings_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return L.listings_without_reviews(listings, reviews)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.slug_collisions(_standardized(spark, data_dir))


def empty_slug_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.empty_slug_listings(_standardized(spark, data_dir))


def currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.currency_values(tables.listings(spark, data_dir))


def rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, reviews = _feeds(spark, data_dir)
    return L.rating_range_violations(listings, reviews)


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.late_reviews(tables.reviews(spark, data_dir))


# API responses ---------------------------------------------------------------------


def _parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = tables.api_responses(spark, data_dir)
    return P.parse_bodies(P.with_list_field(responses, tables.endpoints(spark, data_dir)))


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile(_parsed_responses(spark, data_dir))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.preview(_parsed_responses(spark, data_dir))


def unnest_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.unnest(_parsed_responses(spark, data_dir)).select("response_id", "pos", "id", "title", "brand", "price")


def product_catalogue_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    records = P.unnest(_parsed_responses(spark, data_dir), extra=("fetched_at",))
    return P.latest_catalogue(records)


def product_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue = product_catalogue_latest(spark, data_dir)
    return catalogue.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def endpoint_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per endpoint; endpoints without requests get zeros."""
    responses = tables.api_responses(spark, data_dir).withColumn("reason", P.json_object_check("body")["reason"])
    reason = F.col("reason")
    two_xx = F.col("status").between(200, 299)
    per_endpoint = responses.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(two_xx & reason.isNull()).alias("ok"),
        F.count_if(two_xx & reason.isNotNull()).alias("bad_body"),
        F.count_if(F.col("status").isNotNull() & ~two_xx).alias("http_errors"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
    )
    endpoints = tables.endpoints(spark, data_dir).select("endpoint_id", "name")
    counts = ("requests", "ok", "bad_body", "http_errors", "timeouts")
    return endpoints.join(per_endpoint, "endpoint_id", "left").select(
        "endpoint_id", "name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = P.usable(_parsed_responses(spark, data_dir))
    ids = F.transform("records", lambda e: P.record_fields(e)["id"])
    rows = parsed.select("endpoint_id", P.declared_total().alias("total"), F.explode_outer(ids).alias("id"))
    found = rows.groupBy("endpoint_id").agg(
        F.max("total").alias("declared_total"), F.count_distinct("id").alias("distinct_ids")
    )
    share = F.when(F.col("declared_total") > 0, F.col("distinct_ids") / F.col("declared_total"))
    return found.select("endpoint_id", "declared_total", "distinct_ids", share.alias("coverage"))


def first_record_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed_responses(spark, data_dir)
    profiled = parsed.where(F.col("body_reason").isNull()).select(
        "endpoint_id", "fetched_at", P.first_record_keys().alias("products_keys")
    )
    return profiled.groupBy("endpoint_id", "products_keys").agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_fetched_at")
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of a product over repeated fetches."""
    return P.price_changes(P.unnest(_parsed_responses(spark, data_dir), ("fetched_at",)))


def plan_catalogue_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue pages that no usable response covers yet, with how often they were tried."""
    return P.missing_pages(stored(P.fetched_pages(_parsed_responses(spark, data_dir)), "fetched-pages"))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between the newest line of every feed file and the landing of its first complete copy."""
    return L.feed_delivery_lag(tables.feed_lines(spark, data_dir), tables.feed_files(spark, data_dir))


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, country, currency, stars and price of a listing held from when to when."""
    return L.version_history(tables.listings(spark, data_dir))


def rolling_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per listing over the 30 days up to each day with reviews."""
    return L.rolling_scores(tables.reviews(spark, data_dir))
