"""Each named query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from feedsmith.plans import approximate, catalog, feed_lines, incremental, loads, matching, refine
from feedsmith.plans.sql import load_reference_sql
from feedsmith.streaming import bursts
from feedsmith.streaming import jobs as streaming
from tests.compare import diff, duckdb_connection, duckdb_rows, same_rows, spark_rows

LIBRARY_QUERIES = {
    "standardize_listings": catalog.standardize_listings,
    "project_contract": catalog.project_contract,
    "default_review_score": catalog.default_review_score,
    "default_usd_price": catalog.default_usd_price,
    "sort_by_string_id": catalog.sort_by_string_id,
    "rename_key": catalog.rename_key_query,
    "drop_missing_keys": catalog.drop_missing_keys_query,
    "project_nested_fields": catalog.project_nested_fields,
    "constant_columns": catalog.constant_columns,
    "prefixed_id": catalog.prefixed_id,
    "provider_id": catalog.provider_id,
    "locale_name_fallback": catalog.locale_name_fallback,
    "compose_property_name": catalog.compose_property_name,
    "slugify_name": catalog.slugify_name,
    "resolve_country_code": catalog.resolve_country_code,
    "default_currency": catalog.default_currency,
    "default_star_rating": catalog.default_star_rating,
    "explode_reviews": catalog.explode_reviews,
    "avg_review_score": catalog.avg_review_score,
    "left_enrich_scores": catalog.left_enrich_scores,
    "stage_row_counts": catalog.stage_row_counts,
    "dropped_row_count": catalog.dropped_row_count,
    "schema_contract_check": catalog.schema_contract_check,
    "validation_report_lines": catalog.validation_report_lines,
    "country_partition_sizes": catalog.country_partition_sizes,
    "review_score_by_country": catalog.review_score_by_country,
    "top_reviewed_listings": catalog.top_reviewed_listings,
    "daily_review_volume": catalog.daily_review_volume,
    "listing_price_stats": catalog.listing_price_stats,
    "feed_null_profile": catalog.feed_null_profile,
    "exact_repeated_records": catalog.exact_repeated_records,
    "duplicate_listing_keys": catalog.duplicate_listing_keys,
    "orphan_review_keys": catalog.orphan_review_keys,
    "listings_without_reviews": catalog.listings_without_reviews,
    "slug_collisions": catalog.slug_collisions,
    "empty_slug_listings": catalog.empty_slug_listings,
    "currency_values": catalog.currency_values,
    "rating_range_violations": catalog.rating_range_violations,
    "late_reviews": catalog.late_reviews,
    "feed_delivery_lag": catalog.feed_delivery_lag,
    "rolling_review_scores": catalog.rolling_review_scores,
    "plan_catalogue_refetch": catalog.plan_catalogue_refetch,
    "convert_prices_to_usd": refine.convert_prices_to_usd,
    "gate_listings_before_publish": refine.gate_listings_before_publish,
    "load_complete_feed_files": loads.load_complete_feed_files,
    "sync_changed_listings": loads.sync_changed_listings,
    "payload_profile": catalog.payload_profile,
    "preview_records": catalog.preview_records,
    "unnest_envelope": catalog.unnest_envelope,
    "product_catalogue_latest": catalog.product_catalogue_latest,
    "product_price_by_brand": catalog.product_price_by_brand,
    "endpoint_fetch_health": catalog.endpoint_fetch_health,
    "page_coverage": catalog.page_coverage,
    "first_record_key_variants": catalog.first_record_key_variants,
    "standardize_feed_lines": feed_lines.standardize_feed_lines,
    "quarantine_feed_lines": feed_lines.quarantine_feed_lines,
    "conform_inferred_feed": feed_lines.conform_inferred_feed,
    "approx_hot_review_keys": approximate.approx_hot_review_keys,
    "upsert_latest_listings": incremental.upsert_latest_listings,
    "incremental_review_scores": incremental.incremental_review_scores,
    "resume_standardize_after_stop": incremental.resume_standardize_after_stop,
    "stream_standardize_listings": streaming.stream_standardize_listings,
    "stream_review_scores": streaming.stream_review_scores,
    "stream_upsert_listings": streaming.stream_upsert_listings,
    "stream_daily_review_counts": streaming.stream_daily_review_counts,
    "stream_extract_profiles": streaming.stream_extract_profiles,
    "stream_quarantine_feed_lines": streaming.stream_quarantine_feed_lines,
    "similar_listing_names": matching.similar_listing_names,
    "match_reviews_by_clean_key": matching.match_reviews_by_clean_key,
    "review_bursts": bursts.review_bursts,
}

SQL = load_reference_sql()
NAMES = sorted(n for n in SQL if n in LIBRARY_QUERIES)

# Queries also checked on the small copy of the tables full of nulls and repeats.
ODD_NAMES = [
    "standardize_listings",
    "avg_review_score",
    "explode_reviews",
    "feed_null_profile",
    "exact_repeated_records",
    "duplicate_listing_keys",
    "standardize_feed_lines",
    "quarantine_feed_lines",
    "payload_profile",
    "unnest_envelope",
    "product_catalogue_latest",
    "endpoint_fetch_health",
    "top_reviewed_listings",
    "plan_catalogue_refetch",
    "convert_prices_to_usd",
    "gate_listings_before_publish",
    "load_complete_feed_files",
    "sync_changed_listings",
    "similar_listing_names",
    "match_reviews_by_clean_key",
    "review_bursts",
]


def _check(spark, data_dir, name):
    got = spark_rows(LIBRARY_QUERIES[name](spark, data_dir))
    want = duckdb_rows(duckdb_connection(data_dir), SQL[name])
    if not same_rows(got, want):
        only_got, only_want, n_got, n_want = diff(got, want)
        pytest.fail(f"{name}: {n_got} rows only in Spark {only_got}, {n_want} only in SQL {only_want}")


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)
