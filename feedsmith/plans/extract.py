"""Extraction of catalogue API pages: fetch, land, unnest and profile.

The fetched pages are landed once and everything after that reads the
landed copy, so no endpoint is asked twice for the same page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.operators import payloads as P
from feedsmith.sinks import writers as W
from feedsmith.sources.rest import DEFAULT_TIMEOUT_S, fetch_pages


def fetch(requests: DataFrame, timeout: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """``(response_id, url, body)`` of each requested page address."""
    return fetch_pages(requests, timeout=timeout).select("response_id", "url", "body")


def land(requests: DataFrame, landing_path: str, timeout: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Fetch every page, replace the landing with them, return the landing."""
    fetched = fetch_pages(requests, timeout=timeout)
    W.land_payloads(fetched, landing_path)
    return W.read_landing(requests.sparkSession, landing_path)


def profile_landing(landing: DataFrame, endpoints: DataFrame, preview_size: int = 3) -> DataFrame:
    """Per landed page: records, declared total, first record's keys, preview count."""
    parsed = P.parse_bodies(P.with_list_field(landing, endpoints))
    profiled = parsed.where(F.col("body_reason").isNull()).select(
        "response_id",
        F.col("url").alias("api_url"),
        F.coalesce(F.size("records"), F.lit(0)).cast("int").alias("products_rows"),
        P.declared_total().alias("total"),
        P.first_record_keys().alias("products_keys"),
    )
    return profiled.withColumn(
        "preview_count", F.least(F.col("products_rows"), F.lit(preview_size)).cast("int")
    ).select("response_id", "api_url", "products_rows", "total", "products_keys", "preview_count")


def extract(
    requests: DataFrame,
    endpoints: DataFrame,
    landing_path: str,
    timeout: float = DEFAULT_TIMEOUT_S,
) -> DataFrame:
    """Fetch, land and profile pages; requests carry response_id, endpoint_id, url, address."""
    landing = land(requests, landing_path, timeout)
    return profile_landing(landing, endpoints)
