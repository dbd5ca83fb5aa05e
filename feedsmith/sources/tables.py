"""Readers of landed Parquet tables.

A data folder holds one ``<name>.parquet`` per table.  Feeds are read with
their declared schema, never inferred, so nested column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedsmith.schemas import PROPERTY_SCHEMA, REVIEW_SCHEMA

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

API_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ENDPOINTS_SCHEMA = T.StructType(
    [
        T.StructField("endpoint_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("list_field", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("timeout_s", T.IntegerType()),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("line_count", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_files": FEED_FILES_SCHEMA,
    "listings": PROPERTY_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "endpoints": ENDPOINTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "endpoints")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def stream_pattern(path: str) -> str:
    """A pattern that matches just ``path``.

    A file stream takes a plain path only for a folder; a pattern also works for a table stored as one file.
    """
    return f"{path[:-1]}[{path[-1]}]"
