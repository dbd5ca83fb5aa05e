"""Structured Streaming jobs over landed feed and API files.

Sources are folders of landed Parquet files read as file streams (new files
are picked up in arrival order, ``files_per_batch`` bounds a batch).  Sinks
are Parquet folders written per micro-batch with ``foreachBatch``: each batch
replaces its own ``batch=N`` folder, so a batch replayed after a failure
rewrites the same rows, and the checkpoint records which batches are done.

Running aggregates (per-key review totals, daily counts) are streaming aggregations in update mode: the state store holds one
entry per key, and each batch merges only the keys it changed into a keyed
target, so reads don't grow with the number of batches.  Review totals have no watermark on
purpose: a review record arriving late still counts for its key or day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith import session
from feedsmith.functions import columns as C
from feedsmith.operators import payloads as P
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import review_totals, score_from_totals
from feedsmith.operators.standardize import left_enrich, project_contract, sort_by_id
from feedsmith.plans.incremental import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    merge_listing_delivery,
    merge_rows,
    merged_records,
    read_target,
)
from feedsmith.schemas import JOIN_KEY, PROPERTY_SCHEMA, REVIEW_SCHEMA
from feedsmith.sources import feeds, tables


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``source``: one file, or a folder of part files that may still grow."""
    if not session.exists(spark, source):
        raise FileNotFoundError(source)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(tables.stream_pattern(source))


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def run_to_end(df: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Run a stream over everything available now, one folder per batch."""
    query = (
        df.writeStream.foreachBatch(_batch_writer(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by a per-batch sink, with their ``batch`` number."""
    if not session.exists(spark, path):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(path)


def merge_to_end(df: DataFrame, target_path: str, checkpoint: str, keys: list[str]) -> None:
    """Run an aggregating stream over everything available now, merging each batch's changed keys into a target."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.withColumn("batch", F.lit(batch_id).cast("long")), target_path, keys, F.col("batch"))

    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_merged(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows of a merged target; a stream that had no batch yet gives none."""
    batched = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return read_target(spark, path, batched, keys, F.col("batch")).drop("batch")


# Review scores ----------------------------------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField(JOIN_KEY, T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("scored", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
    ]
)


def review_totals_stream(reviews: DataFrame) -> DataFrame:
    """Running per-key totals of a review stream (records, scores, score sum)."""
    return review_totals(rename_key(reviews))


def maintain_review_scores(
    spark: SparkSession, review_folder: str, root: str, files_per_batch: int | None = None
) -> None:
    stream = file_stream(spark, review_folder, REVIEW_SCHEMA, files_per_batch)
    merge_to_end(review_totals_stream(stream), f"{root}/totals", f"{root}/checkpoints/totals", [JOIN_KEY])


def current_review_scores(spark: SparkSession, root: str) -> DataFrame:
    totals = read_merged(spark, f"{root}/totals", TOTALS_SCHEMA, [JOIN_KEY])
    return totals.select(JOIN_KEY, score_from_totals().alias("review_score"))


def stream_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.work_path(spark, "stream_review_scores")
    maintain_review_scores(spark, tables.table_path(data_dir, "reviews"), root)
    return current_review_scores(spark, root)


# Standardized listings ----------------------------------------------------------------------------

def append_listing_records(
    spark: SparkSession, listing_folder: str, root: str, files_per_batch: int | None = None
) -> None:
    stream = file_stream(spark, listing_folder, PROPERTY_SCHEMA, files_per_batch)
    keyed = drop_missing_keys(rename_key(stream)).select(*RECORD_COLUMNS)
    run_to_end(keyed, f"{root}/records", f"{root}/checkpoints/records")


def standardized_view(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    scores = current_review_scores(spark, root).where(F.col(JOIN_KEY).isNotNull())
    return sort_by_id(project_contract(left_enrich(records, scores)))


def stream_standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records appended as they arrive, scores kept current per key."""
    root = session.work_path(spark, "stream_standardize_listings")
    append_listing_records(spark, tables.table_path(data_dir, "listings"), root)
    maintain_review_scores(spark, tables.table_path(data_dir, "reviews"), root)
    records = read_batches(spark, f"{root}/records", RECORD_SCHEMA).select(*RECORD_COLUMNS)
    return standardized_view(spark, records, root)


def upsert_listing_stream(spark: SparkSession, listings: str, root: str, files_per_batch: int | None = None) -> None:
    """Merge each batch of listing records into the keyed target; a replayed batch changes nothing."""
    stream = file_stream(spark, listings, PROPERTY_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: merge_listing_delivery(batch, f"{root}/target"))
        .option("checkpointLocation", f"{root}/checkpoints/target")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.work_path(spark, "stream_upsert_listings")
    upsert_listing_stream(spark, tables.table_path(data_dir, "listings"), root)
    maintain_review_scores(spark, tables.table_path(data_dir, "reviews"), root)
    return standardized_view(spark, merged_records(spark, f"{root}/target"), root)


# Daily review counts ----------------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType(
    [
        T.StructField(JOIN_KEY, T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("reviews", T.LongType()),
        T.StructField("scored", T.LongType()),
        T.StructField("score_sum", T.DoubleType()),
    ]
)


def daily_counts_stream(reviews: DataFrame) -> DataFrame:
    elements = drop_missing_keys(rename_key(reviews)).select(JOIN_KEY, F.explode("reviews").alias("r"))
    elements = elements.where(F.col("r.posted_at").isNotNull())
    return elements.groupBy(JOIN_KEY, C.utc_day("r.posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("r.score").alias("scored"), F.sum("r.score").alias("score_sum")
    )


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.work_path(spark, "stream_daily_review_counts")
    stream = file_stream(spark, tables.table_path(data_dir, "reviews"), REVIEW_SCHEMA)
    merge_to_end(daily_counts_stream(stream), f"{root}/daily", f"{root}/checkpoints/daily", [JOIN_KEY, "day"])
    return read_merged(spark, f"{root}/daily", DAILY_SCHEMA, [JOIN_KEY, "day"])


# API profiles and raw line quarantine -------------------------------------------------------------------

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("products_rows", T.IntegerType()),
        T.StructField("total", T.LongType()),
        T.StructField("products_keys", T.ArrayType(T.StringType())),
    ]
)


def profile_stream(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    return P.profile(P.parse_bodies(P.with_list_field(responses, endpoints)))


def stream_extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.work_path(spark, "stream_extract_profiles")
    responses = file_stream(spark, tables.table_path(data_dir, "api_responses"), tables.API_RESPONSES_SCHEMA)
    run_to_end(
        profile_stream(responses, tables.endpoints(spark, data_dir)), f"{root}/profiles", f"{root}/checkpoints/profiles"
    )
    return read_batches(spark, f"{root}/profiles", PROFILE_SCHEMA).drop("batch")


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def split_lines_stream(
    spark: SparkSession, lines_folder: str, root: str, files_per_batch: int | None = None
) -> None:
    """Set unreadable lines aside and pass readable ones on, per batch."""
    stream = file_stream(spark, lines_folder, tables.FEED_LINES_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = feeds.check_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            feeds.quarantine(checked).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
            checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                f"{root}/readable/batch={batch_id}"
            )
        finally:
            checked.unpersist()

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoints/lines")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.work_path(spark, "stream_quarantine_feed_lines")
    split_lines_stream(spark, tables.table_path(data_dir, "feed_lines"), root)
    return read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch")
