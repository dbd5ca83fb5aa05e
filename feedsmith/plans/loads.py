"""Loads that keep a record of what they have taken: complete feed files, and changes of a published table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith import session
from feedsmith.operators.standardize import standardize
from feedsmith.schemas import CONTRACT_COLUMNS, CONTRACT_SCHEMA, PROPERTY_SCHEMA, REVIEW_SCHEMA
from feedsmith.sources import feeds, tables

# Complete feed files ---------------------------------------------------------------------------------

FILE_COLUMNS = "file_name string, declared_lines int, found_lines long, unreadable_lines long, outcome string, standardized_rows long"
LOADED_COLUMNS = f"{FILE_COLUMNS}, run string"


def file_states(checked: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed file: lines declared, found and unreadable, whether it is complete, and the rows it gives.

    ``checked`` holds its lines with the ``reason`` why one is unreadable.  The latest landing declares the lines.
    """
    row = (F.col("feed") == "property") & F.col("reason").isNull() & F.col("id_text").isNotNull()
    found = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("found"), F.count("reason").alias("unreadable"), F.count_if(row).alias("rows")
    )
    latest = F.max_by("line_count", F.when(F.col("stored_at").isNotNull(), F.struct("stored_at", "landing_id")))
    both = found.join(files.groupBy("file_name").agg(latest.alias("declared_lines")), "file_name", "full")
    both = both.fillna(0, ["found", "unreadable", "rows"])
    outcome = (
        F.when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("found") < F.col("declared_lines"), "short")
        .when(F.col("found") > F.col("declared_lines"), "long")
        .otherwise("loaded")
    )
    return both.withColumn("outcome", outcome).select(
        "file_name",
        "declared_lines",
        F.col("found").alias("found_lines"),
        F.col("unreadable").alias("unreadable_lines"),
        "outcome",
        F.when(F.col("outcome") == "loaded", F.col("rows")).otherwise(0).alias("standardized_rows"),
    )


def load_files(lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Load the complete feed files that are not loaded yet; returns the state of every file.

    Below ``root``, each run adds its records and unreadable lines in a folder of its own, and then lists its files
    in ``loaded``.  A run counts only once it is listed, so a run that failed half-way is simply repeated.  Files
    held back are looked at again by the next run.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    done = _loaded_files(spark, root)
    if done is not None:
        lines, files = (rows.join(done.select("file_name"), "file_name", "left_anti") for rows in (lines, files))
    checked = session.stored(feeds.check_lines(lines), "checked-lines")
    states = session.stored(file_states(checked, files), "file-states")
    complete = states.where("outcome = 'loaded'")
    taken = checked.join(complete.select("file_name"), "file_name", "left_semi")
    feeds.property_records(taken).write.parquet(f"{root}/listings/run={run}")
    feeds.review_records(taken).write.parquet(f"{root}/reviews/run={run}")
    feeds.quarantine(taken).write.parquet(f"{root}/quarantine/run={run}")
    complete.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/loaded")
    return states if done is None else states.unionByName(done.drop("run"))


def _loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Files loaded by earlier runs, copied so that the run at hand does not show in them."""
    path = f"{root}/loaded"
    if not session.exists(spark, path):
        return None
    return session.stored(spark.read.schema(LOADED_COLUMNS).parquet(path), "loaded-files")


def loaded_listings(spark: SparkSession, root: str) -> DataFrame:
    """The standardized table of all loaded files, with review scores of loaded files only."""
    runs = spark.read.schema(LOADED_COLUMNS).parquet(f"{root}/loaded").select("run").distinct()

    def records(name: str, schema: T.StructType) -> DataFrame:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
        return rows.parquet(f"{root}/{name}").join(runs, "run", "left_semi").drop("run")

    return standardize(records("listings", PROPERTY_SCHEMA), records("reviews", REVIEW_SCHEMA), sort=False)


def load_complete_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every feed file after a load that takes the complete ones."""
    root = session.work_path(spark, "load_complete_feed_files")
    states = load_files(tables.feed_lines(spark, data_dir), tables.feed_files(spark, data_dir), root)
    loaded_listings(spark, root).write.parquet(f"{root}/table")
    return states


# Changes of a published table -----------------------------------------------------------------------

#: An earlier publish: 2026-03-01 00:00 UTC, in microseconds.
LAST_PUBLISH = 1_772_323_200_000_000


def _before(feed: DataFrame, micros: int) -> DataFrame:
    return feed.where(F.col("received_at") < F.timestamp_micros(F.lit(micros)))


def latest_versions(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The standardized table with one row per id: that delivered last, or of equals the one whose columns sort last."""
    rows = standardize(listings, reviews, sort=False, keep=("received_at",))
    latest = F.max(F.struct("received_at", F.struct(*CONTRACT_COLUMNS).alias("row")))
    return rows.groupBy(F.col("id").alias("_id")).agg(latest.alias("latest")).select("latest.row.*")


def changed_rows(earlier: DataFrame, later: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows of ``later`` whose id is new (``insert``) or that differ in any column (``update``).

    A review score within ``tolerance`` of the earlier one, relative to it, is the same: sums may be added up in another order.
    """
    old = earlier.select(F.col("id"), F.struct(*CONTRACT_COLUMNS).alias("old"))
    near = F.abs(F.col("review_score") - F.col("old.review_score")) <= tolerance * F.abs(F.col("old.review_score"))
    same = F.lit(True)
    for c in CONTRACT_COLUMNS:
        equal = F.col(c).eqNullSafe(F.col(f"old.{c}"))
        same = same & ((equal | F.coalesce(near, F.lit(False))) if c == "review_score" else equal)
    change = F.when(F.col("old").isNull(), "insert").when(~same, "update")
    return later.join(old, "id", "left").select(change.alias("change"), *CONTRACT_COLUMNS).where("change IS NOT NULL")


def published_listings(spark: SparkSession, root: str) -> DataFrame:
    """The published table: per id, the row that was sent last."""
    done = spark.read.schema("upto long").parquet(f"{root}/publishes")
    sent = _sent(spark, root).join(done, "upto", "left_semi")
    row = F.max_by(F.struct(*CONTRACT_COLUMNS), "upto").alias("row")
    return sent.groupBy(F.col("id").alias("_id")).agg(row).select("row.*")


def _sent(spark: SparkSession, root: str) -> DataFrame:
    schema = [T.StructField("change", T.StringType()), *CONTRACT_SCHEMA.fields, T.StructField("upto", T.LongType())]
    return spark.read.schema(T.StructType(schema)).parquet(f"{root}/sent")


def publish_changes(listings: DataFrame, reviews: DataFrame, root: str, upto: int) -> DataFrame:
    """Bring the published table below ``root`` up to date with what was received before ``upto`` (microseconds).

    Returns the rows sent: those new or changed since the last publish.  Only listings with a delivery or a review since
    then are standardized again.  Rows sent are added in a folder of their own and replace older ones with
    their id when the table is read, so no unchanged row is written again.  The time in ``publishes`` is written
    last; a publish that failed before is repeated, and one that is listed sends nothing more.
    """
    spark = listings.sparkSession
    listings, reviews = _before(listings, upto), _before(reviews, upto)
    last = None
    if session.exists(spark, f"{root}/publishes"):
        last = spark.read.schema("upto long").parquet(f"{root}/publishes").agg(F.max("upto")).first()[0]
    if last is not None and last >= upto:
        return _sent(spark, root).where("false").drop("upto")
    if last is None:
        changes = latest_versions(listings, reviews).select(F.lit("insert").alias("change"), "*")
    else:
        new = F.col("received_at") >= F.timestamp_micros(F.lit(last))
        touched = listings.where(new).select("id").unionByName(reviews.where(new).select("id")).distinct()
        later = latest_versions(listings.join(touched, "id", "left_semi"), reviews.join(touched, "id", "left_semi"))
        changes = changed_rows(published_listings(spark, root), later)
    changes.write.mode("overwrite").parquet(f"{root}/sent/upto={upto}")
    spark.range(1).select(F.lit(upto).alias("upto")).write.mode("append").parquet(f"{root}/publishes")
    return _sent(spark, root).where(F.col("upto") == upto).drop("upto")


def sync_changed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a publish of everything received sends to a table last published on 1 March 2026."""
    root = session.work_path(spark, "sync_changed_listings")
    listings, reviews = tables.listings(spark, data_dir), tables.reviews(spark, data_dir)
    publish_changes(listings, reviews, root, LAST_PUBLISH)
    received = listings.select("received_at").unionByName(reviews.select("received_at"))
    newest = received.agg(F.unix_micros(F.max("received_at"))).first()[0]
    return publish_changes(listings, reviews, root, max(newest or 0, LAST_PUBLISH) + 1)
