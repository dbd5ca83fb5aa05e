"""Bursts of reviews: runs of many reviews for one listing within hours, from the whole feed or while it arrives.

Reviews are first added up per listing and span of time as long as the gap.  All reviews of a span belong to
one run, so only spans have to be put in order, and a listing with a large share of all reviews is as
little work as the time that it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith import session
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import score_from_totals
from feedsmith.schemas import JOIN_KEY, REVIEW_SCHEMA
from feedsmith.sources import tables
from feedsmith.streaming.jobs import file_stream

HOUR = 3_600_000_000


@dataclass(frozen=True)
class BurstRule:
    """Reviews at most ``gap`` microseconds apart form a run, and ``least`` of them a burst.

    Reviews delivered more than ``delay`` microseconds after they were posted are left out.
    """

    gap: int = 6 * HOUR
    least: int = 5
    delay: int = 14 * 24 * HOUR


TOTALS = "first timestamp, last timestamp, reviews long, scored long, score_sum double"
SPANS = f"{JOIN_KEY} string, span long, {TOTALS}"
RUNS = f"{JOIN_KEY} string, {TOTALS}"


def _added_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("reviews", "scored", "score_sum")],
    )


def review_spans(records: DataFrame, rule: BurstRule) -> DataFrame:
    """Totals per listing and span of time over the reviews of distinct records; reviews without a time are left out."""
    elements = drop_missing_keys(rename_key(records)).select(JOIN_KEY, "received_at", F.inline("reviews"))
    posted = F.unix_micros("posted_at")
    used = elements.where(F.unix_micros("received_at") - posted <= rule.delay)
    spans = used.select(
        JOIN_KEY,
        F.floor(posted / rule.gap).alias("span"),
        F.col("posted_at").alias("first"),
        F.col("posted_at").alias("last"),
        F.lit(1).cast("long").alias("reviews"),
        F.col("score").isNotNull().cast("long").alias("scored"),
        F.col("score").alias("score_sum"),
    )
    return _added_up(spans, JOIN_KEY, "span")


def in_runs(spans: DataFrame, rule: BurstRule) -> DataFrame:
    """``spans`` with the number of their ``run``, the end of that run and the reviews in it."""
    in_order = Window.partitionBy(JOIN_KEY).orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = spans.withColumn("begins", F.coalesce(pause > rule.gap, F.lit(True)).cast("int"))
    numbered = begun.withColumn("run", F.sum("begins").over(in_order)).drop("begins")
    of_run = Window.partitionBy(JOIN_KEY, "run")
    return numbered.withColumns({"run_end": F.max("last").over(of_run), "run_reviews": F.sum("reviews").over(of_run)})


def _bursts(runs: DataFrame, rule: BurstRule) -> DataFrame:
    return runs.where(F.col("reviews") >= rule.least).select(
        JOIN_KEY,
        F.col("first").alias("burst_start"),
        F.col("last").alias("burst_end"),
        "reviews",
        "scored",
        score_from_totals().alias("review_score"),
    )


def find_bursts(reviews: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """All bursts of a whole review table; records equal in all columns count once."""
    spans = in_runs(review_spans(reviews.select(*REVIEW_SCHEMA.fieldNames()).distinct(), rule), rule)
    return _bursts(_added_up(spans, JOIN_KEY, "run"), rule)


def follow_bursts(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, rule: BurstRule = BurstRule()
) -> None:
    """Take in the review files that arrived since the last call.  Files must arrive in order of ``received_at``; ties may be split.

    A batch adds its spans to those still open.  A run is closed once a review that may still arrive would be too late
    for it; it then leaves the state.  What a batch leaves is written to folders of its own, which a repeated
    batch replaces, so stopping at any moment neither loses nor repeats a review.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        records, spans = batch.select(*REVIEW_SCHEMA.fieldNames()), None
        newest = records.limit(0)
        if batch_id:
            # Only records of the newest time can come again, as the order is that of delivery.
            newest = spark.read.schema(REVIEW_SCHEMA).parquet(f"{root}/newest/batch={batch_id - 1}")
            spans = spark.read.schema(SPANS).parquet(f"{root}/open/batch={batch_id - 1}")
        # The newest time is noted while the records are written, so they are not read again for it.
        written, time = Observation(), F.unix_micros(F.max("received_at")).alias("latest")
        new = session.stored(records.subtract(newest).observe(written, time), "review-batch")
        times = [written.get["latest"], newest.agg(time).first()[0]]
        latest = F.lit(max((t for t in times if t is not None), default=None)).cast("long")
        last = new.unionByName(newest).where(F.col("received_at") == F.timestamp_micros(latest))
        last.write.mode("overwrite").parquet(f"{root}/newest/batch={batch_id}")
        added = review_spans(new, rule)
        both = added if spans is None else _added_up(spans.unionByName(added), JOIN_KEY, "span")
        too_late = F.unix_micros("run_end") + rule.gap + rule.delay < latest
        # Most runs are closed and too small for a burst; nothing reads them again.
        needed = in_runs(both, rule).where(~too_late | (F.col("run_reviews") >= rule.least))
        found = session.stored(needed, "review-runs")
        kept = found.where(~too_late).drop("run", "run_end", "run_reviews")
        kept.write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")
        closed = _added_up(found.where(too_late), JOIN_KEY, "run").drop("run")
        closed.write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")

    query = (
        file_stream(spark, source, REVIEW_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_bursts(spark: SparkSession, root: str, rule: BurstRule = BurstRule()) -> DataFrame:
    """Bursts among everything taken in so far: closed runs and those that may still grow."""
    done = [int(p.split("/batch=")[-1].split("/")[0]) for p in session.matching(spark, f"{root}/closed/batch=*/_SUCCESS")]
    if not done:
        return _bursts(spark.createDataFrame([], RUNS), rule)
    closed = spark.read.schema(RUNS).parquet(*[f"{root}/closed/batch={b}" for b in done])
    spans = in_runs(spark.read.schema(SPANS).parquet(f"{root}/open/batch={max(done)}"), rule)
    return _bursts(closed.unionByName(_added_up(spans, JOIN_KEY, "run").drop("run")), rule)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least 5 reviews no more than 6 hours apart, found while the review feed arrives."""
    root = session.work_path(spark, "review_bursts")
    follow_bursts(spark, tables.table_path(data_dir, "reviews"), root)
    return current_bursts(spark, root)
