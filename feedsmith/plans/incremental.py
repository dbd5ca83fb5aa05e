"""Incremental jobs: merge listing deliveries, fold review deliveries, resume runs.

Stored state lives in Parquet folders below a caller-given root.  Repeating
a step after a failure changes nothing: it replaces what it wrote before (a
stream batch), or adds rows that count once however often they are there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith import session
from feedsmith.functions import columns as C
from feedsmith.operators.keys import drop_missing_keys, rename_key
from feedsmith.operators.reviews import avg_review_score, score_from_totals
from feedsmith.operators.standardize import left_enrich, project_contract, sort_by_id
from feedsmith.schemas import JOIN_KEY, PROPERTY_SCHEMA
from feedsmith.sources import tables

FOLDED = {
    "records": "h1 long, h2 int, copies long, delivery_date date, fold string",
    "totals": f"{JOIN_KEY} string, records long, scored long, score_sum double, delivery_date date, fold string",
}

# Listing record columns kept in merged state (the feed schema with the key renamed).
RECORD_SCHEMA = T.StructType(
    [T.StructField(JOIN_KEY if f.name == "id" else f.name, f.dataType) for f in PROPERTY_SCHEMA.fields]
)
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()


def standardize_records(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Keyed listing records (``source_id``) plus per-key scores -> ten columns."""
    return project_contract(left_enrich(records, scores))


# Upsert of listing deliveries --------------------------------------------------------------


def _version_order() -> F.Column:
    """Latest delivery wins; equal times are broken by a hash of the record."""
    return F.struct(F.col("received_at"), F.xxhash64(*[F.col(f"`{c}`") for c in RECORD_COLUMNS]))


def merge_rows(
    rows: DataFrame, target_path: str, keys: list[str], order: F.Column, share: float = 0.5, merges: int = 1000
) -> None:
    """Merge ``rows`` into a keyed target that keeps, per key, the row with the greatest ``order``.

    A merge appends the latest row per key of ``rows`` and rewrites nothing, so it costs what the delivery costs.
    ``read_target`` takes the latest row per key of all merges.  Once the appended files reach ``share`` of the bytes written by
    the last compaction, or ``merges`` deliveries, the target is compacted: its current rows are written as a new
    ``generation=G`` folder.  So reads stay near 1 + ``share`` times the target at most.  Readers use the newest complete generation; older ones stay for readers that still use them and may
    be deleted afterwards.

    Merging the same rows again, or in another order, gives the same target.  One merge at a time may write to a target.
    """
    spark, generation = rows.sparkSession, _generation(rows.sparkSession, target_path)
    if generation is None:
        _latest(rows, keys, order).write.parquet(_next_generation(spark, target_path))
        return
    folder = f"{target_path}/generation={generation}"
    _latest(rows, keys, order).write.parquet(f"{folder}/merge={uuid.uuid4().hex}")
    base = session.size_of(spark, f"{folder}/merge=base")
    appended = session.size_of(spark, folder) - base
    if appended >= share * base or len(session.matching(spark, f"{folder}/merge=*")) > merges:
        current = read_target(spark, target_path, rows.schema, keys, order)
        current.write.parquet(_next_generation(spark, target_path))


def _latest(rows: DataFrame, keys: list[str], order: F.Column) -> DataFrame:
    row = F.max_by(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), order).alias("r")
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(row).select("r.*")


def _generation(spark: SparkSession, target_path: str, complete: str = "/merge=base/_SUCCESS") -> int | None:
    """The newest generation, by default of those whose compacted rows are complete."""
    found = session.matching(spark, f"{target_path}/generation=*{complete}")
    return max((int(p.split("/generation=")[-1].split("/")[0]) for p in found), default=None)


def _next_generation(spark: SparkSession, target_path: str) -> str:
    """Where the next compaction writes; what a failed one left is passed over."""
    last = _generation(spark, target_path, complete="")
    return f"{target_path}/generation={0 if last is None else last + 1}/merge=base"


def read_target(spark: SparkSession, target_path: str, schema: T.StructType, keys: list[str], order: F.Column) -> DataFrame:
    """The latest row per key of a merged target; one that no merge has written yet is empty."""
    generation = _generation(spark, target_path)
    if generation is None:
        return spark.createDataFrame([], schema)
    parts = session.matching(spark, f"{target_path}/generation={generation}/merge=*/_SUCCESS")
    rows = spark.read.schema(schema).parquet(*[p.removesuffix("/_SUCCESS") for p in parts])
    # Compacted rows are unique per key, so they only have to be grouped once others were appended.
    return _latest(rows, keys, order) if len(parts) > 1 else rows


def merge_listing_delivery(delivery: DataFrame, target_path: str) -> None:
    """Merge one delivery of listing records into the target, which keeps each key's latest version."""
    keyed = drop_missing_keys(rename_key(delivery)).select(*RECORD_COLUMNS)
    merge_rows(keyed, target_path, [JOIN_KEY], _version_order())


def merged_records(spark: SparkSession, target_path: str) -> DataFrame:
    """The latest listing record of every key in the merged target."""
    return read_target(spark, target_path, RECORD_SCHEMA, [JOIN_KEY], _version_order())


def read_merged_listings(spark: SparkSession, target_path: str, reviews: DataFrame) -> DataFrame:
    """The merged target standardized, with scores pooled over all reviews."""
    records = merged_records(spark, target_path)
    scores = avg_review_score(drop_missing_keys(rename_key(reviews)))
    return sort_by_id(standardize_records(records, scores))


def upsert_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries before the last day, then those of the last day, into a new target."""
    target = session.work_path(spark, "upsert_latest_listings") + "/target"
    listings = tables.listings(spark, data_dir)
    for delivery in _before_and_on_last_day(listings):
        merge_listing_delivery(delivery, target)
    return read_merged_listings(spark, target, tables.reviews(spark, data_dir))


def _before_and_on_last_day(feed: DataFrame) -> list[DataFrame]:
    """A feed as two deliveries; the first holds all rows if there is only one day."""
    newest = feed.agg(F.date_trunc("day", F.max("received_at"))).first()[0]
    if newest is None:
        return [feed]
    return [feed.where(F.col("received_at") < F.lit(newest)), feed.where(F.col("received_at") >= F.lit(newest))]


# Folding review deliveries per date ------------------------------------------------------------


def fold_review_deliveries(reviews: DataFrame, state_path: str) -> list:
    """Fold the review records not folded yet into per-date key totals, and return the dates that got any.

    A record is known by its content, so deliveries may arrive in any order, with equal or earlier times, and may
    overlap: a record that k deliveries hold is folded once, and one that a single delivery holds k times is folded k
    times.  The fingerprints of folded records are kept per delivery date, and a call reads those of its own dates only.

    Every call writes to its own ``fold=F`` folders, which count once ``folds`` lists them.  A run that fails in
    between leaves nothing behind that counts.
    """
    spark = reviews.sparkSession
    keyed = drop_missing_keys(rename_key(reviews)).withColumn("delivery_date", C.utc_day("received_at"))
    content = [JOIN_KEY, "reviews", "received_at"]
    scores = F.filter(F.transform("reviews", lambda r: r["score"]), lambda s: s.isNotNull())
    # Copies are counted first, so that a key with very many records is dealt by their content.
    records = keyed.groupBy(
        "delivery_date", JOIN_KEY, F.xxhash64(*content).alias("h1"), F.hash(*content).alias("h2")
    ).agg(
        F.count("*").alias("copies"),
        F.first(F.coalesce(F.size(scores), F.lit(0))).alias("scored"),
        F.first(F.aggregate(scores, F.lit(0.0), lambda a, s: a + s)).alias("score_sum"),
    )
    records = session.stored(records, "review-records")
    dates = [r[0] for r in records.select("delivery_date").distinct().collect()]
    if session.exists(spark, f"{state_path}/folds"):
        known = _folded(spark, state_path, "records").where(F.col("delivery_date").isin(dates) | F.col("delivery_date").isNull())
        known = known.groupBy(F.col("delivery_date").alias("d"), F.col("h1").alias("k1"), F.col("h2").alias("k2")).agg(
            F.sum("copies").alias("folded")
        )
        same = F.col("delivery_date").eqNullSafe(F.col("d")) & (F.col("h1") == F.col("k1")) & (F.col("h2") == F.col("k2"))
        new = F.col("copies") - F.coalesce("folded", F.lit(0))
        records = records.join(known, same, "left").withColumn("copies", new).where("copies > 0").drop("d", "k1", "k2", "folded")
        records = session.stored(records, "new-review-records")
        dates = [r[0] for r in records.select("delivery_date").distinct().collect()]
    if not dates:
        return []
    totals = records.groupBy("delivery_date", JOIN_KEY).agg(
        F.sum("copies").alias("records"),
        F.sum(F.col("copies") * F.col("scored")).alias("scored"),
        F.sum(F.when(F.col("scored") > 0, F.col("copies") * F.col("score_sum"))).alias("score_sum"),
    )
    fold = uuid.uuid4().hex
    for name, rows in (("records", records.select("delivery_date", "h1", "h2", "copies")), ("totals", totals)):
        rows.withColumn("fold", F.lit(fold)).hint("rebalance", "delivery_date").write.mode("append").partitionBy(
            "delivery_date", "fold"
        ).parquet(f"{state_path}/{name}")
    spark.createDataFrame([(fold,)], "fold string").coalesce(1).write.mode("append").parquet(f"{state_path}/folds")
    return dates


def _folded(spark: SparkSession, state_path: str, name: str) -> DataFrame:
    """The stored rows of all completed folds."""
    folds = spark.read.schema("fold string").parquet(f"{state_path}/folds")
    return spark.read.schema(FOLDED[name]).parquet(f"{state_path}/{name}").join(folds, "fold", "left_semi")


def review_score_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Running per-key totals over everything folded."""
    agg = _folded(spark, state_path, "totals").groupBy(JOIN_KEY).agg(
        F.sum("records").alias("records"), F.sum("scored").alias("scored"), F.sum("score_sum").alias("score_sum")
    )
    return agg.select(
        JOIN_KEY,
        F.col("records").cast("long"),
        F.col("scored").cast("long"),
        F.col("score_sum").cast("double"),
        score_from_totals().alias("review_score"),
    )


def incremental_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    state = session.work_path(spark, "incremental_review_scores")
    for delivery in _before_and_on_last_day(tables.reviews(spark, data_dir)):
        fold_review_deliveries(delivery, state)
    return review_score_state(spark, state)


# Resumable standardization -------------------------------------------------------------------


def run_resumable(
    spark: SparkSession,
    listing_source: str,
    reviews: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame | None:
    """Standardize listing files in arrival order with durable progress.

    A Structured Streaming query over the listing folder processes the files
    it has not committed yet; each batch writes its records to its own
    ``batch=N`` folder (replaced, never appended, so a replayed batch writes
    the same rows) and the checkpoint commits the batch.  After the last
    batch the published table is the written records joined with the review
    scores over all reviews.  ``stop_after_batches`` stops the run early, as
    an interruption would; calling again resumes after the last committed
    batch.  Returns the published table when the run completed.
    """
    if not session.exists(spark, listing_source):
        raise FileNotFoundError(listing_source)
    reader = spark.readStream.schema(PROPERTY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = drop_missing_keys(
        rename_key(reader.parquet(tables.stream_pattern(listing_source)))
    ).select(*RECORD_COLUMNS)
    records_path = f"{root}/records"
    state = {"batches": 0, "stopped": False}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and state["batches"] >= stop_after_batches:
            state["stopped"] = True
            raise InterruptedError("planned stop")
        batch.write.mode("overwrite").parquet(f"{records_path}/batch={batch_id}")
        state["batches"] += 1

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not state["stopped"]:
            raise
        return None
    if session.exists(spark, records_path):
        records = spark.read.schema(stream.schema).parquet(records_path).select(*RECORD_COLUMNS)
    else:
        records = spark.createDataFrame([], stream.schema)
    scores = avg_review_score(drop_missing_keys(rename_key(reviews)))
    return sort_by_id(standardize_records(records, scores))


def resume_standardize_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    root = session.work_path(spark, "resume_standardize_after_stop")
    return run_resumable(spark, tables.table_path(data_dir, "listings"), tables.reviews(spark, data_dir), root)
