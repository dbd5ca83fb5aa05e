"""Streaming jobs over several landed files equal the batch queries."""

from __future__ import annotations

import pytest

from feedsmith.operators.keys import rename_key
from feedsmith.operators.reviews import avg_review_score
from feedsmith.operators.standardize import standardize
from feedsmith.plans import incremental as inc
from feedsmith.sources import tables
from feedsmith.streaming import jobs as S
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """Both feeds split into several files in one landing folder each."""
    root = tmp_path_factory.mktemp("landed")
    listings, reviews = tables.listings(spark, sf0001), tables.reviews(spark, sf0001)
    listings.repartition(3).write.parquet(str(root / "listings"))
    reviews.repartition(4).write.parquet(str(root / "reviews"))
    return str(root), listings, reviews


def test_review_scores_survive_a_restart(spark, landed, tmp_path):
    root, _, reviews = landed
    state = str(tmp_path / "scores")
    S.maintain_review_scores(spark, f"{root}/reviews", state, files_per_batch=1)
    S.maintain_review_scores(spark, f"{root}/reviews", state, files_per_batch=1)
    got = spark_rows(S.current_review_scores(spark, state))
    assert same_rows(got, spark_rows(avg_review_score(rename_key(reviews))))


def test_standardize_stream_equals_batch(spark, landed, tmp_path):
    root, listings, reviews = landed
    state = str(tmp_path / "std")
    S.append_listing_records(spark, f"{root}/listings", state, files_per_batch=1)
    S.maintain_review_scores(spark, f"{root}/reviews", state, files_per_batch=2)
    records = S.read_batches(spark, f"{state}/records", S.RECORD_SCHEMA).select(*inc.RECORD_COLUMNS)
    got = spark_rows(S.standardized_view(spark, records, state))
    assert same_rows(got, spark_rows(standardize(listings, reviews)))


def test_upsert_stream_equals_batch_merge(spark, landed, tmp_path):
    root, listings, reviews = landed
    state = str(tmp_path / "up")
    S.upsert_listing_stream(spark, f"{root}/listings", state, files_per_batch=1)
    S.maintain_review_scores(spark, f"{root}/reviews", state)
    records = inc.merged_records(spark, f"{state}/target")
    target = str(tmp_path / "target")
    inc.merge_listing_delivery(listings, target)
    assert same_rows(
        spark_rows(S.standardized_view(spark, records, state)),
        spark_rows(inc.read_merged_listings(spark, target, reviews)),
    )


def test_quarantine_stream_passes_readable_lines(spark, sf0001, tmp_path):
    lines = tables.feed_lines(spark, sf0001)
    folder = str(tmp_path / "lines")
    lines.repartition(3).write.parquet(folder)
    out = str(tmp_path / "q")
    S.split_lines_stream(spark, folder, out, files_per_batch=1)
    quarantined = S.read_batches(spark, f"{out}/quarantine", S.QUARANTINE_SCHEMA).count()
    readable = spark.read.parquet(f"{out}/readable").count()
    assert quarantined + readable == lines.count()
    assert quarantined > 0


STREAMS = {
    "listings": (S.stream_standardize_listings, S.stream_upsert_listings, inc.resume_standardize_after_stop),
    "reviews": (S.stream_review_scores, S.stream_daily_review_counts),
    "api_responses": (S.stream_extract_profiles,),
    "feed_lines": (S.stream_quarantine_feed_lines,),
}


def test_tables_stored_as_folders_give_the_same_result(spark, sf0001, tmp_path):
    for table in tables.TABLE_SCHEMAS:
        spark.read.parquet(tables.table_path(sf0001, table)).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (job for jobs in STREAMS.values() for job in jobs):
        one, several = spark_rows(job(spark, sf0001)), spark_rows(job(spark, str(tmp_path)))
        assert one and same_rows(one, several), job.__name__


def test_a_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        S.stream_review_scores(spark, str(tmp_path))
