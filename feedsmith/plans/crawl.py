"""Fetching whole catalogues: every page of every endpoint, with retries, and going on after a stop.

Each round asks for all pages that have no usable answer yet, in as many tasks as their number needs, and appends the
outcomes to a log below the landing folder.  The log is all the state there is: a crawl that is started again reads it and asks
neither for answered pages nor for those that failed too often.  A failed page does not stop the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith import session
from feedsmith.operators import payloads as P
from feedsmith.sources.rest import ask_pages

ATTEMPTS = 3
#: Pages that one task asks for.
PAGES_PER_TASK = 64
LOG = "endpoint_id long, url string, skip long, attempt int, response_id long, status int, usable boolean, total long, records long, body string"


def crawl_log(spark: SparkSession, landing: str) -> DataFrame:
    """Every request made so far; usable answers carry their body verbatim."""
    if not session.exists(spark, landing):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(landing)


def _request(pages: DataFrame, landing: str, answers: Callable[[DataFrame], DataFrame], attempts: int) -> None:
    """Ask for ``pages`` until each has a usable answer or was asked for ``attempts`` times."""
    spark = pages.sparkSession
    for _ in range(attempts):
        made = crawl_log(spark, landing).groupBy("endpoint_id", "url").agg(F.max("attempt").alias("made"), F.bool_or("usable").alias("done"))
        attempt = F.coalesce("made", F.lit(0)) + 1
        todo = pages.join(made, ["endpoint_id", "url"], "left").where("done IS NOT TRUE").withColumn("attempt", attempt)
        todo = session.stored(todo.where(F.col("attempt") <= attempts).drop("made", "done"), "pages-to-request")
        n = todo.count()
        if not n:
            return
        found = P.parse_bodies(answers(todo.repartition(-(-n // PAGES_PER_TASK), "url")))
        usable = F.coalesce((F.col("status") == 200) & F.col("body_reason").isNull(), F.lit(False))
        found.select(
            "endpoint_id", "url", "skip", "attempt", "response_id", "status", usable.alias("usable"),
            F.when(usable, P.declared_total()).alias("total"),
            F.when(usable, F.coalesce(F.size("records"), F.lit(0))).cast("long").alias("records"),
            F.when(usable, F.col("body")).alias("body"),
        ).write.mode("append").parquet(landing)


def crawl(
    endpoints: DataFrame, landing: str, answers: Callable[[DataFrame], DataFrame] = ask_pages, attempts: int = ATTEMPTS
) -> DataFrame:
    """Land all pages of ``endpoints`` and return ``(endpoint_id, url, attempts, response_id, records)``, a row per page.

    The first page comes first.  The total that its usable answer declares says which pages follow; without one, or with an
    implausible one, it is the only page.  ``answers`` adds ``response_id``, ``status`` and ``body`` to request rows.
    """
    spark = endpoints.sparkSession
    url = F.concat("base_url", F.lit("?skip="), F.col("skip").cast("string"), F.lit("&limit="), F.col("size").cast("string"))
    series = endpoints.select("endpoint_id", "base_url", "list_field", "timeout_s", F.col("page_size").cast("long").alias("size"))
    first = series.withColumn("skip", F.lit(0).cast("long")).withColumn("url", url)
    _request(first, landing, answers, attempts)
    totals = crawl_log(spark, landing).where("skip = 0 AND usable").groupBy("endpoint_id").agg(F.max("total").alias("total"))
    known = series.join(totals, "endpoint_id").where((F.col("total") > F.col("size")) & (F.col("total") / F.col("size") <= P.LARGEST_SERIES))
    _request(P.with_page_starts(known).where("skip > 0").withColumn("url", url), landing, answers, attempts)
    usable = lambda c: F.max(F.when(F.col("usable"), F.col(c))).alias(c)
    return crawl_log(spark, landing).groupBy("endpoint_id", "url").agg(
        F.max("attempt").cast("int").alias("attempts"), usable("response_id"), usable("records")
    )
