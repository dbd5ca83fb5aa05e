"""Document quality by hierarchical empirical Bayes.

The evidence of a document is the log-likelihood ratio of its measurements.  Its prior comes from the site and the
section it stands in: their mean qualities, with sparse sections shrunk toward their site and sparse
sites toward the corpus, by as much as the spread between them warrants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import WORD, documents, fold, labels, let
from feedsmith.session import stored

#: Share of documents that no label or evidence can push below or above, so that one site never decides alone.
FLOOR = 0.01
#: Pseudo-counts of every level of a measurement in either class.
SMOOTHING = 0.5
MAX_LEVEL = 30
MEASURES = ("length", "word_length", "symbols", "capitals", "distinct_words", "distinct_lines")


def measure(docs: DataFrame, site: Column, section: Column) -> DataFrame:
    """``(doc_id, site, section, levels)``: each measurement of ``MEASURES`` cut to a whole level.

    A null text counts as empty.  A null site or section is one of its own.
    """
    rows = docs.select(
        "doc_id", site.alias("site"), section.alias("section"), F.coalesce("text", F.lit("")).alias("text")
    )
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    share = lambda part, whole, steps: F.floor(steps * part / F.greatest(whole, F.lit(1))).cast("int")
    unlike = lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))
    rows = rows.select(
        *("doc_id", "site", "section", F.char_length("text").alias("chars")),
        let(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), unlike).alias("words"),
        let(F.filter(F.split("text", "\n", -1), lambda x: F.char_length(x) > 0), unlike).alias("lines"),
        count(r"[^\p{L}\p{N}\s.,;:'\"()-]").alias("symbols"),
        count(r"\p{Lu}").alias("capitals"),
    )
    words, lines = F.col("words.n"), F.col("lines.n")
    levels = F.array(
        F.floor(F.log2(words + 1)).cast("int"),
        share(F.col("chars"), words, 1),
        share(F.col("symbols"), words, 10),
        share(F.col("capitals"), F.col("chars"), 20),
        share(F.col("words.distinct"), F.sqrt(words.cast("double")), 1),
        share(F.col("lines.distinct"), lines, 10),
    )
    return rows.select(
        "doc_id", "site", "section", F.transform(levels, lambda x: F.least(x, F.lit(MAX_LEVEL))).alias("levels")
    )


def fit(measured: DataFrame, marks: DataFrame) -> tuple[list[list[float]], float]:
    """Log-likelihood ratios ``[measure][level]``, and the share of good documents.

    ``marks`` holds ``(doc_id, quality)``; null labels are ignored.
    """
    known = measured.join(
        marks.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id"
    )
    counts = known.select("quality", F.posexplode("levels").alias("measure", "level")).groupBy("measure", "level").agg(
        F.sum("quality").alias("good"), F.count("quality").alias("n")
    )
    total = counts.where("measure = 0").agg(F.sum("good"), F.sum("n")).first()
    good, n = total[0] or 0, total[1] or 0
    side = lambda part, whole: F.log((part + SMOOTHING) / (whole + 20 * SMOOTHING))
    found = counts.select(
        "measure", "level", (side(F.col("good"), good) - side(F.col("n") - F.col("good"), n - good)).alias("weight")
    ).collect()
    weights = [[0.0] * (MAX_LEVEL + 1) for _ in MEASURES]
    for r in found:
        weights[r.measure][r.level] = r.weight
    return weights, (good + 1) / (n + 2)


def logit(p: Column) -> Column:
    p = F.greatest(F.lit(FLOOR), F.least(F.lit(1 - FLOOR), p))
    return F.log(p / (1 - p))


def sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _strength(groups: DataFrame, parent: Column) -> float:
    """Pseudo-documents that a parent's mean is worth, by the spread of group means around it (method of moments).

    Groups that differ no more than chance would have it get a strong parent.
    """
    spread = F.sum((F.col("total") / F.col("n") - parent) ** 2 * F.col("n"))
    row = groups.agg(
        spread.alias("spread"),
        F.sum(parent * (1 - parent)).alias("noise"),
        F.sum("n").alias("n"),
        F.sum(parent * (1 - parent) * F.col("n")).alias("within"),
    ).first()
    if not row.n or not row.within:
        return 1.0
    between = (row.spread - row.noise) / row.n
    return float(min(1e4, max(1.0, row.within / row.n / between if between > 0 else 1e4)))


def score_quality(measured: DataFrame, weights: list[list[float]], share: float) -> DataFrame:
    """Posterior quality of every document: ``(doc_id, site, section, evidence, prior, score, predicted)``.

    Site and section means are taken over all documents, each counting with the probability that its own
    evidence gives.  A document is left out of the means of its site and section that judge it, so the only document
    of a site has the corpus mean as its prior.  Repeated rows each count and keep a row; no rows give none.
    """
    table = F.array(*(F.array(*map(F.lit, row)) for row in weights))
    evidence = F.aggregate(
        F.transform("levels", lambda level, i: F.get(F.get(table, i), level)), F.lit(0.0), lambda a, x: a + x
    )
    rows = measured.select("doc_id", "site", "section", evidence.alias("evidence"))
    rows = stored(rows.withColumn("own", sigmoid(F.col("evidence") + logit(F.lit(share)))), "quality-evidence")

    sections = rows.groupBy("site", "section").agg(F.sum("own").alias("total"), F.count("own").alias("n"))
    sites = sections.groupBy("site").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    overall = sites.agg(F.sum("total") / F.sum("n")).first()[0] or share
    for_site = _strength(sites, F.lit(overall))
    site_mean = (F.col("total") + for_site * overall) / (F.col("n") + for_site)
    means = sites.select(
        F.col("site").alias("of_site"), F.col("total").alias("site_total"), F.col("n").alias("site_n"), site_mean.alias("site_mean")
    )
    sections = sections.join(means, F.col("site").eqNullSafe(F.col("of_site"))).select(
        "of_site", F.col("section").alias("of_section"), "total", "n", "site_total", "site_n", "site_mean"
    )
    for_section = _strength(sections, F.col("site_mean"))

    placed = rows.join(
        sections, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section"))
    )
    site_prior = (F.col("site_total") - F.col("own") + for_site * overall) / (F.col("site_n") - 1 + for_site)
    prior = (F.col("total") - F.col("own") + for_section * site_prior) / (F.col("n") - 1 + for_section)
    placed = placed.withColumn("prior", prior).withColumn("score", sigmoid(F.col("evidence") + logit(F.col("prior"))))
    return placed.select(
        "doc_id",
        "site",
        "section",
        "evidence",
        "prior",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: its source is the site, its language the section.  A fifth of the ids is held out from learning."""
    measured = stored(measure(documents(spark, data_dir), F.col("source"), F.col("lang")), "quality-measures")
    weights, share = fit(measured, labels(spark, data_dir).where(fold("doc_id", 5) != 0))
    scored = score_quality(measured, weights, share)
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        "predicted",
        "evidence",
        "prior",
        "site",
        "section",
    )
