"""Prepare a training corpus: from raw documents to a mix without duplicates, leaks and secrets.

Each stage takes the documents that the one before it kept.  All but the last return the columns of their input.
Rows without a ``doc_id`` cannot be told apart and pass the stages that drop documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm import decontamination, language_id, mixing, secret_scan, simhash
from feedsmith.llm.text import documents
from feedsmith.session import stored


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with columns ``c0``, ``c1``... that no operator's own columns clash with, and the name of the text."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), f"c{docs.columns.index('text')}"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, because they have no letter."""
    rows, text = _numbered(docs)
    found = language_id.classify(rows, language_id.fit(docs), text)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near-duplicates."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    known = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited copies included."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts with a placeholder; all documents stay."""
    rows, text = _numbered(docs)
    found = secret_scan.findings(rows, stored(secret_scan.scan_unseen(docs), "secret-ledger"), text_col=text)
    out = found.withColumn(
        text, secret_scan.redacted(F.col(text), F.col("spans"))
    ).select(*rows.columns).toDF(*docs.columns)
    return _counted(out)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut the sources to their target weights; ``epoch`` numbers the repeats of a document."""
    return _counted(mixing.emit_mix(docs, mixing.mix(docs)))


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, brought up to date."""
    return docs.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    ) if "n_chars" in docs.columns else docs


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once and read by the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
