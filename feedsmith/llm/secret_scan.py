"""Find secrets in every version of every document, scanning equal contents once.

A text is addressed by its SHA-256.  The ledger holds the findings of every scanned pair of content and rule
version, so a later run scans only contents or rules that are new, and findings are joined back to all
documents with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import documents, let
from feedsmith.session import exists, work_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its group ``group`` has at least ``least`` characters.

    Only texts with a match of ``hint``, by default the pattern itself, are searched.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str | None = None


BASE = (
    Rule(
        "assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
#: Kinds beyond the base ones: key blocks, tokens with a known prefix, signed tokens, and logins in addresses.
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("prefixed", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]+", 0, 20),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("login", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%-]+@", 0, 8),
)
RULES = BASE + MORE
RULE_VERSION = "1"
PLACEHOLDER = "[secret]"
LEDGER = "blob string, rule_version string, spans array<struct<start: int, kind_no: int, end: int>>"


def content_id(text: Column) -> Column:
    """Address of a text; a null text is the empty one."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _running(values: Column, combine) -> Column:
    """Running totals of an array under ``combine``, in log(n) passes: each adds what lies 1, 2, 4... places before."""
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    shifts = F.transform(F.sequence(F.lit(0), passes), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(
        shifts,
        values,
        lambda a, s: F.transform(a, lambda x, i: F.when(i >= s, combine(x, F.get(a, i - s))).otherwise(x)),
    )


def _spans(text: Column, rule: Rule, kind_no: int) -> Column:
    """Leftmost matches of a rule that do not overlap, less those that are too short."""
    pattern = F.lit(rule.pattern)
    lengths = lambda x: F.transform(x, lambda s: F.char_length(s))
    # What lies between the matches says where they start.
    parts = F.struct(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("hit"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("size"),
    )

    def placed(p: Column) -> Column:
        both = F.zip_with(F.slice(p["gap"], F.lit(1), F.size(p["hit"])), p["hit"], lambda g, h: g + h)
        ends = _running(both, lambda a, b: a + b)
        rows = F.transform(
            F.arrays_zip(ends.alias("end"), p["hit"].alias("hit"), p["size"].alias("size")),
            lambda x: F.struct(
                (x["end"] - x["hit"]).alias("start"),
                F.lit(kind_no).alias("kind_no"),
                x["end"].alias("end"),
                x["size"].alias("size"),
            ),
        )
        kept = F.filter(rows, lambda x: x["size"] >= rule.least)
        return F.transform(
            kept, lambda x: F.struct(x["start"].alias("start"), x["kind_no"].alias("kind_no"), x["end"].alias("end"))
        )

    none = F.expr("CAST(array() AS array<struct<start: int, kind_no: int, end: int>>)")
    return F.when(text.rlike(rule.hint or rule.pattern), let(parts, placed)).otherwise(none)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows for ``(blob, text)``: all spans by start, then by the order of the rules; characters, end exclusive."""
    found = F.array_sort(F.concat(*(_spans(F.col("text"), rule, i) for i, rule in enumerate(rules))))
    return blobs.select("blob", F.lit(rule_version).alias("rule_version"), found.alias("spans"))


def scan_unseen(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION
) -> DataFrame:
    """Ledger rows for the contents of ``docs`` that ``ledger`` lacks under this rule version, to be appended to it.

    Equal contents are scanned once.  A null text is the empty content.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = docs.select(content_id(F.col("text")).alias("blob"), text.alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == rule_version).select("blob"), "blob", "left_anti")
    return scan(blobs.dropDuplicates(["blob"]), rules, rule_version)


def update_ledger(
    docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION
) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, append it there, and return the whole ledger.

    The ledger begins with the first call.  Contents that a failed call had appended are not scanned again.  One call at a
    time may write to a ledger.
    """
    spark = docs.sparkSession
    read = lambda: spark.read.schema(LEDGER).parquet(path)
    scan_unseen(docs, read() if exists(spark, path) else None, rules, rule_version).write.mode("append").parquet(path)
    return read()


def findings(docs: DataFrame, ledger: DataFrame, rule_version: str = RULE_VERSION, text_col: str = "text") -> DataFrame:
    """``docs`` with ``blob`` and ``spans`` of their contents; input columns of these names are replaced.

    The ledger has one row per content and rule version, as ``scan_unseen`` makes them.
    """
    found = ledger.where(F.col("rule_version") == rule_version).select("blob", "spans")
    return docs.drop("blob", "spans").withColumn("blob", content_id(F.col(text_col))).join(found, "blob")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every stretch covered by spans replaced by one placeholder."""

    def pieces(reach: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        part = lambda x, i: F.when(
            x["start"] >= before(i),
            F.concat(F.substring(text, before(i) + 1, x["start"] - before(i)), F.lit(PLACEHOLDER)),
        ).otherwise("")
        rest = F.substring(text, F.element_at(reach, -1) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    reach = _running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, let(reach, pieces)).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans.

    With a ``ledger_path`` kept from run to run, only contents that no earlier run scanned are scanned.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    ledger = update_ledger(docs, ledger_path or work_path(spark, "secret-ledger"))
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind_no"]), x["start"], x["end"])), ","
    )
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind_no"] == k)).cast("long")
    base = F.filter("spans", lambda x: x["kind_no"] < len(BASE))
    return findings(docs, ledger).select(
        *("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex")),
        *(
            F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
            written(F.col("spans")).alias("spans"),
            "blob",
        ),
    )
