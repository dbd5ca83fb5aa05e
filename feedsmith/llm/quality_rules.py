"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document and version of the rules.  The stored ledger holds the measurements and
one failure bit per rule; a policy is a named mask of rules.  Applying another policy, or asking what
a rule alone removes, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.text import WORD, documents, let
from feedsmith.session import exists, work_path

SPACE = r"[\x20\x09-\x0D]"
#: Words of the windows whose repeats are counted.
WINDOW = 5

#: Failure condition of every rule over the measurements; a rule's bit is its place in this list.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "shouting": "2 * n_exclaimed > n_words",
}
#: To be raised whenever a rule or a measurement changes, so that stored documents are measured anew.
RULE_VERSION = "1"
#: Versions of the policy: the rules that a document must not fail.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "word_length", "symbols"),
    "v2": tuple(RULES),
}
CURRENT = "v2"


def mask(policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> int:
    """Rule bits of a policy."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in policies[policy])


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window found twice or more in the text."""
    n = F.size(words)
    places = F.sequence(F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(1)))
    window = lambda i: F.xxhash64(*(F.get(words, i + k - 1) for k in range(WINDOW)))

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(
            starts,
            F.slice(starts, F.lit(2), F.size(starts)),
            lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda s, x: s + x)

    def repeated(rows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return let(F.array_sort(F.transform(twice, lambda x: x["i"])), covered)

    def counted(hashes: Column) -> Column:
        rows = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")
        ).otherwise(let(rows, repeated))

    return F.when(n <= WINDOW, F.lit(0).cast("long")).otherwise(let(F.transform(places, window), counted))


def _lines(text: Column) -> Column:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")
        ),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document, one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words in five-word windows
    that occur again in the text), ``n_exclaimed`` (words that end in ``!``) and ``failed_bits``.  A null text
    counts as empty; such a text fails only the rule on few words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    both = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).alias("repeats")))
    measured = rows.select(
        "doc_id",
        both.alias("words"),
        (F.char_length("text") - count(SPACE)).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        _lines(F.col("text")).alias("lines"),
        count(rf"!(?={SPACE}|$)").alias("n_exclaimed"),
    )
    measured = measured.select(
        *("doc_id", F.col("words.n").alias("n_words"), "word_chars", "n_symbols"),
        *(
            F.col("lines.n").alias("n_lines"),
            F.col("lines.dup").alias("n_dup_lines"),
            F.col("words.repeats").alias("n_repeat_words"),
            "n_exclaimed",
        ),
    )
    bits = sum(F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values()))
    return measured.withColumn("failed_bits", bits.cast("long"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclaimed", "failed_bits")


def _addressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``content``, the hash that tells whether a document has changed."""
    return docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("content"))


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["content"] == b["content"])


def update_ledger(docs: DataFrame, path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Measure the documents that the ledger at ``path`` lacks under this rule version, and append them there.

    Returns the ledger rows of ``docs``, one per row.  A document is known by ``doc_id`` and text, so a changed text is
    measured anew.  One call at a time may write to a ledger.
    """
    spark, rows = docs.sparkSession, _addressed(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, content string, rule_version string, {', '.join(f'{m} long' for m in MEASURES)}"

    def known() -> DataFrame:
        # Repeated documents are stored once for each row, all with the same measurements.
        stored = spark.read.schema(schema).parquet(path).where(F.col("rule_version") == rule_version)
        return stored.dropDuplicates(["doc_id", "content"])

    new = rows
    if exists(spark, path):
        seen = known().select("doc_id", "content")
        new = rows.join(seen, _same_document(rows, seen), "left_anti")
    keyed = new.select(F.struct("doc_id", "content").alias("key"), "text")
    measured = ledger(keyed, "key").select("doc_id.*", F.lit(rule_version).alias("rule_version"), *MEASURES)
    measured.write.mode("append").parquet(path)
    asked, found = rows.drop("text"), known()
    return asked.join(found, _same_document(asked, found)).select(asked["doc_id"], *MEASURES)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy removes: ``(rule, failed, only_failed)``.

    ``only_failed`` counts documents that no other rule of the policy removes: what would come back without
    the rule.  Documents are first grouped by their failure bits, so the work does not grow with the rules.
    """
    own = F.col("failed_bits").bitwiseAND(F.lit(mask(policy))).alias("bits")
    groups = rows.groupBy(own).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[policy]))
    each = groups.select("bits", "count", F.inline(rules))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_failed"),
    )


def rule_ledger(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Measurements of every document, and whether the base and the current policy keep it.

    With a ``ledger_path`` kept from run to run, only new and changed documents are measured.
    """
    base = ~passes("base")
    found = update_ledger(documents(spark, data_dir), ledger_path or work_path(spark, "quality-ledger"))
    return found.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(base.alias("base_failed"), (~base & passes(CURRENT)).alias("kept"), "n_lines", "n_exclaimed", "failed_bits"),
    )
