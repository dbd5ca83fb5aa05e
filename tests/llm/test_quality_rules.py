import random
import re
from collections import Counter

from pyspark.sql import functions as F

from feedsmith.llm import quality_rules
from tests.llm import rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(
        text.count(c) for c in "#*$%&|<>"
    ), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "é", "😀 ", "\n", "\t", " ", "#", "<x>", " ", "a b a b a ", "!"], k=rng.randint(0, 60)
            )
        ) for _ in range(500)
    ]
    texts += [None, "", " \n \n", "a b c d e " * 30_000, "x" * 200_000]
    out = {r.doc_id: r for r in quality_rules.ledger(rows.documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text


def test_policies_and_ablations_read_the_bits(spark):
    texts = ["one two"] * 3 + [
        "%% ## && ** aa bb cc dd ee ff gg hh"
    ] * 2 + ["%%% a"] + [rows.prose(random.Random(2), 60)] * 4
    ledger = quality_rules.ledger(rows.documents(spark, texts))
    assert ledger.where(quality_rules.passes("v2")).count() == 4
    assert ledger.where(quality_rules.passes("base")).count() == 6
    out = {r.rule: (r.failed, r.only_failed) for r in quality_rules.ablations(ledger).collect()}
    assert out["few_words"] == (4, 3) and out["symbols"] == (3, 2) and out["repeated_lines"] == (0, 0)


def test_odd_and_empty_tables(spark):
    docs = rows.documents(spark, ["a", None])
    assert quality_rules.ledger(rows.clashing(docs)).count() == 4
    assert quality_rules.ledger(docs.limit(0)).count() == 0 == quality_rules.ablations(
        quality_rules.ledger(docs.limit(0))
    ).count()


def test_a_second_run_measures_only_new_and_changed_documents(spark, tmp_path):
    path = tmp_path / "ledger"
    appended = lambda: spark.read.parquet(str(path)).count()
    first = rows.documents(spark, ["a b", "c", None, "a b"])
    assert quality_rules.update_ledger(first, str(path)).count() == 4 == appended()
    assert quality_rules.update_ledger(first, str(path)).count() == 4 == appended()
    # A changed text, a new document, and a repeated row without an id.
    loose = rows.documents(spark, ["x y z"]).withColumn("doc_id", F.lit(None).cast("long"))
    grown = rows.documents(spark, ["a b", "c d", None, "a b", "e"]).unionByName(loose).unionByName(loose)
    out = quality_rules.update_ledger(grown, str(path))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words) for r in out.collect()) == [
        (False, 0, 2), (False, 1, 2), (False, 2, 0), (False, 3, 2), (False, 4, 1), (True, 0, 3), (True, 0, 3)
    ]
    assert appended() == 8
    assert quality_rules.update_ledger(first, str(path), rule_version="2").count() == 4 and appended() == 12
    assert quality_rules.ablations(out).where("rule = 'few_words'").first().failed == 7
