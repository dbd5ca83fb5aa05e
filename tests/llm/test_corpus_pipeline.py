import random

import corpus_pipeline
from tests.llm import rows


def test_every_decision_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = [rows.prose(rng, 80) for _ in range(40)]
    item = rows.prose(rng, 30)
    texts += [
        texts[3], texts[3], f"{texts[4][:50]} {item}", "123 %%", None, texts[5] + " password = hunter22x"
    ]  # a made-up password
    docs = rows.documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert not {40, 41, 42, 43, 44} & {r.doc_id for r in out}
    assert not any("hunter22x" in r.text for r in out) and all(r.n_chars == len(r.text) for r in out)
    assert sum(len(r.text.split()) for r in out) > 2000


def test_stages_keep_the_columns_of_odd_tables(spark, tmp_path):
    spark.createDataFrame(
        [(1, "no such words here")], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = rows.clashing(rows.documents(spark, ["the thing on", "other words", "", None]))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, str(tmp_path))
            assert kept.columns == table.columns
            kept.collect()
        corpus_pipeline.mix_sources(spark, table, str(tmp_path)).collect()
