"""The command line finds every named query of the job modules."""

from __future__ import annotations


def test_cli_writes_a_query(spark, sf0001, tmp_path):
    from feedsmith.__main__ import main

    out = str(tmp_path / "out")
    main(["dropped_row_count", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 1
