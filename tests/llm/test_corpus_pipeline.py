"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline as P

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(spark, rows):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], FIELDS)


def test_no_language_is_known(spark):
    docs = made_up(spark, [(1, "the house"), (2, None), (3, "12 !"), (4, "дом"), (5, "")])
    assert sorted(r.doc_id for r in P.known_language(spark, docs, "").collect()) == [1, 4]


def test_rows_that_share_an_id(spark, tmp_path):
    """Copies go by row: neither does a repeated row stay twice, nor a clean row go with another."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    docs = made_up(spark, [(1, one), (1, one), (2, one), (2, two), (3, three), (3, two + " end"), (4, three)])
    kept = P.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, one), (2, two), (3, three)]
    spark.createDataFrame([(7, two)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    clean = P.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in clean.collect()) == [
        (1, one), (1, one), (2, one), (3, three), (4, three)]
