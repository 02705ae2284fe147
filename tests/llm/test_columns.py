"""Extra columns whose names the operators use themselves pass through unchanged."""

from __future__ import annotations

from prefpairs.llm import exact_dedup, quality

DOCS = "doc_id long, text string, kept string, good string, log_weight string, keep_id string, all_columns string, _id string"


def test_clashing_columns_stay(spark):
    rows = [(1, "some words", "k", "g", "w", "i", "a", "x"), (2, "somewords", None, "g", "w", "i", "a", "x"),
            (3, None, "k", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == [rows[0], rows[2]]
    assert sorted(map(tuple, quality.keep_good_documents(docs, labels).collect())) == rows
    assert quality.resample(docs, labels).columns == ["doc_id", "log_weight", "kept"]
