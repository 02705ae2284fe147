"""Quality, mixing and languages: held-out accuracy and exact laws."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prefpairs.llm import language, mixing, quality, sampling
from prefpairs.tables import materialize

DOCS = "doc_id long, text string, source string, lang string"


def test_quality_separates_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    drawn = quality.resample(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    good, bad = ([r.kept for r in drawn if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.9
    assert sum(bad) / len(bad) < 0.35


def test_quality_keeps_whole_rows_and_repeats_its_draw(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    drawn = quality.resample(docs.repartition(3), labels).where("kept")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in drawn.collect()}


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", None, None), (None, "x", None, None)], DOCS)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality.resample(docs, labels).where("kept").count() == 3
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_all_labels_set_the_share_of_good_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "LABELLED_DOCS", 10)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 1000 < 737).cast("int").alias("quality"))
    assert quality.fit_importance(docs, labels.union(labels))[1] == pytest.approx(0.737)


@pytest.mark.parametrize("k", [1, 2, 500, 999, 1000])
def test_kth_largest(spark, k):
    values = spark.range(1000).select((F.floor(F.col("id") / 3) * 0.1).alias("v"))
    assert quality.kth_largest(values, "v", k) == sorted((r.v for r in values.collect()), reverse=True)[k - 1]


def targets_by_hand(sizes, weights=(1, 2, 3), most=3):
    """Shares the total by weight and hands on what exceeds a source's limit, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ -= over
    return target


def test_mix_meets_its_targets(spark):
    sources = ["a"] * 4000 + ["b"] * 40 + ["c"] * 400 + ["Z"] * 900 + [None] * 300 + ["é"] * 3
    docs = [(i, " ".join(["w"] * (i * 7 % 50)), s, None) for i, s in enumerate(sources)]
    frame = spark.createDataFrame([*docs, (-1, None, "only empty", None)], DOCS)
    rows = mixing.mix_sources(frame).collect()
    source = {i: s for i, _, s, _ in docs} | {-1: "only empty"}
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    want = targets_by_hand(dict(size))
    for r in rows:
        assert r.source_size == size[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
    for s, target in want.items():
        assert abs(taken[s] - target) <= 25  # half of the largest document
    again = mixing.mix_sources(frame.repartition(7))
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in rows}
    mixed = mixing.take_mix(frame).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.copies for r in rows if r.copies}


def test_documents_without_an_id_are_mixed_in_small_groups(spark, monkeypatch):
    levels = []

    def watched(frame, *parts):
        stored = materialize(frame, *parts)
        levels.extend([stored[0]] if parts[-1] == "level" else [])
        return stored

    monkeypatch.setattr(mixing, "materialize", watched)
    docs = spark.range(6000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same words").alias("text"),
                                    F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"))
    taken = [mixing.mix_sources(docs.repartition(n)).groupBy("source_size", "target", "copies").count().collect() for n in (3, 5)]
    assert sorted(taken[0]) == sorted(taken[1]) and sum(r["count"] for r in taken[0]) == 6000
    assert max(level.agg(F.max(F.size("s.done"))).first()[0] for level in levels) < 3 * mixing.GROUP_ROWS
    items = docs.select(F.monotonically_increasing_id().alias("row"), F.lit(7).cast("long").alias("key"))
    assert mixing.number_copies(items.repartition(3).withColumn("row", F.monotonically_increasing_id())).select(
        "key").distinct().count() == 6000


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.fit_languages(docs.where(~held_out))
    rows = language.identify_languages(docs.where(held_out), model).join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    odd = [(1, None, None, None), (2, "", None, None), (3, "12 ?!", None, None), (4, "中文" * 40, None, None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(odd, DOCS), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert found[4].rejected and found[4].lang_pred in model.languages


def test_a_language_of_copies_is_known(spark):
    words = {"en": "the island is quiet until evening", "fi": "saari on hiljainen iltaan asti"}
    copies = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(words["fi"] + " "), F.col("id") % 3).alias("text"), F.lit("fi").alias("lang"))
    docs = copies.union(spark.range(50).select("id", F.concat(F.lit(words["en"] + " "), "id"), F.lit("en")))
    sample = sampling.sample_distinct(docs.select("text", "lang"), 400, "lang").groupBy("lang").count().collect()
    assert dict(sample) == {"fi": 3, "en": 50}
    few = sampling.sample_distinct(docs.select("text", "lang"), 0, "lang").collect()
    assert sorted(r.lang for r in few) == ["en", "fi"]
    model = language.fit_languages(docs)
    asked = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(words.values())], DOCS)
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(asked, model).collect()} == {0: "en", 1: "fi"}


def test_no_language_is_known_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None, None)], DOCS)
    rows = language.identify_languages(docs, language.fit_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
