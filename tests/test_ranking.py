"""The pairwise ranker on made-up preferences with a clear structure."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from prefpairs.operators import bpr
from prefpairs.plans import ranking


def made_up_pairs(spark, seed=3):
    # Made up for the test: users of group g prefer items of group g to other items.
    rnd = random.Random(seed)
    groups = {g: [f"g{g}i{k}" for k in range(8)] for g in range(3)}
    rows = []
    for u in range(60):
        g = u % 3
        others = [i for h, items in groups.items() if h != g for i in items]
        for _ in range(30):
            rows.append((f"u{u}", rnd.choice(groups[g]), rnd.choice(others), rnd.randrange(2)))
    return spark.createDataFrame(rows, "uid string, pos_item string, neg_item string, fold int")


def test_bpr_ranks_held_out_pairs(spark):
    pairs = made_up_pairs(spark)
    train, test = pairs.where(F.col("fold") == 0), pairs.where(F.col("fold") == 1)
    users, items = bpr.train_bpr(train, dim=8, epochs=10)
    auc = bpr.pairwise_accuracy(bpr.pair_scores(test, users, items)).collect()[0]["auc"]
    assert auc > 0.9


def test_recommendations_are_exact_top_unseen_items(spark):
    pairs = made_up_pairs(spark)
    users, items = bpr.train_bpr(pairs, dim=8, epochs=5)
    seen = pairs.where(F.col("uid") == "u0").select("uid", F.col("pos_item").alias("item"))
    rec = bpr.recommend(users, items, seen, k=5, dim=8, block_items=7, block_users=11).collect()
    vec = {r["item"]: r["vec"] for r in items.collect()}
    uvec = {r["uid"]: r["vec"] for r in users.collect()}
    seen_items = {r["item"] for r in seen.collect()}
    scores = sorted(((-sum(a * b for a, b in zip(uvec["u0"], v)), i) for i, v in vec.items() if i not in seen_items))
    want = [i for _, i in scores[:5]]
    got = [r["item"] for r in sorted((r for r in rec if r["uid"] == "u0"), key=lambda r: r["rank"])]
    assert got == want
    per_user = {}
    for r in rec:
        per_user[r["uid"]] = per_user.get(r["uid"], 0) + 1
    assert set(per_user.values()) == {5} and len(per_user) == 60


def test_training_in_blocks_equals_a_loop_over_pairs(spark, monkeypatch):
    rnd = random.Random(5)
    rows = [(rnd.choice(["busy", "busy", "u1", "u2"]), f"i{rnd.randrange(6)}", f"i{rnd.randrange(6, 12)}") for _ in range(120)]
    rows += [(None, "i1", "i20"), ("u3", "i1", None)]
    pairs, epochs, dim = spark.createDataFrame(rows, "uid string, pos_item string, neg_item string"), 3, 4
    begin = [{r[0]: r[1] for f in bpr.train_bpr(pairs, dim=dim, epochs=0)[side:side + 1] for r in f.collect()} for side in (0, 1)]
    w, h = begin
    for _ in range(epochs):
        to_user, to_item = {u: [] for u in w}, {i: [] for i in h}
        for u, i, j in rows:
            if None not in (u, i, j):
                d = [a - b for a, b in zip(h[i], h[j])]
                c = 1 / (1 + math.exp(sum(a * b for a, b in zip(w[u], d))))
                to_user[u].append([c * x for x in d])
                to_item[i].append([c * x for x in w[u]])
                to_item[j].append([-c * x for x in w[u]])
        w, h = ({key: [v + 0.5 * (sum(g[k] for g in grads[key]) / max(len(grads[key]), 1) - 0.01 * v) for k, v in enumerate(vec)]
                 for key, vec in vectors.items()} for vectors, grads in ((w, to_user), (h, to_item)))

    plans, write = [], bpr.materialize
    monkeypatch.setattr(bpr, "materialize", lambda df, *parts: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, *parts))[1])
    users, items = bpr.train_bpr(pairs, dim=dim, epochs=epochs, block_pairs=9)
    for got, want in ((users, w), (items, h)):
        found = {r[0]: r[1] for r in got.collect()}
        assert found.keys() == want.keys()
        assert all(found[key] == pytest.approx(want[key]) for key in want)
    # Pairs are joined with no vectors in an epoch.
    assert not any("Join" in plan for plan in plans[1:-1])


def test_blocks_return_only_unseen_items(spark, monkeypatch):
    scored, rank = [], bpr.top_k_per_group
    monkeypatch.setattr(bpr, "top_k_per_group", lambda df, *args, **named: (scored.append(df.count()), rank(df, *args, **named))[1])
    users = spark.createDataFrame([("u", [1.0]), ("v", [1.0])], "uid string, vec array<double>")
    items = spark.createDataFrame([(f"i{n:02}", [float(n // 2)]) for n in range(40)], "item string, vec array<double>")
    seen = items.where("item >= 'i10'").selectExpr("'u' AS uid", "item")
    best = bpr.recommend(users, items, seen.union(seen), k=3, dim=1).orderBy("uid", "rank").collect()
    assert [(r.uid, r.item) for r in best] == [("u", "i08"), ("u", "i09"), ("u", "i06"), ("v", "i38"), ("v", "i39"), ("v", "i36")]
    assert scored == [6]


def test_vectors_travel_in_five_bytes_a_component(spark, monkeypatch):
    sent, write = [], bpr.materialize

    def watch(df, *parts):
        frame, path = write(df, *parts)
        if "parcels" in parts:
            # A vector's own bytes and those of its counts, for each block that uses it.
            sent.append(frame.selectExpr("sum(length(vec) + length(exponent) + length(place) + length(uses) + length(copies)) / sum(length(place) / 4)").first()[0])
        return frame, path

    monkeypatch.setattr(bpr, "materialize", watch)
    bpr.train_bpr(made_up_pairs(spark), dim=16, epochs=1)
    assert sent == [5 * 16 + 18]


def test_holdout_cleans_pairs_once_for_both_models(spark, tmp_path, monkeypatch):
    rnd = random.Random(7)
    # Made-up stored pairs: two days to learn from, the test day and a later day that counts for neither.
    lines = [(dt, "\x01".join((f"u{rnd.randrange(9)}", f"item{rnd.randrange(12)}", f"item{rnd.randrange(12)}", str(rnd.randrange(10**6)))))
             for dt in ("20240305", "20240306", "20240307", "20240308") for _ in range(80)]
    spark.createDataFrame(lines, "dt string, line string").write.parquet(str(tmp_path / "pair_lines.parquet"))
    want = ranking.popularity_baseline_auc(spark, str(tmp_path)).first()
    cleaned, clean = [], ranking.clean_days
    monkeypatch.setattr(ranking, "clean_days", lambda *args: (cleaned.append(args), clean(*args))[1])
    got = {r["model"]: r for r in ranking.bpr_holdout_auc(spark, str(tmp_path), dim=4, epochs=1).collect()}
    assert len(cleaned) == 1
    assert (got["popularity"]["n_test"], got["popularity"]["auc"]) == (want["n_test"], want["auc"])
    assert got["bpr"]["n_test"] == want["n_test"] > 0
