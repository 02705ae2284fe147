"""Ranking models trained on clean pairs: a popularity baseline and BPR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators import bpr
from prefpairs.plans.stored_pairs import CLEAN_BY_DAY_SQL, clean_days
from prefpairs.tables import ensure_checkpoint_dir, materialize


def training_pairs(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Clean pairs of every stored day before ``day``, each day cleaned alone."""
    return clean_days(spark, root).where(F.col("dt") < day)


def popularity_baseline_auc(spark: SparkSession, root: str, day: str = "20240307") -> DataFrame:
    """Pairwise accuracy on ``day``'s clean pairs of ranking items by their
    number of clicked display batches on the earlier days."""
    return _popularity_accuracy(training_pairs(spark, root, day), clean_days(spark, root, [day]))


def _popularity_accuracy(train: DataFrame, test: DataFrame) -> DataFrame:
    popularity = (train.select("uid", "show_ts", F.col("pos_item").alias("item")).distinct()
                  .groupBy("item").agg(F.count(F.lit(1)).alias("pop")))
    pos = popularity.select(F.col("item").alias("pos_item"), F.col("pop").alias("pop_pos"))
    neg = popularity.select(F.col("item").alias("neg_item"), F.col("pop").alias("pop_neg"))
    scored = test.join(pos, "pos_item", "left").join(neg, "neg_item", "left").withColumn(
        "x", F.coalesce(F.col("pop_pos"), F.lit(0)) - F.coalesce(F.col("pop_neg"), F.lit(0)))
    return bpr.pairwise_accuracy(scored)


def train_bpr_factors(spark: SparkSession, root: str, dim: int = 16, epochs: int = 15) -> DataFrame:
    """BPR factors of every user and item of the clean pairs of all stored days.

    Long form, one row per vector component: ``kind`` (user or item), ``id``,
    ``factor`` (0-based position) and ``value``.
    """
    ensure_checkpoint_dir(spark)
    users, items = bpr.train_bpr(clean_days(spark, root), dim=dim, epochs=epochs)
    vectors = (users.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), "vec")
               .unionByName(items.select(F.lit("item").alias("kind"), F.col("item").alias("id"), "vec")))
    return vectors.select("kind", "id", F.posexplode("vec").alias("factor", "value"))


def bpr_holdout_auc(spark: SparkSession, root: str, day: str = "20240307", dim: int = 16,
                    epochs: int = 15) -> DataFrame:
    """Trains BPR on the clean pairs before ``day`` and reports its pairwise
    accuracy on ``day``'s clean pairs, next to the popularity baseline's."""
    ensure_checkpoint_dir(spark)
    # Both models learn from these pairs and are tested on them, so they are cleaned once.
    clean, _ = materialize(clean_days(spark, root).where(F.col("dt") <= day), "bpr", "clean")
    train, test = clean.where(F.col("dt") < day), clean.where(F.col("dt") == day)
    users, items = bpr.train_bpr(train, dim=dim, epochs=epochs)
    model = bpr.pairwise_accuracy(bpr.pair_scores(test, users, items)).select(
        F.lit("bpr").alias("model"), "n_test", "auc")
    baseline = _popularity_accuracy(train, test).select(F.lit("popularity").alias("model"), "n_test", "auc")
    return model.unionByName(baseline)


def recommend_top_items(spark: SparkSession, root: str, k: int = 10, dim: int = 16, epochs: int = 15) -> DataFrame:
    """Per user, the ``k`` best-scoring articles the user has not interacted with in the pairs."""
    ensure_checkpoint_dir(spark)
    pairs, _ = materialize(clean_days(spark, root).select("uid", "pos_item", "neg_item"), "bpr", "clean")
    users, items = bpr.train_bpr(pairs, dim=dim, epochs=epochs)
    seen = (pairs.select("uid", F.col("pos_item").alias("item"))
            .unionByName(pairs.select("uid", F.col("neg_item").alias("item"))))
    return bpr.recommend(users, items, seen, k=k, dim=dim)


POPULARITY_BASELINE_AUC_SQL = """
WITH {clean},
train AS (SELECT * FROM clean WHERE dt < '20240307'),
pop AS (SELECT pos_item AS item, count(*) AS pop FROM (SELECT DISTINCT uid, show_ts, pos_item FROM train) GROUP BY ALL),
test AS (SELECT * FROM clean WHERE dt = '20240307')
SELECT count(*) AS n_test,
       avg(CASE WHEN coalesce(p.pop, 0) > coalesce(n.pop, 0) THEN 1.0
                WHEN coalesce(p.pop, 0) = coalesce(n.pop, 0) THEN 0.5 ELSE 0.0 END) AS auc
FROM test t LEFT JOIN pop p ON p.item = t.pos_item LEFT JOIN pop n ON n.item = t.neg_item
""".replace("{clean}", CLEAN_BY_DAY_SQL)
