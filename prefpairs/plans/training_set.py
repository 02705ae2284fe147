"""Clean pairs as integers, for trainers outside the cluster.

Users and items are numbered from 0 in the order in which they first appear, by
day and then by text.  The dictionaries are stored by that day.  A later day
continues where the days before it ended, so no number ever changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators.ordered import numbered
from prefpairs.plans.stored_pairs import CLEAN_BY_DAY_SQL, clean_days
from prefpairs.tables import fresh_dir, materialize, path_exists

DICTIONARY_SCHEMA = "no bigint, value string, dt string"


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``(no, value, dt)`` of all numbered strings; ``dt`` is the first day that has them."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], DICTIONARY_SCHEMA)
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path)


def _number_new(values: DataFrame, path: str, first_day: str) -> DataFrame:
    """Numbers the strings in ``values`` (value, dt) that no day before ``first_day`` has, and returns the dictionary."""
    spark = values.sparkSession
    known = read_dictionary(spark, path).where(F.col("dt") < first_day)
    start = known.agg(F.max("no")).first()[0]
    seen = values.groupBy("value").agg(F.min("dt").alias("dt"))
    new = numbered(seen.join(known.select("value"), "value", "left_anti"), ["dt", "value"], "no", 0 if start is None else start + 1)
    _replace_days(new.select("no", "value", "dt"), path)
    return read_dictionary(spark, path)


def encode_pairs(pairs: DataFrame, out_root: str) -> DataFrame:
    """Encodes clean pairs of one or more days and stores them under ``<out_root>/pairs/dt=<day>``.

    ``pairs`` has ``uid``, ``pos_item``, ``neg_item``, ``show_ts`` and ``dt``.  Add
    days in calendar order.  Encoding the same days again gives the same
    numbers.  The dictionaries lie in ``<out_root>/users`` and ``<out_root>/items``.
    """
    spark = pairs.sparkSession
    clean, _ = materialize(pairs.select("uid", "pos_item", "neg_item", "show_ts", "dt"), "training_set")
    first_day = clean.agg(F.min("dt")).first()[0]
    if first_day is None:
        return spark.createDataFrame([], "dt string, user_no bigint, pos_no bigint, neg_no bigint, show_ts bigint")
    users = _number_new(clean.select(F.col("uid").alias("value"), "dt"), f"{out_root}/users", first_day)
    items = _number_new(clean.select(F.col("pos_item").alias("value"), "dt").union(clean.select("neg_item", "dt")),
                        f"{out_root}/items", first_day)
    encoded = clean
    for column, dictionary, name in (("uid", users, "user_no"), ("pos_item", items, "pos_no"), ("neg_item", items, "neg_no")):
        encoded = encoded.join(dictionary.select(F.col("value").alias(column), F.col("no").alias(name)), column)
    out, _ = materialize(encoded.select("dt", "user_no", "pos_no", "neg_no", "show_ts"), "training_set")
    _replace_days(out, f"{out_root}/pairs")
    return out


def encode_training_pairs(spark: SparkSession, root: str, days: list[str] | None = None, out_root: str | None = None) -> DataFrame:
    """The clean pairs of the given days, or of all, each day cleaned alone, with numbers for users and items."""
    return encode_pairs(clean_days(spark, root, days), out_root or fresh_dir(spark, "prefpairs", "training_set"))


ENCODE_TRAINING_PAIRS_SQL = "WITH " + CLEAN_BY_DAY_SQL + """,
users AS (SELECT uid, row_number() OVER (ORDER BY min(dt), uid) - 1 AS no FROM clean GROUP BY uid),
items AS (
  SELECT item, row_number() OVER (ORDER BY min(dt), item) - 1 AS no
  FROM (SELECT pos_item AS item, dt FROM clean UNION ALL SELECT neg_item, dt FROM clean) GROUP BY item)
SELECT c.dt, u.no, p.no, n.no, c.show_ts
FROM clean c JOIN users u USING (uid) JOIN items p ON p.item = c.pos_item JOIN items n ON n.item = c.neg_item
"""
