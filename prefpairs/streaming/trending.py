"""The articles with the most readers in the past hour, listed anew every ten minutes.

Who read what is kept per ten-minute slice, so the six hours' windows that
share a slice use the same rows.  After each micro-batch only the lists of
windows with new clicks are made again.  They replace the earlier lists, so a
late click corrects what was given out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prefpairs.functions import timekeys as K
from prefpairs.operators.clicks import prepared_clicks
from prefpairs.operators.topk import top_k_per_group
from prefpairs.plans.logs import PREPARED_CLICKS_SQL
from prefpairs.sources.increments import Increments
from prefpairs.streaming.clicks import CLICK_SCHEMA
from prefpairs.streaming.sinks import read_stream, start_batches

WINDOW_SECONDS = 3600

READERS_SCHEMA = "slice bigint, item string, uid string"
LISTS_SCHEMA = "window_end bigint, place int, item string, readers bigint, batch bigint"


def _windows(slice_start: str) -> Column:
    """The ends of the windows that hold a ten-minute slice."""
    start = F.col(slice_start)
    return F.explode(F.sequence(start + K.TEN_MINUTES, start + WINDOW_SECONDS, F.lit(K.TEN_MINUTES)))


def trending_lists(readers: DataFrame, k: int) -> DataFrame:
    """``(window_end, place, item, readers)``: the first ``k`` articles of every window by distinct users."""
    counts = readers.select(_windows("slice").alias("window_end"), "item", "uid").distinct().groupBy("window_end", "item").agg(
        F.count(F.lit(1)).alias("readers"))
    top = top_k_per_group(counts, ["window_end"], [F.desc("readers"), F.asc("item")], k, spread=["item"])
    return top.select("window_end", F.col("place").cast("int").alias("place"), "item", "readers")


def _latest(lists: DataFrame) -> DataFrame:
    """Of every window the list that was made last."""
    last = F.max("batch").over(Window.partitionBy("window_end"))
    return lists.withColumn("_last", last).where("batch = _last").drop("_last")


def _readers_table(spark: SparkSession, work: str) -> Increments:
    # Slices stay together in a snapshot, so that a batch reads only files with slices near its own.
    return Increments(spark, f"{work}/readers", READERS_SCHEMA, DataFrame.distinct,
                      arrange=lambda rows: rows.repartitionByRange("slice", "item"))


def _lists_table(spark: SparkSession, work: str) -> Increments:
    return Increments(spark, f"{work}/lists", LISTS_SCHEMA, _latest)


def start_trending_items(spark: SparkSession, source: str, work: str, k: int = 20, files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the lists over clicks arriving in ``source``; tables and progress live under ``work``."""
    readers, lists = _readers_table(spark, work), _lists_table(spark, work)

    def store(batch: DataFrame, batch_id: int) -> None:
        clicks = prepared_clicks(batch).where(F.col("item").isNotNull())
        readers.put(clicks.select(K.floor_to(F.col("click_ts"), K.TEN_MINUTES).alias("slice"), "item", "uid").distinct(), batch_id)
        new = spark.read.schema(READERS_SCHEMA).parquet(f"{readers.root}/batch_id={batch_id}")
        touched = new.select(_windows("slice").alias("window_end")).distinct()
        first, last = new.agg(F.min("slice"), F.max("slice")).first()
        if first is None:
            return
        near = readers.read().where(F.col("slice").between(first - WINDOW_SECONDS, last + WINDOW_SECONDS))
        changed = touched.select(F.explode(F.sequence(F.col("window_end") - WINDOW_SECONDS, F.col("window_end") - K.TEN_MINUTES,
                                                      F.lit(K.TEN_MINUTES))).alias("slice")).distinct()
        made = trending_lists(near.join(changed, "slice", "left_semi"), k).join(touched, "window_end", "left_semi")
        lists.put(made.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    return start_batches(read_stream(spark, CLICK_SCHEMA, source, files_per_trigger), store, f"{work}/progress", available_now)


def trending_items_stream(spark: SparkSession, source: str, work: str, k: int = 20) -> DataFrame:
    """Takes in everything in ``source`` and returns the current list of every window."""
    start_trending_items(spark, source, work, k).awaitTermination()
    return _lists_table(spark, work).read().drop("batch")


TRENDING_ITEMS_SQL = "WITH " + PREPARED_CLICKS_SQL + """
SELECT window_end, CAST(place AS INT), item, readers FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY readers DESC, item) AS place FROM (
    SELECT click_ts - click_ts % 600 + 600 * n AS window_end, item, count(DISTINCT uid) AS readers
    FROM prepared, range(1, 7) t(n) WHERE item IS NOT NULL GROUP BY ALL))
WHERE place <= 20
"""
