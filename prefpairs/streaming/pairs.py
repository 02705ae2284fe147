"""Detail-page pairs kept current while clicks and impressions arrive.

Both logs are read as one stream.  Each micro-batch is appended to a raw
table (one folder per batch, replaced if the batch is replayed) partitioned
by ``dt`` and a hash bucket of ``uid``.  The pairs of every (dt, bucket) the
batch touched are then recomputed from the raw table with the batch
operators and replace those partitions of the output table, so an
attribution moved by a later click replaces the pairs it gave before, and a
replayed batch writes the same result again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prefpairs.operators import attribution, clicks as C, neighbours
from prefpairs.streaming.clicks import CLICK_SCHEMA
from prefpairs.streaming.sinks import read_stream
from prefpairs.tables import discard, materialize, path_exists

DETAIL_SCHEMA = "show_ts bigint, item string, uid string, group_id int, slot int, dt string"
RAW_SCHEMA = ("source string, click_ts bigint, show_ts bigint, uid string, referrer string, url string, "
              "item string, group_id int, slot int, batch_id long, dt string, ub int")
PAIRS_SCHEMA = "uid string, pos_item string, neg_item string, show_ts bigint, dt string, ub int"

# Hash buckets of uid inside a day; a batch recomputes only the buckets it touched.
USER_BUCKETS = 64


def _tagged(spark: SparkSession, clicks_source: str, shows_source: str, files_per_trigger: int | None,
            user_buckets: int) -> DataFrame:
    def stream(schema: str, path: str) -> DataFrame:
        return read_stream(spark, schema, path, files_per_trigger)

    clicks = stream(CLICK_SCHEMA, clicks_source).select(
        F.lit("click").alias("source"), "click_ts", F.lit(None).cast("bigint").alias("show_ts"), "uid", "referrer",
        "url", F.lit(None).cast("string").alias("item"), F.lit(None).cast("int").alias("group_id"),
        F.lit(None).cast("int").alias("slot"), "dt")
    shows = stream(DETAIL_SCHEMA, shows_source).select(
        F.lit("detail").alias("source"), F.lit(None).cast("bigint").alias("click_ts"), "show_ts", "uid",
        F.lit(None).cast("string").alias("referrer"), F.lit(None).cast("string").alias("url"), "item",
        "group_id", "slot", "dt")
    both = clicks.unionByName(shows)
    return both.withColumn("ub", F.pmod(F.xxhash64("uid"), F.lit(user_buckets)).cast("int"))


def _pairs_of(raw: DataFrame, user_buckets: int) -> DataFrame:
    clicks = raw.where(F.col("source") == "click").select("click_ts", "uid", "referrer", "url", "dt")
    shows = raw.where(F.col("source") == "detail").select("show_ts", "item", "uid", "group_id", "slot", "dt", "ub")
    attributed = attribution.attribute_detail_clicks(C.prepared_clicks(clicks), shows)
    pairs = neighbours.detail_pairs(attributed, shows)
    return pairs.withColumn("ub", F.pmod(F.xxhash64("uid"), F.lit(user_buckets)).cast("int"))


def _process(spark: SparkSession, raw_root: str, out_root: str, user_buckets: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("dt", "ub").parquet(f"{raw_root}/batch_id={batch_id}")
        touched = [(r["dt"], r["ub"]) for r in batch.select("dt", "ub").distinct().collect()]
        if not touched:
            return
        raw = spark.read.schema(RAW_SCHEMA).option("basePath", raw_root).parquet(raw_root)
        pairs, staged = materialize(_pairs_of(raw.where(_touched_partitions(touched)), user_buckets).select(
            "uid", "pos_item", "neg_item", "show_ts", "dt", "ub"), "detail_pairs")
        (pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "ub").parquet(out_root))
        _clear_empty(spark, out_root, touched, pairs)
        discard(spark, staged)
    return run


def _touched_partitions(touched: list[tuple[str, int]]) -> Column:
    """A filter with literal partition values, so that only these folders are listed and read."""
    buckets: dict[str, list[int]] = {}
    for dt, ub in touched:
        buckets.setdefault(dt, []).append(ub)
    return reduce(or_, [(F.col("dt") == dt) & F.col("ub").isin(ubs) for dt, ubs in buckets.items()])


def _clear_empty(spark: SparkSession, out_root: str, touched, pairs: DataFrame) -> None:
    """Replaces the touched partitions that now have no pairs with an empty one."""
    written = {(r["dt"], r["ub"]) for r in pairs.select("dt", "ub").distinct().collect()}
    empty = spark.createDataFrame([], "uid string, pos_item string, neg_item string, show_ts bigint")
    for dt, ub in touched:
        path = f"{out_root}/dt={dt}/ub={ub}"
        if (dt, ub) not in written and path_exists(spark, path):
            empty.write.mode("overwrite").parquet(path)


def start_detail_pairs(spark: SparkSession, clicks_source: str, shows_source: str, work_root: str,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       user_buckets: int = USER_BUCKETS) -> StreamingQuery:
    """Starts the pair stream; raw rows, output and checkpoint live under ``work_root``.

    A micro-batch recomputes every (day, user bucket) it touches, so more
    ``user_buckets`` mean less recomputation per batch and more, smaller
    output folders.  Keep the value fixed for the life of ``work_root``.
    """
    stream = _tagged(spark, clicks_source, shows_source, files_per_trigger, user_buckets)
    writer = (stream.writeStream.option("checkpointLocation", f"{work_root}/checkpoint")
              .foreachBatch(_process(spark, f"{work_root}/raw", f"{work_root}/pairs", user_buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def detail_pairs_result(spark: SparkSession, work_root: str) -> DataFrame:
    out = f"{work_root}/pairs"
    if not path_exists(spark, out):
        return spark.createDataFrame([], "dt string, uid string, pos_item string, neg_item string, show_ts bigint")
    rows = spark.read.schema(PAIRS_SCHEMA).option("basePath", out).parquet(out)
    return rows.select("dt", "uid", "pos_item", "neg_item", "show_ts")


def stream_detail_pairs(spark: SparkSession, clicks_source: str, shows_source: str, work_root: str) -> DataFrame:
    """Processes everything that has arrived and returns the current pairs."""
    start_detail_pairs(spark, clicks_source, shows_source, work_root).awaitTermination()
    return detail_pairs_result(spark, work_root)
