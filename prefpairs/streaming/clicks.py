"""Real-time click counts per ten-minute bucket, click kind and channel.

Every micro-batch counts its clicks by (bucket, kind, channel, uid).  These
counts add up over batches; distinct users are the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prefpairs.functions import timekeys as K
from prefpairs.operators.clicks import prepared_clicks
from prefpairs.streaming.sinks import read_counts, read_stream, start_counts

CLICK_SCHEMA = "click_ts bigint, uid string, referrer string, url string, dt string"


def clicks_by_user(clicks: DataFrame) -> DataFrame:
    """Clicks per (bucket_start, kind, channel, uid)."""
    rows = prepared_clicks(clicks).withColumn("bucket_start", K.floor_to(F.col("click_ts"), K.TEN_MINUTES))
    return rows.groupBy("bucket_start", "kind", "channel", "uid").agg(F.count(F.lit(1)).alias("n"))


def start_click_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    clicks = read_stream(spark, CLICK_SCHEMA, source, files_per_trigger)
    return start_counts(clicks, clicks_by_user, sink, checkpoint, available_now)


def click_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    state = read_counts(spark, sink, ["bucket_start", "kind", "channel", "uid"],
                        "bucket_start bigint, kind string, channel string, uid string, n bigint")
    return state.groupBy("bucket_start", "kind", "channel").agg(
        F.sum("n").cast("long").alias("clicks"), F.count("uid").alias("users"))


def stream_click_counts(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Processes everything in ``source`` and returns the counts; a rerun resumes from the checkpoint."""
    start_click_counts(spark, source, sink, checkpoint).awaitTermination()
    return click_counts_result(spark, sink)
