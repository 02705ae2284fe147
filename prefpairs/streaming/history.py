"""Every user's reading history, kept current while clicks arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prefpairs.operators.clicks import prepared_clicks
from prefpairs.plans.logs import PREPARED_CLICKS_SQL
from prefpairs.sources.increments import COMPACT_AFTER, Increments
from prefpairs.streaming.clicks import CLICK_SCHEMA
from prefpairs.streaming.sinks import read_stream, start_batches

HISTORY_SCHEMA = "uid string, item string, first_ts bigint, last_ts bigint, clicks bigint"


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid", "item").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                           F.sum("clicks").alias("clicks"))


def history_table(spark: SparkSession, table: str, compact_after: int = COMPACT_AFTER) -> Increments:
    """The stored history; its ``read()`` gives what was read up to the last finished batch."""
    return Increments(spark, table, HISTORY_SCHEMA, _merged, compact_after)


def start_user_history(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int | None = None,
                       available_now: bool = True, compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    history = history_table(spark, table, compact_after)

    def store(batch: DataFrame, batch_id: int) -> None:
        clicks = prepared_clicks(batch).where(F.col("item").isNotNull())
        history.put(_merged(clicks.select("uid", "item", F.col("click_ts").alias("first_ts"), F.col("click_ts").alias("last_ts"),
                                          F.lit(1).cast("long").alias("clicks"))), batch_id)

    return start_batches(read_stream(spark, CLICK_SCHEMA, source, files_per_trigger), store, checkpoint, available_now)


def user_history_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Takes in everything in ``source`` and returns one row per user and article read."""
    start_user_history(spark, source, table, checkpoint).awaitTermination()
    return history_table(spark, table).read()


USER_HISTORY_SQL = "WITH " + PREPARED_CLICKS_SQL + """
SELECT uid, item, min(click_ts), max(click_ts), count(*) FROM prepared WHERE item IS NOT NULL GROUP BY uid, item
"""
