"""Real-time traffic per ten-minute bucket from the page-view stream.

A view counts only if it arrives (``recv_ts``) before its bucket's end plus
the lateness allowance.  This is a plain filter on the view itself, so the rule
does not depend on how arrivals are cut into micro-batches, and a view with a
wrong clock changes no bucket but its own.

Distinct users and addresses are counted without a distinct aggregate: each
view becomes a view row, a user row and an address row.  Every micro-batch
counts these rows by (bucket, group, kind, value), and the per-bucket figures
are a small aggregation over the sums of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prefpairs.functions import timekeys as K
from prefpairs.operators.traffic import visit_keys
from prefpairs.streaming.sinks import read_counts, read_stream, start_counts

VISIT_SCHEMA = ("log_time string, uid string, ip string, qid string, app_type string, site string, "
                "recv_ts timestamp, dt string")

_VIEW, _USER, _ADDRESS = 0, 1, 2


def counted_views(views: DataFrame, site: str, lateness_minutes: int = 30) -> DataFrame:
    """Views of ``site`` with a readable time that arrived within the allowance."""
    keyed = visit_keys(views.where(F.col("site") == site))
    deadline = F.timestamp_seconds(F.col("bucket") + K.TEN_MINUTES + lateness_minutes * 60)
    return keyed.where(F.col("recv_ts") < deadline)


def views_by_key(views: DataFrame, site: str, groups: Sequence[str], lateness_minutes: int = 30) -> DataFrame:
    """Per (day, bucket, *groups, kind, key) the number of views."""
    tags = F.array(
        F.struct(F.lit(_VIEW).alias("kind"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit(_USER).alias("kind"), F.col("uid").alias("key")),
        F.struct(F.lit(_ADDRESS).alias("kind"), F.col("ip").alias("key")),
    )
    tagged = (counted_views(views, site, lateness_minutes).select("day", "bucket", *groups, F.explode(tags).alias("t"))
              .select("day", "bucket", *groups, "t.kind", "t.key")
              .where((F.col("kind") == _VIEW) | F.col("key").isNotNull()))
    return tagged.groupBy("day", "bucket", *groups, "kind", "key").agg(
        F.count(F.lit(1)).alias("n"))


def start_traffic_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, site: str = "web",
                         groups: Sequence[str] = ("qid",), lateness_minutes: int = 30,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the rollup over Parquet files arriving in ``source``."""
    views = read_stream(spark, VISIT_SCHEMA, source, files_per_trigger)
    return start_counts(views, lambda batch: views_by_key(batch, site, list(groups), lateness_minutes), sink, checkpoint,
                        available_now)


def traffic_result(spark: SparkSession, sink: str, groups: Sequence[str] = ("qid",),
                   closed_before: int | None = None) -> DataFrame:
    """Per (day, bucket, *groups): counted views, distinct users and distinct addresses.

    ``closed_before`` limits the result to buckets that start earlier (epoch
    seconds): with the time reached by the arrivals less ten minutes and the
    allowance, to buckets that can no longer change.
    """
    groups = list(groups)
    schema = ", ".join(["day int", "bucket bigint"] + [f"{g} string" for g in groups]
                       + ["kind int", "key string", "n bigint"])
    state = read_counts(spark, sink, ["day", "bucket", *groups, "kind", "key"], schema)
    if closed_before is not None:
        state = state.where(F.col("bucket") < closed_before)
    return state.groupBy("day", "bucket", *groups).agg(
        F.sum(F.when(F.col("kind") == _VIEW, F.col("n"))).cast("long").alias("pv"),
        F.count(F.when(F.col("kind") == _USER, 1)).alias("uv"),
        F.count(F.when(F.col("kind") == _ADDRESS, 1)).alias("ip"),
    ).select(F.col("day").alias("dt"), F.col("bucket").alias("log_time"), *groups, "pv", "uv", "ip")


def traffic_rollup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, site: str = "web",
                          groups: Sequence[str] = ("qid",), lateness_minutes: int = 30) -> DataFrame:
    """Processes everything in ``source`` and returns the rollup; a rerun resumes from the checkpoint."""
    start_traffic_stream(spark, source, sink, checkpoint, site, groups, lateness_minutes).awaitTermination()
    return traffic_result(spark, sink, groups)


def counted_views_batch(views: DataFrame, site: str, groups: Sequence[str], lateness_minutes: int = 30) -> DataFrame:
    """The same figures computed in one batch, for checking the stream."""
    rows = counted_views(views, site, lateness_minutes)
    return rows.groupBy("day", "bucket", *groups).agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("uid").alias("uv"), F.countDistinct("ip").alias("ip"),
    ).select(F.col("day").alias("dt"), F.col("bucket").alias("log_time"), *groups, "pv", "uv", "ip")
