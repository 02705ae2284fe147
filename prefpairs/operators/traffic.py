"""Page-view traffic per day, ten-minute bucket and partner code.

``pv``, ``uv`` and ``ip`` are running totals from the day's midnight through
the bucket: views, distinct users and distinct addresses.  ``incr_pv`` is the
bucket's views, and ``incr_uv`` / ``incr_ip`` count the users and addresses
whose first view of the day (for that group) falls in the bucket, so the
running distinct counts are running sums of the increments.

The rollup reads its input once.  Each view is expanded into three tagged
rows (the view itself, its user, its address) and two aggregations with
map-side partial steps reduce them: a hot partner code or a heavy device is
combined inside each task before anything is shuffled.  The running totals
are a window over at most 144 buckets per day and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prefpairs.functions import timekeys as K
from prefpairs.functions.ids import clean_qid
from prefpairs.functions.sketches import DEFAULT_LG_K, approx_distinct
from prefpairs.functions.text import evaluate_once

ROLLUP_COLUMNS = ("pv", "uv", "ip", "incr_pv", "incr_uv", "incr_ip")

# Kinds of the expanded rows.
_VIEW, _USER, _ADDRESS = 0, 1, 2


def visit_keys(visits: DataFrame) -> DataFrame:
    """Visits with a readable event time, with ``epoch``, ``day``, ``bucket`` and cleaned ``qid``.

    ``day`` is the event day as ``yyyyMMdd`` integer and ``bucket`` the
    ten-minute bucket start in epoch seconds, both in UTC.
    """
    keyed = evaluate_once(visits, _event_time=K.compact_time(F.col("log_time"))).where(
        F.col("_event_time").isNotNull())
    epoch = F.unix_seconds(F.col("_event_time"))
    return keyed.withColumns({
        "day": K.day_int(epoch),
        "bucket": K.floor_to(epoch, K.TEN_MINUTES),
        "qid": clean_qid(F.col("qid")),
    }).drop("_event_time")


def traffic_rollup(visits: DataFrame, groups: Sequence[str] = ("qid",)) -> DataFrame:
    """Running and per-bucket traffic per (day, bucket, *groups) with at least one view.

    ``visits`` must carry ``day``, ``bucket``, ``uid``, ``ip`` and the group
    columns (see :func:`visit_keys`).  NULL group values form their own group;
    NULL users and addresses are not counted, empty strings are.
    """
    groups = list(groups)
    tagged = F.array(
        F.struct(F.lit(_VIEW).alias("kind"), F.col("bucket").cast("string").alias("key")),
        F.struct(F.lit(_USER).alias("kind"), F.col("uid").alias("key")),
        F.struct(F.lit(_ADDRESS).alias("kind"), F.col("ip").alias("key")),
    )
    expanded = (visits.select("day", *groups, "bucket", F.explode(tagged).alias("t"))
                .select("day", *groups, "bucket", "t.kind", "t.key")
                .where(F.col("key").isNotNull()))
    # Per view bucket: its view count.  Per user or address: its first bucket of the day.
    firsts = expanded.groupBy("day", *groups, "kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("bucket").alias("bucket"))
    per_bucket = firsts.groupBy("day", *groups, "bucket").agg(
        F.sum(F.when(F.col("kind") == _VIEW, F.col("n")).otherwise(0)).cast("long").alias("incr_pv"),
        F.count(F.when(F.col("kind") == _USER, 1)).alias("incr_uv"),
        F.count(F.when(F.col("kind") == _ADDRESS, 1)).alias("incr_ip"),
    )
    running = Window.partitionBy("day", *groups).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_bucket.select(
        F.col("day").alias("dt"), F.col("bucket").alias("log_time"), *groups,
        F.sum("incr_pv").over(running).alias("pv"),
        F.sum("incr_uv").over(running).alias("uv"),
        F.sum("incr_ip").over(running).alias("ip"),
        "incr_pv", "incr_uv", "incr_ip",
    )


def daily_totals(visits: DataFrame, groups: Sequence[str] = ("site", "qid"), approximate: bool = False,
                 lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Whole-day views, distinct users and distinct addresses per (day, *groups).

    With ``approximate`` the distinct counts are sketch estimates (see
    :mod:`prefpairs.functions.sketches`): each task keeps one small sketch per
    group and only sketches are shuffled, not the distinct values.
    """
    groups = list(groups)
    if approximate:
        uv = approx_distinct("uid", lg_k)
        ip = approx_distinct("ip", lg_k)
    else:
        uv, ip = F.countDistinct("uid"), F.countDistinct("ip")
    return visits.groupBy("day", *groups).agg(
        F.count(F.lit(1)).alias("pv"), uv.alias("uv"), ip.alias("ip"),
    ).withColumnRenamed("day", "dt")
