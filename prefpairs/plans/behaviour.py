"""Reports on how users read: what they click next, how long they read, whether they come back, where they look."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prefpairs.functions.ids import is_valid_uid
from prefpairs.operators import examination
from prefpairs.operators.clicks import valid_click_users
from prefpairs.operators.ordered import with_last_mark, with_previous
from prefpairs.operators.topk import top_k_per_group
from prefpairs.operators.traffic import visit_keys
from prefpairs.plans.logs import PREPARED_CLICKS_SQL, attribute_detail_clicks, split_clicks_by_referrer
from prefpairs.plans.traffic import VISIT_KEYS_SQL
from prefpairs.tables import (APP_SHOW_LOG, CLICK_LOG, DETAIL_SHOW_LOG, VISIT_LOG, WEB_SHOW_LOG, materialize, read_table)

#: Clicks of one user on one article at most this many seconds apart are one click logged repeatedly.
DOUBLE_CLICK_SECONDS = 2


def _article_clicks(spark: SparkSession, root: str) -> DataFrame:
    return split_clicks_by_referrer(spark, root).where(F.col("item").isNotNull()).select("uid", "click_ts", "item").distinct()


def next_click_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per article the ``k`` articles that users most often click next, with their share of all next clicks.

    A user's clicks are taken in order of time, then of article id.  Clicking
    the same article again is no step.
    """
    clicks = with_previous(_article_clicks(spark, root), ["uid"], ["click_ts", "item"])
    steps, _ = materialize(clicks.select(F.col("previous.item").alias("item"), F.col("item").alias("next_item")).where(
        "item <> next_item").groupBy("item", "next_item").agg(F.count(F.lit(1)).alias("steps")), "next_clicks")
    top = top_k_per_group(steps, ["item"], [F.desc("steps"), F.asc("next_item")], k, spread=["next_item"])
    totals = steps.groupBy("item").agg(F.sum("steps").alias("total"))
    return top.join(totals, "item").select("item", "place", "next_item", "steps", (F.col("steps") / F.col("total")).alias("share"))


def reading_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Per user the stretches of clicks without a pause of more than ``gap_seconds``.

    Double clicks count once, at the time of the first.
    """
    logged = with_previous(_article_clicks(spark, root), ["uid", "item"], ["click_ts"])
    again = F.col("click_ts") - F.col("previous.click_ts") <= DOUBLE_CLICK_SECONDS
    clicks = with_previous(logged.where(~F.coalesce(again, F.lit(False))).select("uid", "click_ts", "item"), ["uid"], ["click_ts", "item"])
    goes_on = F.coalesce(F.col("click_ts") - F.col("previous.click_ts") <= gap_seconds, F.lit(False))
    placed = with_last_mark(clicks, ["uid"], ["click_ts", "item"], F.when(~goes_on, F.col("click_ts")), "start_ts")
    return placed.groupBy("uid", "start_ts").agg(
        F.max("click_ts").alias("end_ts"), F.count(F.lit(1)).alias("clicks"), F.countDistinct("item").alias("items"))


def slot_examination(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """How likely users look at each slot of detail-page lists, apart from what is shown there."""
    place = ["dt", "uid", "item", "show_ts", "group_id", "slot"]
    shown = valid_click_users(read_table(spark, root, DETAIL_SHOW_LOG)).where(F.col("item").isNotNull()).select(*place).distinct()
    clicked = attribute_detail_clicks(spark, root).select(*place, F.lit(True).alias("clicked"))
    return examination.slot_examination(
        shown.join(clicked, place, "left").select("slot", "item", F.col("clicked").isNotNull().alias("clicked")), rounds)


def qid_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users that each partner code brings on a day, how many come back on each later day."""
    views = visit_keys(read_table(spark, root, VISIT_LOG)).where(is_valid_uid(F.col("uid")))
    day = F.unix_date(F.to_date(F.col("day").cast("string"), "yyyyMMdd"))
    # A user's days are one small set, so the views are shuffled once, after counting in each task.
    users = views.groupBy("site", "qid", "uid").agg(F.collect_set(day).alias("days")).withColumn("first", F.array_min("days"))
    back = users.select("site", "qid", "first", F.explode("days").alias("d")).groupBy(
        "site", "qid", "first", (F.col("d") - F.col("first")).alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.first("users").over(Window.partitionBy("site", "qid", "first").orderBy("days_later"))
    return back.withColumn("cohort_users", cohort).select(
        "site", "qid", F.date_format(F.date_from_unix_date("first"), "yyyyMMdd").cast("int").alias("cohort_day"), "days_later",
        "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("rate"))


def heavy_log_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Users with more than ``share`` of the rows of a log, from one pass with a summary of fixed size.

    Counts come from a frequent-items sketch, merged over tasks.  They are off
    by at most a twentieth of ``share``, so users below 95 % of it never appear
    unless their count is within that error.
    """
    names = {"click": CLICK_LOG, "detail": DETAIL_SHOW_LOG, "web": WEB_SHOW_LOG, "app": APP_SHOW_LOG, "visit": VISIT_LOG}
    rows = reduce(DataFrame.unionAll, [
        valid_click_users(read_table(spark, root, table)).select(F.lit(log).alias("log"), "uid") for log, table in names.items()])
    most = math.ceil(2 / share)  # so many users can't all be heavy
    # The sketch's error is below 3.5 / tracked of all rows.
    tracked = max(most, math.ceil(70 / share))
    found = rows.groupBy("log").agg(F.count(F.lit(1)).alias("log_rows"), F.expr(f"approx_top_k(uid, {most}, {tracked})").alias("top"))
    return found.select("log", "log_rows", F.explode("top").alias("t")).where(F.col("t.count") > 0.95 * share * F.col("log_rows")).select(
        "log", F.col("t.item").alias("uid"), F.col("t.count").alias("n_rows"), "log_rows")


# Reference SQL (DuckDB) --------------------------------------------------------------------------

NEXT_CLICK_ITEMS_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
steps AS (
  SELECT item, next_item, count(*) AS steps FROM (
    SELECT item, lead(item) OVER (PARTITION BY uid ORDER BY click_ts, item) AS next_item FROM prepared WHERE item IS NOT NULL)
  WHERE item <> next_item GROUP BY ALL)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY steps DESC, next_item) AS place, next_item, steps,
       steps / sum(steps) OVER (PARTITION BY item) AS share
FROM steps QUALIFY place <= 10
"""

READING_SESSIONS_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
clicks AS (
  SELECT uid, item, click_ts FROM prepared WHERE item IS NOT NULL
  QUALIFY coalesce(click_ts - lag(click_ts) OVER (PARTITION BY uid, item ORDER BY click_ts) > 2, true)),
starts AS (
  SELECT *, coalesce(click_ts - lag(click_ts) OVER (PARTITION BY uid ORDER BY click_ts, item) > 1800, true) AS new FROM clicks),
numbered AS (
  SELECT *, count_if(new) OVER (PARTITION BY uid ORDER BY click_ts, item ROWS UNBOUNDED PRECEDING) AS session FROM starts)
SELECT uid, min(click_ts), max(click_ts), count(*), count(DISTINCT item) FROM numbered GROUP BY uid, session
"""

QID_RETENTION_SQL = "WITH " + VISIT_KEYS_SQL + """,
days AS (
  SELECT DISTINCT site, qid, uid, strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE AS d FROM v
  WHERE uid IS NOT NULL AND uid <> '' AND lower(uid) <> 'null'),
cohorts AS (SELECT *, min(d) OVER (PARTITION BY site, qid, uid) AS first FROM days),
sizes AS (SELECT site, qid, first, count(DISTINCT uid) AS n FROM cohorts GROUP BY ALL)
SELECT c.site, c.qid, CAST(strftime(c.first, '%Y%m%d') AS INT), c.d - c.first, s.n, count(*), count(*) / s.n
FROM cohorts c JOIN sizes s ON s.site = c.site AND s.qid IS NOT DISTINCT FROM c.qid AND s.first = c.first
GROUP BY c.site, c.qid, c.first, c.d, s.n
"""
