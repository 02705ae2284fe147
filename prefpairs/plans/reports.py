"""Reports over attributed clicks and raw pairs: click-through rates, top
lists, delays, reach, per-user samples, and log-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.functions import timekeys as K
from prefpairs.functions.sketches import approx_distinct
from prefpairs.operators import clicks as C
from prefpairs.operators.topk import sample_per_group, top_k_per_group
from prefpairs.plans.logs import PREPARED_CLICKS_SQL, attributions, build_pairs, load_blacklist, load_logs
from prefpairs.tables import (APP_SHOW_LOG, CLICK_LOG, DETAIL_SHOW_LOG, PAIR_LINES, RAW_LOG_LINES, VISIT_LOG,
                              WEB_SHOW_LOG, read_table)


def _ratio(num: str, den: str):
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def slot_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, attributed clicks and their ratio per list kind and slot, all days."""
    logs = load_logs(spark, root)
    detail, feed = attributions(logs)
    shows = (logs.detail_shows.select(F.lit("detail").alias("log"), "slot")
             .unionByName(logs.feed_shows().select(F.lit("feed").alias("log"), "slot")))
    impressions = shows.groupBy("log", "slot").agg(F.count(F.lit(1)).alias("impressions"))
    clicked = (detail.select(F.lit("detail").alias("log"), "slot")
               .unionByName(feed.select(F.lit("feed").alias("log"), "slot"))
               .groupBy("log", "slot").agg(F.count(F.lit(1)).alias("clicks")))
    out = impressions.join(clicked, on=["log", "slot"], how="left").fillna(0, ["clicks"])
    return out.select("log", "slot", "impressions", "clicks", _ratio("clicks", "impressions").alias("ctr"))


def _attributed_items(spark: SparkSession, root: str) -> DataFrame:
    detail, feed = attributions(load_logs(spark, root))
    return detail.select("dt", "item").unionByName(feed.select("dt", "item"))


def item_daily_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, attributed clicks and click-through rate per article and day."""
    logs = load_logs(spark, root)
    shows = (logs.detail_shows.select("dt", "item").unionByName(logs.feed_shows().select("dt", "item"))
             .where(F.col("item").isNotNull()))
    impressions = shows.groupBy("dt", "item").agg(F.count(F.lit(1)).alias("impressions"))
    clicked = _attributed_items(spark, root).groupBy("dt", "item").agg(F.count(F.lit(1)).alias("clicks"))
    out = impressions.join(clicked, on=["dt", "item"], how="left").fillna(0, ["clicks"])
    return out.select("dt", "item", "impressions", "clicks", _ratio("clicks", "impressions").alias("ctr"))


def channel_attribution_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day and feed channel: click rows, click keys and the share of keys attributed."""
    logs = load_logs(spark, root)
    feed_clicks = C.feed_clicks(C.prepared_clicks(logs.clicks))
    _, feed = attributions(logs)
    rows = feed_clicks.groupBy("dt", "channel").agg(F.count(F.lit(1)).alias("click_rows"))
    keys = feed_clicks.select("dt", "channel", "uid", "item").distinct()
    hits = feed.select("dt", "channel", "uid", "item", F.lit(1).alias("_hit"))
    keyed = keys.join(hits, on=["dt", "channel", "uid", "item"], how="left")
    per_channel = keyed.groupBy("dt", "channel").agg(
        F.count(F.lit(1)).alias("n_keys"), F.count("_hit").alias("attributed"))
    out = rows.join(per_channel, on=[rows.dt == per_channel.dt, rows.channel.eqNullSafe(per_channel.channel)])
    return out.select(rows.dt, rows.channel, "click_rows", "n_keys", "attributed",
                      _ratio("attributed", "n_keys").alias("rate"))


def top_clicked_items_daily(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per day, the ``k`` articles with the most attributed clicks (ties by item)."""
    counts = _attributed_items(spark, root).groupBy("dt", "item").agg(F.count(F.lit(1)).alias("clicks"))
    top = top_k_per_group(counts, ["dt"], [F.col("clicks").desc(), F.col("item").asc()], k, spread=["item"])
    return top.select("dt", "place", "item", "clicks")


def top_users_by_pairs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Per day, the ``k`` users with the most raw pairs after the blacklist (ties by uid)."""
    pairs = build_pairs(load_logs(spark, root), load_blacklist(spark, root))
    counts = pairs.groupBy("dt", "uid").agg(F.count(F.lit(1)).alias("pairs"))
    top = top_k_per_group(counts, ["dt"], [F.col("pairs").desc(), F.col("uid").asc()], k, spread=["uid"])
    return top.select("dt", "place", "uid", "pairs")


def click_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the delay from the
    attributed impression to the key's last click, per click kind.

    ``percentile_approx`` keeps a mergeable sketch per kind whose rank error
    is at most ``n / accuracy``.
    """
    detail, feed = attributions(load_logs(spark, root), with_click_time=True)
    delays = (detail.select(F.lit("detail").alias("kind"), (F.col("last_click_ts") - F.col("show_ts")).alias("d"))
              .unionByName(feed.select(F.lit("feed").alias("kind"),
                                       (F.col("last_click_ts") - F.col("show_ts")).alias("d"))))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("kind").agg(F.count(F.lit(1)).alias("n_keys"), q.alias("q")).select(
        "kind", "n_keys", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_item_reach(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per day and article: exact impressions and a sketch estimate of distinct users shown it."""
    logs = load_logs(spark, root)
    shows = (logs.detail_shows.select("dt", "item", "uid").unionByName(logs.feed_shows().select("dt", "item", "uid"))
             .where(F.col("item").isNotNull()))
    return shows.groupBy("dt", "item").agg(
        F.count(F.lit(1)).alias("impressions"), approx_distinct("uid", lg_k).alias("users"))


def sample_pairs_per_user(spark: SparkSession, root: str, k: int = 50, seed: int = 7) -> DataFrame:
    """At most ``k`` raw pairs per (day, user), chosen at random without replacement."""
    pairs = build_pairs(load_logs(spark, root), load_blacklist(spark, root))
    return sample_per_group(pairs, ["dt", "uid"], k, seed).select("dt", "uid", "pos_item", "neg_item", "show_ts")


def unattributed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks with an article id that no earlier impression explains."""
    logs = load_logs(spark, root)
    prepared = C.prepared_clicks(logs.clicks)
    detail, feed = attributions(logs)
    cols = ["click_ts", "uid", "referrer", "url", "dt", "item", "kind"]
    lone_detail = C.detail_clicks(prepared).join(
        detail.select("dt", "uid", "item"), on=["dt", "uid", "item"], how="left_anti")
    lone_feed = C.feed_clicks(prepared).join(
        feed.select("dt", "uid", "item", "channel"), on=["dt", "uid", "item", "channel"], how="left_anti")
    return lone_detail.select(*cols).unionByName(lone_feed.select(*cols))


def hourly_click_volume(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, distinct users and clicks with an article id per day, UTC hour and kind."""
    prepared = C.prepared_clicks(read_table(spark, root, CLICK_LOG))
    return prepared.groupBy("dt", K.hour_of_day(F.col("click_ts")).alias("hour_of_day"), "kind").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("uid").alias("users"),
        F.count("item").alias("with_item"))


def late_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under a day other than their UTC event day, per log, dt and event day."""
    sources = [("click", CLICK_LOG, "click_ts"), ("detail", DETAIL_SHOW_LOG, "show_ts"),
               ("web", WEB_SHOW_LOG, "show_ts"), ("app", APP_SHOW_LOG, "show_ts")]
    frames = [read_table(spark, root, table).select(F.lit(log).alias("log"), "dt",
                                                    K.day_text(F.col(ts)).alias("event_day"))
              for log, table, ts in sources]
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    late = rows.where(~F.col("event_day").eqNullSafe(F.col("dt")))
    return late.groupBy("log", "dt", "event_day").agg(F.count(F.lit(1)).alias("n_rows"))


DUPLICATE_CHECKED_TABLES = (CLICK_LOG, DETAIL_SHOW_LOG, WEB_SHOW_LOG, APP_SHOW_LOG, VISIT_LOG, RAW_LOG_LINES,
                            PAIR_LINES)


def duplicate_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and repeats per table and day.

    Each table is grouped by all of its columns once; the per-day sums of
    that grouping give both counts.
    """
    out = None
    for table in DUPLICATE_CHECKED_TABLES:
        df = read_table(spark, root, table)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_day = per_row.groupBy("dt").agg(
            F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        per_day = per_day.select(F.lit(table).alias("table_name"), "dt", "n_rows", "distinct_rows",
                                 (F.col("n_rows") - F.col("distinct_rows")).alias("repeats"))
        out = per_day if out is None else out.unionByName(per_day)
    return out


def blacklisted_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, impressions and visits of every distinct blacklisted uid (0 when none).

    Each log is reduced to blacklisted users before it is counted, so the counts
    of all other users are never shuffled.  The blacklist keeps its repeats there,
    because adaptive execution can only split a hot user's rows in a join of plain inputs.
    """
    blacklist = load_blacklist(spark, root)

    def per_uid(table: str, name: str) -> DataFrame:
        counts = read_table(spark, root, table).join(blacklist, "uid", "left_semi").groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("uid", *[(F.col("n") if c == name else F.lit(0).cast("long")).alias(c)
                                      for c in ("clicks", "impressions", "visits")])

    activity = (per_uid(CLICK_LOG, "clicks").unionByName(per_uid(DETAIL_SHOW_LOG, "impressions"))
                .unionByName(per_uid(WEB_SHOW_LOG, "impressions")).unionByName(per_uid(APP_SHOW_LOG, "impressions"))
                .unionByName(per_uid(VISIT_LOG, "visits")))
    joined = C.distinct_uids(blacklist).join(activity, on="uid", how="left")
    return joined.groupBy("uid").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                       for c in ("clicks", "impressions", "visits")])


# Reference SQL (DuckDB) --------------------------------------------------------------------------

SLOT_CTR_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
imp AS (SELECT 'detail' AS log, slot, count(*) AS impressions FROM detail_show_log GROUP BY ALL
        UNION ALL SELECT 'feed', slot, count(*) FROM feed_shows GROUP BY ALL),
clk AS (SELECT 'detail' AS log, slot, count(*) AS clicks FROM detail_attr GROUP BY ALL
        UNION ALL SELECT 'feed', slot, count(*) FROM feed_attr GROUP BY ALL)
SELECT i.log, i.slot, i.impressions, coalesce(c.clicks, 0) AS clicks,
       coalesce(c.clicks, 0) / i.impressions::DOUBLE AS ctr
FROM imp i LEFT JOIN clk c ON c.log = i.log AND c.slot = i.slot
"""

ITEM_DAILY_CTR_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
imp AS (SELECT dt, item, count(*) AS impressions FROM (
          SELECT dt, item FROM detail_show_log UNION ALL SELECT dt, item FROM feed_shows)
        WHERE item IS NOT NULL GROUP BY ALL),
clk AS (SELECT dt, item, count(*) AS clicks FROM (
          SELECT dt, item FROM detail_attr UNION ALL SELECT dt, item FROM feed_attr) GROUP BY ALL)
SELECT i.dt, i.item, i.impressions, coalesce(c.clicks, 0) AS clicks,
       coalesce(c.clicks, 0) / i.impressions::DOUBLE AS ctr
FROM imp i LEFT JOIN clk c ON c.dt = i.dt AND c.item = i.item
"""

CHANNEL_ATTRIBUTION_RATE_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
fc AS (SELECT * FROM prepared WHERE kind = 'feed' AND item IS NOT NULL),
keys AS (SELECT DISTINCT dt, channel, uid, item FROM fc)
SELECT r.dt, r.channel, r.click_rows, k.n_keys, k.attributed, k.attributed / k.n_keys::DOUBLE AS rate
FROM (SELECT dt, channel, count(*) AS click_rows FROM fc GROUP BY ALL) r
JOIN (SELECT k.dt, k.channel, count(*) AS n_keys,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM feed_attr a WHERE a.dt = k.dt AND a.channel = k.channel
                                            AND a.uid = k.uid AND a.item = k.item)) AS attributed
      FROM keys k GROUP BY ALL) k
  ON k.dt = r.dt AND k.channel IS NOT DISTINCT FROM r.channel
"""

TOP_CLICKED_ITEMS_DAILY_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
c AS (SELECT dt, item, count(*) AS clicks FROM (
        SELECT dt, item FROM detail_attr UNION ALL SELECT dt, item FROM feed_attr) GROUP BY ALL)
SELECT dt, place, item, clicks FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY clicks DESC, item COLLATE "binary") AS INT) AS place
  FROM c) WHERE place <= 20
"""

TOP_USERS_BY_PAIRS_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
p AS (SELECT * FROM (SELECT * FROM detail_pair_rows UNION ALL SELECT * FROM feed_pair_rows) x
      WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.uid = x.uid)),
c AS (SELECT dt, uid, count(*) AS pairs FROM p GROUP BY ALL)
SELECT dt, place, uid, pairs FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY pairs DESC, uid COLLATE "binary") AS INT) AS place
  FROM c) WHERE place <= 100
"""

UNATTRIBUTED_CLICKS_SQL = "WITH " + PREPARED_CLICKS_SQL + """
SELECT click_ts, uid, referrer, url, dt, item, kind FROM prepared p
WHERE item IS NOT NULL AND (
  (kind = 'detail' AND NOT EXISTS (SELECT 1 FROM detail_attr a WHERE a.dt = p.dt AND a.uid = p.uid AND a.item = p.item))
  OR (kind = 'feed' AND NOT EXISTS (SELECT 1 FROM feed_attr a WHERE a.dt = p.dt AND a.uid = p.uid
                                    AND a.item = p.item AND a.channel = p.channel)))
"""

HOURLY_CLICK_VOLUME_SQL = "WITH " + PREPARED_CLICKS_SQL + """
SELECT dt, CAST(floor((click_ts % 86400 + 86400) % 86400 / 3600) AS INT) AS hour_of_day, kind,
       count(*) AS clicks, count(DISTINCT uid) AS users, count(item) AS with_item
FROM prepared GROUP BY ALL
"""

LATE_LOG_ROWS_SQL = """
SELECT log, dt, event_day, count(*) AS n_rows FROM (
  SELECT 'click' AS log, dt, strftime(to_timestamp(click_ts), '%Y%m%d') AS event_day FROM click_log
  UNION ALL SELECT 'detail', dt, strftime(to_timestamp(show_ts), '%Y%m%d') FROM detail_show_log
  UNION ALL SELECT 'web', dt, strftime(to_timestamp(show_ts), '%Y%m%d') FROM web_show_log
  UNION ALL SELECT 'app', dt, strftime(to_timestamp(show_ts), '%Y%m%d') FROM app_show_log
) WHERE event_day IS DISTINCT FROM dt GROUP BY ALL
"""

DUPLICATE_LOG_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, dt, count(*) AS n_rows, count(DISTINCT x) AS distinct_rows, "
    f"count(*) - count(DISTINCT x) AS repeats FROM (SELECT dt, {t} AS x FROM {t}) GROUP BY dt"
    for t in DUPLICATE_CHECKED_TABLES
)

BLACKLISTED_USER_ACTIVITY_SQL = "WITH " + PREPARED_CLICKS_SQL + """
SELECT b.uid,
  (SELECT count(*) FROM click_log c WHERE c.uid = b.uid) AS clicks,
  (SELECT count(*) FROM detail_show_log s WHERE s.uid = b.uid)
    + (SELECT count(*) FROM web_show_log s WHERE s.uid = b.uid)
    + (SELECT count(*) FROM app_show_log s WHERE s.uid = b.uid) AS impressions,
  (SELECT count(*) FROM visit_log v WHERE v.uid = b.uid) AS visits
FROM (SELECT DISTINCT uid FROM blacklist WHERE uid IS NOT NULL) b
"""
