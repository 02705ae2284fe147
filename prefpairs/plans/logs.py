"""Queries over the click and impression logs: the stages of job A as tables.

Every function reads the logs under ``root`` and returns a lazy DataFrame.
Attribution and pairing work per ``dt``: a click only meets impressions filed
under the same day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators import attribution, clicks, neighbours, shows
from prefpairs.sources.loglines import parse_blacklist
from prefpairs.tables import (APP_SHOW_LOG, BLACKLIST_LINES, CLICK_LOG, DETAIL_SHOW_LOG, WEB_SHOW_LOG,
                              read_table)


@dataclass(frozen=True)
class Logs:
    """The four logs of one run, optionally restricted to one day."""

    clicks: DataFrame
    detail_shows: DataFrame
    web_shows: DataFrame
    app_shows: DataFrame

    def feed_shows(self) -> DataFrame:
        return shows.union_feed_shows(self.web_shows, self.app_shows)


def load_logs(spark: SparkSession, root: str, day: str | None = None) -> Logs:
    """The click and impression logs under ``root``; only day ``day`` if given.

    The day filter is a plain predicate on ``dt``, which Spark pushes into
    the Parquet scan.
    """
    def load(name: str) -> DataFrame:
        df = read_table(spark, root, name)
        return df.where(F.col("dt") == day) if day is not None else df

    return Logs(load(CLICK_LOG), load(DETAIL_SHOW_LOG), load(WEB_SHOW_LOG), load(APP_SHOW_LOG))


def load_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Blacklisted uids parsed from the blacklist lines (repeats kept)."""
    return parse_blacklist(read_table(spark, root, BLACKLIST_LINES))


def attributions(logs: Logs, with_click_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """(detail, feed) attributions of the usable clicks of ``logs``."""
    prepared = clicks.prepared_clicks(logs.clicks)
    detail = attribution.attribute_detail_clicks(prepared, logs.detail_shows, with_click_time)
    feed = attribution.attribute_feed_clicks(prepared, logs.feed_shows(), with_click_time)
    return detail, feed


def raw_pairs(logs: Logs, before: int = neighbours.SLOTS_BEFORE, after: int = neighbours.SLOTS_AFTER) -> DataFrame:
    """Detail and feed pairs of ``logs`` as one bag, with ``dt``."""
    detail, feed = attributions(logs)
    return neighbours.union_pairs(
        neighbours.detail_pairs(detail, logs.detail_shows, before, after),
        neighbours.feed_pairs(feed, logs.feed_shows(), before, after),
    )


def build_pairs(logs: Logs, blacklist: DataFrame, before: int = neighbours.SLOTS_BEFORE,
                after: int = neighbours.SLOTS_AFTER) -> DataFrame:
    """Job A on DataFrames: raw pairs of ``logs`` without blacklisted users.

    A click is paired with the impressions up to ``before`` slots ahead of it
    and ``after`` slots behind it in its list.

    Every join carries ``uid``, so removing blacklisted users from the clicks
    gives the same pairs as removing them from the output, while the
    fanned-out pairs are never shuffled for the blacklist.
    """
    allowed = Logs(clicks.exclude_blacklisted(logs.clicks, blacklist),
                   logs.detail_shows, logs.web_shows, logs.app_shows)
    return raw_pairs(allowed, before, after)


# Queries ---------------------------------------------------------------------------------------

def valid_click_users(spark: SparkSession, root: str) -> DataFrame:
    """Clicks whose uid is usable: not NULL, not empty, not "null" in any case."""
    return clicks.valid_click_users(read_table(spark, root, CLICK_LOG))


def click_item_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the article id its URL points to (NULL if none)."""
    return clicks.with_item_ids(read_table(spark, root, CLICK_LOG))


def split_clicks_by_referrer(spark: SparkSession, root: str) -> DataFrame:
    """Usable clicks with item, kind (detail or feed) and feed channel."""
    return clicks.prepared_clicks(read_table(spark, root, CLICK_LOG))


def union_feed_shows(spark: SparkSession, root: str) -> DataFrame:
    """Web and app feed impressions as one bag, missing channels as ``null``."""
    return load_logs(spark, root).feed_shows()


def attribute_detail_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Latest detail impression strictly before the last detail click per (dt, uid, item)."""
    return attributions(load_logs(spark, root))[0]


def attribute_feed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Latest feed impression strictly before the last feed click per (dt, uid, item, channel)."""
    return attributions(load_logs(spark, root))[1]


def latest_show_per_user_item(spark: SparkSession, root: str) -> DataFrame:
    """Latest detail impression of each article for each user and day."""
    return shows.latest_show_per_user_item(read_table(spark, root, DETAIL_SHOW_LOG))


def exclude_blacklisted_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks of users who are not blacklisted."""
    return clicks.exclude_blacklisted(read_table(spark, root, CLICK_LOG), load_blacklist(spark, root))


def detail_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Attributed detail clicks paired with their list neighbours."""
    logs = load_logs(spark, root)
    detail, _ = attributions(logs)
    return neighbours.detail_pairs(detail, logs.detail_shows)


def feed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Attributed feed clicks paired with their list neighbours under the page rule."""
    logs = load_logs(spark, root)
    _, feed = attributions(logs)
    return neighbours.feed_pairs(feed, logs.feed_shows())


def union_raw_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Raw pairs of both branches before the blacklist."""
    return raw_pairs(load_logs(spark, root))


def exclude_blacklisted_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Raw pairs of every day without blacklisted users."""
    return build_pairs(load_logs(spark, root), load_blacklist(spark, root))


# Reference SQL (DuckDB) --------------------------------------------------------------------------

PREPARED_CLICKS_SQL = r"""
prepared AS (
  SELECT click_ts, uid, referrer, url, dt,
         NULLIF(regexp_extract(substr(url, 3), '([a-zA-Z]?[0-9]{15,}).html', 1), '') AS item,
         CASE WHEN coalesce(starts_with(referrer, 'http'), false) THEN 'detail' ELSE 'feed' END AS kind,
         CASE WHEN coalesce(starts_with(referrer, 'http'), false) THEN NULL ELSE referrer END AS channel
  FROM click_log
  WHERE uid IS NOT NULL AND uid <> '' AND lower(uid) <> 'null'
),
feed_shows AS (
  SELECT show_ts, uid, coalesce(nullif(channel, ''), 'null') AS channel, page, item, group_id, slot, dt FROM web_show_log
  UNION ALL
  SELECT show_ts, uid, coalesce(nullif(channel, ''), 'null') AS channel, page, item, group_id, slot, dt FROM app_show_log
),
detail_attr AS (
  SELECT dt, uid, item, show_ts, group_id, slot FROM (
    SELECT s.dt, s.uid, s.item, s.show_ts, s.group_id, s.slot,
           row_number() OVER (PARTITION BY s.dt, s.uid, s.item
                              ORDER BY s.show_ts DESC, s.group_id DESC, s.slot DESC) AS rn
    FROM detail_show_log s
    JOIN (SELECT dt, uid, item, max(click_ts) AS t FROM prepared
          WHERE kind = 'detail' AND item IS NOT NULL GROUP BY ALL) c
      ON s.dt = c.dt AND s.uid = c.uid AND s.item = c.item AND s.show_ts < c.t
  ) WHERE rn = 1
),
feed_attr AS (
  SELECT dt, uid, item, channel, show_ts, group_id, slot, page FROM (
    SELECT s.dt, s.uid, s.item, s.channel, s.show_ts, s.group_id, s.slot, s.page,
           row_number() OVER (PARTITION BY s.dt, s.uid, s.item, s.channel
                              ORDER BY s.show_ts DESC, s.group_id DESC, s.slot DESC, s.page DESC) AS rn
    FROM feed_shows s
    JOIN (SELECT dt, uid, item, channel, max(click_ts) AS t FROM prepared
          WHERE kind = 'feed' AND item IS NOT NULL GROUP BY ALL) c
      ON s.dt = c.dt AND s.uid = c.uid AND s.item = c.item AND s.channel = c.channel AND s.show_ts < c.t
  ) WHERE rn = 1
),
detail_pair_rows AS (
  SELECT a.dt, a.uid, a.item AS pos_item, n.item AS neg_item, n.show_ts
  FROM detail_attr a JOIN detail_show_log n
    ON n.dt = a.dt AND n.uid = a.uid AND n.group_id = a.group_id
   AND n.slot <> a.slot AND n.slot BETWEEN a.slot - 6 AND a.slot + 2
),
feed_pair_rows AS (
  SELECT a.dt, a.uid, a.item AS pos_item, n.item AS neg_item, n.show_ts
  FROM feed_attr a JOIN feed_shows n
    ON n.dt = a.dt AND n.uid = a.uid AND n.group_id = a.group_id AND n.channel = a.channel
   AND n.slot <> a.slot AND n.slot BETWEEN a.slot - 6 AND a.slot + 2
   AND ((n.page > 0 AND a.page > 0) OR (a.page < 0 AND n.page = a.page))
),
blacklist AS (
  SELECT split(rtrim(line, chr(9)), chr(9))[2] AS uid FROM blacklist_lines
  WHERE rtrim(line, chr(9)) <> '' AND len(split(rtrim(line, chr(9)), chr(9))) = 2
)
"""

VALID_CLICK_USERS_SQL = "SELECT * FROM click_log WHERE uid IS NOT NULL AND uid <> '' AND lower(uid) <> 'null'"

CLICK_ITEM_IDS_SQL = (
    "SELECT *, NULLIF(regexp_extract(substr(url, 3), '([a-zA-Z]?[0-9]{15,}).html', 1), '') AS item "
    "FROM click_log"
)

SPLIT_CLICKS_BY_REFERRER_SQL = "WITH " + PREPARED_CLICKS_SQL + " SELECT * FROM prepared"

UNION_FEED_SHOWS_SQL = "WITH " + PREPARED_CLICKS_SQL + " SELECT * FROM feed_shows"

ATTRIBUTE_DETAIL_CLICKS_SQL = "WITH " + PREPARED_CLICKS_SQL + " SELECT * FROM detail_attr"

ATTRIBUTE_FEED_CLICKS_SQL = "WITH " + PREPARED_CLICKS_SQL + " SELECT * FROM feed_attr"

LATEST_SHOW_PER_USER_ITEM_SQL = """
SELECT dt, uid, item, show_ts, group_id, slot FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, uid, item
                               ORDER BY show_ts DESC, group_id DESC, slot DESC) AS rn
  FROM detail_show_log WHERE uid IS NOT NULL AND item IS NOT NULL
) WHERE rn = 1
"""

EXCLUDE_BLACKLISTED_CLICKS_SQL = (
    "WITH " + PREPARED_CLICKS_SQL
    + " SELECT * FROM click_log c WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.uid = c.uid)"
)

DETAIL_PAIRS_SQL = "WITH " + PREPARED_CLICKS_SQL + " SELECT * FROM detail_pair_rows"

FEED_PAIRS_SQL = "WITH " + PREPARED_CLICKS_SQL + " SELECT * FROM feed_pair_rows"

UNION_RAW_PAIRS_SQL = (
    "WITH " + PREPARED_CLICKS_SQL
    + " SELECT * FROM detail_pair_rows UNION ALL SELECT * FROM feed_pair_rows"
)

EXCLUDE_BLACKLISTED_PAIRS_SQL = (
    "WITH " + PREPARED_CLICKS_SQL
    + " SELECT * FROM (SELECT * FROM detail_pair_rows UNION ALL SELECT * FROM feed_pair_rows) p"
    + " WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.uid = p.uid)"
)
