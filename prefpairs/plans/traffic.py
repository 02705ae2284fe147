"""Traffic reports over the page-view log: partner-code cleaning, time keys,
ten-minute rollups, daily totals, and keeping a reporting table current."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators.enrich import add_time_keys, clean_identifiers
from prefpairs.sources.jdbc import publish_table
from prefpairs.operators.traffic import daily_totals, traffic_rollup, visit_keys
from prefpairs.tables import VISIT_LOG, discard, fresh_dir, path_exists, read_table

WEB_ROLLUP_COLUMNS = ["dt", "log_time", "qid", "pv", "uv", "ip", "incr_pv", "incr_uv", "incr_ip"]
WEB_DAY_SCHEMA = ("log_time bigint, qid string, pv bigint, uv bigint, ip bigint, "
                  "incr_pv bigint, incr_uv bigint, incr_ip bigint")
WEB_ROLLUP_SCHEMA = WEB_DAY_SCHEMA + ", dt int"

#: A day's figures are written by so many tasks at most.
FILES_PER_DAY = 4


def visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VISIT_LOG)


def clean_qids(spark: SparkSession, root: str) -> DataFrame:
    """Each view's partner code, cleaned, with its token and integer checks."""
    out = clean_identifiers(visits(spark, root).select("qid"), "qid")
    return out.select("qid", "qid_clean", "qid_token", "qid_integer")


def visit_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Day, previous day, look-back day, midnight and ten-minute keys of each view (UTC)."""
    out = add_time_keys(visits(spark, root).select("log_time"), "log_time")
    return out.select("log_time", "event_time", "event_day", "prev_day", "lookback_day", "midnight", "ten_min",
                      "ten_min_text")


def web_rollup(visit_rows: DataFrame) -> DataFrame:
    return traffic_rollup(visit_keys(visit_rows.where(F.col("site") == "web")), ["qid"])


def traffic_rollup_web(spark: SparkSession, root: str) -> DataFrame:
    """Web traffic per day, ten-minute bucket and partner code, running and per bucket."""
    return web_rollup(visits(spark, root)).select(*WEB_ROLLUP_COLUMNS)


def traffic_rollup_app(spark: SparkSession, root: str) -> DataFrame:
    """App traffic per day, ten-minute bucket, client type and partner code."""
    rows = visit_keys(visits(spark, root).where(F.col("site") == "app"))
    return traffic_rollup(rows, ["app_type", "qid"]).select(
        "dt", "log_time", "app_type", "qid", "pv", "uv", "ip", "incr_pv", "incr_uv", "incr_ip")


def qid_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-day views, distinct users and addresses per partner code and site."""
    return daily_totals(visit_keys(visits(spark, root)), ["site", "qid"]).select(
        "dt", "site", "qid", "pv", "uv", "ip")


def approx_qid_daily_uv(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """As :func:`qid_daily_totals` with sketch estimates of users and addresses."""
    return daily_totals(visit_keys(visits(spark, root)), ["site", "qid"], approximate=True, lg_k=lg_k).select(
        "dt", "site", "qid", "pv", "uv", "ip")


def event_days(spark: SparkSession, root: str) -> list[str]:
    """The distinct event days of the views, as ``yyyyMMdd`` (a short list)."""
    rows = visit_keys(visits(spark, root)).select(F.col("day").cast("string").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def stage_web_rollup(spark: SparkSession, root: str, days: list[str], table_root: str) -> str:
    """Computes the web rollup of the event ``days`` into a new staging folder, one ``dt=<day>`` folder for each.

    One pass reads the views of all days.  The bounds on the time text reach the
    Parquet scan.
    """
    inside = visits(spark, root).where((F.col("log_time") >= min(days)) & (F.substring("log_time", 1, 8) <= max(days)))
    rows = web_rollup(inside).where(F.col("dt").isin([int(day) for day in days]))
    path = f"{table_root}/staging/{uuid.uuid4().hex}"
    rows.repartition("dt", F.pmod(F.xxhash64("qid"), F.lit(FILES_PER_DAY))).write.partitionBy("dt").parquet(path)
    return path


def merge_staged_days(spark: SparkSession, staged: str, table_root: str, days: list[str]) -> None:
    """Merges staged ``days`` into ``<table_root>/main`` by key.

    The staged rows are every key of their days, so the merge replaces those
    days' folders in the main table: it renews known keys, inserts new ones, deletes
    keys no longer produced, and leaves other days untouched.
    """
    for day in days:
        path = f"{staged}/dt={day}"
        rows = spark.read.schema(WEB_DAY_SCHEMA).parquet(path) if path_exists(spark, path) else (
            spark.createDataFrame([], WEB_DAY_SCHEMA))
        rows.write.mode("overwrite").parquet(f"{table_root}/main/dt={day}")


def read_main_table(spark: SparkSession, table_root: str) -> DataFrame:
    main = f"{table_root}/main"
    if not path_exists(spark, main):
        return spark.createDataFrame([], WEB_ROLLUP_SCHEMA).select(*WEB_ROLLUP_COLUMNS)
    return spark.read.schema(WEB_ROLLUP_SCHEMA).option("basePath", main).parquet(main).select(*WEB_ROLLUP_COLUMNS)


def upsert_qid_traffic(spark: SparkSession, root: str, table_root: str | None = None,
                       days: list[str] | None = None) -> DataFrame:
    """Keeps a ten-minute web traffic table current for the event ``days`` (default: all).

    Each run stages the figures of its days and merges them into the main table
    by key.  Rerunning a day leaves the table unchanged.  Returns the main table.
    Pass the table's folder as ``table_root``; without it a new table is
    started, so that days from other inputs never mix in.
    """
    table_root = table_root or fresh_dir(spark, "prefpairs", "qid_traffic")
    days = days if days is not None else event_days(spark, root)
    if days:
        staged = stage_web_rollup(spark, root, days, table_root)
        merge_staged_days(spark, staged, table_root, days)
        discard(spark, staged)
    return read_main_table(spark, table_root)


def publish_traffic_table(spark: SparkSession, root: str, url: str, table: str = "qid_traffic",
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Publishes :func:`traffic_rollup_web` to a database table and reads it back."""
    publish_table(traffic_rollup_web(spark, root), url, table, properties)
    return spark.read.jdbc(url=url, table=table, properties=dict(properties or {})).select(*WEB_ROLLUP_COLUMNS)


# Reference SQL (DuckDB) --------------------------------------------------------------------------

# Visits with the cleaned partner code and UTC event keys, written for DuckDB.
VISIT_KEYS_SQL = r"""
keyed AS (
  SELECT *, CASE WHEN regexp_matches(substr(log_time, 1, 14), '^[0-9]{14}$')
                 THEN try_strptime(substr(log_time, 1, 14), '%Y%m%d%H%M%S') END AS event_time,
         regexp_replace(translate(qid, '\''', ''),
           '(?s)^(.+?)((?:[0-9]{2}|\+[0-9]|-0)(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])){1,5}$', '\1') AS qid_clean
  FROM visit_log
),
v AS (
  SELECT site, app_type, qid_clean AS qid, uid, ip, event_time,
         CAST(strftime(event_time, '%Y%m%d') AS INT) AS day,
         CAST(epoch(event_time) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) % 600 AS bucket
  FROM keyed WHERE event_time IS NOT NULL
)
"""

CLEAN_QIDS_SQL = "WITH " + VISIT_KEYS_SQL + r"""
SELECT qid, qid_clean,
       regexp_matches(qid_clean, '^[A-Za-z0-9_|-]*$') AS qid_token,
       regexp_matches(qid_clean, '^[-+]?[0-9]*$') AS qid_integer
FROM keyed
"""

# Brute force: every bucket recounts its day from midnight.
TRAFFIC_ROLLUP_WEB_SQL = "WITH " + VISIT_KEYS_SQL + """,
w AS (SELECT * FROM v WHERE site = 'web'),
b AS (SELECT DISTINCT day, bucket, qid FROM w)
SELECT b.day AS dt, b.bucket AS log_time, b.qid,
       count(*) AS pv, count(DISTINCT w.uid) AS uv, count(DISTINCT w.ip) AS ip,
       count(*) FILTER (WHERE w.bucket = b.bucket) AS incr_pv,
       count(DISTINCT w.uid) - count(DISTINCT w.uid) FILTER (WHERE w.bucket < b.bucket) AS incr_uv,
       count(DISTINCT w.ip) - count(DISTINCT w.ip) FILTER (WHERE w.bucket < b.bucket) AS incr_ip
FROM b JOIN w ON w.day = b.day AND w.qid IS NOT DISTINCT FROM b.qid AND w.bucket <= b.bucket
GROUP BY ALL
"""

TRAFFIC_ROLLUP_APP_SQL = "WITH " + VISIT_KEYS_SQL + """,
w AS (SELECT * FROM v WHERE site = 'app'),
b AS (SELECT DISTINCT day, bucket, app_type, qid FROM w)
SELECT b.day AS dt, b.bucket AS log_time, b.app_type, b.qid,
       count(*) AS pv, count(DISTINCT w.uid) AS uv, count(DISTINCT w.ip) AS ip,
       count(*) FILTER (WHERE w.bucket = b.bucket) AS incr_pv,
       count(DISTINCT w.uid) - count(DISTINCT w.uid) FILTER (WHERE w.bucket < b.bucket) AS incr_uv,
       count(DISTINCT w.ip) - count(DISTINCT w.ip) FILTER (WHERE w.bucket < b.bucket) AS incr_ip
FROM b JOIN w ON w.day = b.day AND w.app_type IS NOT DISTINCT FROM b.app_type
             AND w.qid IS NOT DISTINCT FROM b.qid AND w.bucket <= b.bucket
GROUP BY ALL
"""

QID_DAILY_TOTALS_SQL = "WITH " + VISIT_KEYS_SQL + """
SELECT day AS dt, site, qid, count(*) AS pv, count(DISTINCT uid) AS uv, count(DISTINCT ip) AS ip
FROM v GROUP BY ALL
"""

UPSERT_QID_TRAFFIC_SQL = TRAFFIC_ROLLUP_WEB_SQL

VISIT_TIME_KEYS_SQL = "WITH " + VISIT_KEYS_SQL + """
SELECT log_time, event_time,
       strftime(event_time, '%Y%m%d') AS event_day,
       strftime(event_time - INTERVAL 1 DAY, '%Y%m%d') AS prev_day,
       strftime(event_time - INTERVAL 7 DAY, '%Y%m%d') AS lookback_day,
       date_trunc('day', event_time) AS midnight,
       to_timestamp(CAST(epoch(event_time) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) % 600)::TIMESTAMP AS ten_min,
       strftime(to_timestamp(CAST(epoch(event_time) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) % 600)::TIMESTAMP,
                '%Y-%m-%d %H:%M:%S') AS ten_min_text
FROM keyed
"""
