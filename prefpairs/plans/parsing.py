"""Queries over the raw log lines: typed readers, quarantine, counts, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators.clicks import valid_click_users, with_item_ids
from prefpairs.operators.shows import default_channel, preview
from prefpairs.sources import loglines
from prefpairs.sources.layouts import APP, CLICK, DETAIL, WEB, Layout
from prefpairs.tables import BLACKLIST_LINES, RAW_LOG_LINES, read_table


def _parsed(spark: SparkSession, root: str, layout: Layout, on_malformed: str) -> DataFrame:
    raw = loglines.raw_lines_of(read_table(spark, root, RAW_LOG_LINES), layout.source)
    return loglines.parse_lines(raw, layout, on_malformed)


def parse_click_lines(spark: SparkSession, root: str, on_malformed: str = "drop") -> DataFrame:
    """Click lines of all days by position, usable users only, with the article id."""
    clicks = with_item_ids(valid_click_users(_parsed(spark, root, CLICK, on_malformed)))
    return clicks.select("click_ts", "uid", "referrer", "url", "item", "dt")


def parse_detail_show_lines(spark: SparkSession, root: str, on_malformed: str = "drop") -> DataFrame:
    """Detail impression lines of all days by position; text fields as written."""
    return _parsed(spark, root, DETAIL, on_malformed)


def parse_web_show_lines(spark: SparkSession, root: str, on_malformed: str = "drop") -> DataFrame:
    """Web feed impression lines by position, an empty channel becoming ``null``."""
    return default_channel(_parsed(spark, root, WEB, on_malformed))


def parse_app_show_lines(spark: SparkSession, root: str, on_malformed: str = "drop") -> DataFrame:
    """App feed impression lines by position, an empty channel becoming ``null``."""
    return default_channel(_parsed(spark, root, APP, on_malformed))


def parse_blacklist_lines(spark: SparkSession, root: str) -> DataFrame:
    """The uid of every two-field blacklist line, repeats kept."""
    return loglines.parse_blacklist(read_table(spark, root, BLACKLIST_LINES))


def _with_reason(spark: SparkSession, root: str) -> DataFrame:
    raw = loglines.with_fields(read_table(spark, root, RAW_LOG_LINES))
    reason = loglines.reason_by_source(F.col("source"), F.col("line"), F.col(loglines.FIELDS))
    return raw.withColumn("reason", reason).drop(loglines.FIELDS)


def malformed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines the position-based readers reject, with ``short`` or ``bad_number``."""
    return _with_reason(spark, root).where(F.col("reason").isNotNull()).select("source", "dt", "line", "reason")


def log_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, parsed lines and rejected lines per source and day."""
    counts = _with_reason(spark, root).groupBy("source", "dt").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("reason").alias("malformed"),
    )
    return counts.select("source", "dt", "n_lines", (F.col("n_lines") - F.col("malformed")).alias("parsed"),
                         "malformed")


def preview_log_lines(spark: SparkSession, root: str, source: str = "click", day: str = "20240305",
                      n: int = 10) -> DataFrame:
    """The first ``n`` raw lines of one source and day in byte order of the line.

    ``orderBy`` followed by ``limit`` is planned as a top-k, so no full sort runs.
    """
    raw = read_table(spark, root, RAW_LOG_LINES)
    return preview(raw.where((F.col("source") == source) & (F.col("dt") == day)).select("line"), n, ["line"])


# Reference SQL (DuckDB) --------------------------------------------------------------------------

PREVIEW_LOG_LINES_SQL = """
SELECT line FROM raw_log_lines WHERE source = 'click' AND dt = '20240305'
ORDER BY line COLLATE "binary" LIMIT 10
"""

PARSE_BLACKLIST_LINES_SQL = """
SELECT split(rtrim(line, chr(9)), chr(9))[2] AS uid FROM blacklist_lines
WHERE rtrim(line, chr(9)) <> '' AND len(split(rtrim(line, chr(9)), chr(9))) = 2
"""


def _split_lines_sql(source: str) -> str:
    return f"""
split_lines AS (
  SELECT dt, line,
         CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM raw_log_lines WHERE source = '{source}'
)"""


# DuckDB text of a field read as an integer of the given type, NULL when it is not one.
def _number_sql(pos: int, kind: str) -> str:
    trimmed = f"trim(f[{pos + 1}], {{ctrl}})"
    return (f"CASE WHEN regexp_matches({trimmed}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({trimmed} AS {kind}) END")


def _layout_sql(layout: Layout) -> str:
    from prefpairs.plans.stored_pairs import CONTROL_CHARS_SQL

    numbers = [(pos, "BIGINT", name) for pos, name in layout.longs.items()]
    numbers += [(pos, "INTEGER", name) for pos, name in layout.ints.items()]
    cols = [f"{_number_sql(p, k)} AS {n}" for p, k, n in numbers]
    cols += [f"f[{p + 1}] AS {n}" for p, n in layout.texts.items()]
    ok = " AND ".join([f"len(f) >= {layout.min_fields}"] + [f"{_number_sql(p, k)} IS NOT NULL" for p, k, _ in numbers])
    body = "WITH " + _split_lines_sql(layout.source) + f"""
SELECT {', '.join(cols)}, dt FROM split_lines WHERE {ok}"""
    return body.replace("{ctrl}", CONTROL_CHARS_SQL)


PARSE_DETAIL_SHOW_LINES_SQL = f"SELECT {', '.join(DETAIL.columns)}, dt FROM ({_layout_sql(DETAIL)})"

PARSE_WEB_SHOW_LINES_SQL = (
    "SELECT show_ts, uid, coalesce(nullif(channel, ''), 'null') AS channel, page, item, group_id, slot, dt "
    f"FROM ({_layout_sql(WEB)})"
)

PARSE_APP_SHOW_LINES_SQL = (
    "SELECT show_ts, uid, coalesce(nullif(channel, ''), 'null') AS channel, page, item, group_id, slot, dt "
    f"FROM ({_layout_sql(APP)})"
)

PARSE_CLICK_LINES_SQL = (
    "SELECT click_ts, uid, referrer, url, "
    "NULLIF(regexp_extract(substr(url, 3), '([a-zA-Z]?[0-9]{15,}).html', 1), '') AS item, dt "
    f"FROM ({_layout_sql(CLICK)}) WHERE uid <> '' AND lower(uid) <> 'null'"
)


def _reason_sql() -> str:
    from prefpairs.plans.stored_pairs import CONTROL_CHARS_SQL

    branches = []
    for layout in (CLICK, DETAIL, WEB, APP):
        nums = [(p, "BIGINT") for p in layout.longs] + [(p, "INTEGER") for p in layout.ints]
        bad = " OR ".join(f"{_number_sql(p, k)} IS NULL" for p, k in nums)
        branches.append(f"WHEN source = '{layout.source}' THEN CASE WHEN len(f) < {layout.min_fields} THEN 'short' "
                        f"WHEN {bad} THEN 'bad_number' END")
    return f"""
reasons AS (
  SELECT source, dt, line, CASE {' '.join(branches)} END AS reason FROM (
    SELECT source, dt, line,
           CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] ELSE split(rtrim(line, chr(9)), chr(9)) END AS f
    FROM raw_log_lines)
)""".replace("{ctrl}", CONTROL_CHARS_SQL)


MALFORMED_LOG_LINES_SQL = "WITH " + _reason_sql() + " SELECT source, dt, line, reason FROM reasons WHERE reason IS NOT NULL"

LOG_LINE_COUNTS_SQL = "WITH " + _reason_sql() + """
SELECT source, dt, count(*) AS n_lines, count(*) - count(reason) AS parsed, count(reason) AS malformed
FROM reasons GROUP BY ALL
"""
