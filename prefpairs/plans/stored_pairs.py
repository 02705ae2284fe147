"""Queries over stored pairs (job B and its stages, and reports on clean pairs).

Stored pairs are U+0001-delimited lines with their day.  Cleaning rules apply
either to all days together or, with scope ``("dt",)``, to each day alone in
the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators import cleaning
from prefpairs.sources.pairfiles import lookback_days, parse_pair_lines
from prefpairs.tables import PAIR_LINES, ensure_checkpoint_dir, read_table

PAIR_COLUMNS = ["uid", "pos_item", "neg_item", "show_ts"]


def stored_pairs(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Parsed stored pairs, all days or only ``days`` (pushed down as an IN filter on dt)."""
    lines = read_table(spark, root, PAIR_LINES)
    if days is not None:
        lines = lines.where(F.col("dt").isin(days))
    return parse_pair_lines(lines)


def timed_valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Valid stored pairs of all days that carry a show time."""
    return cleaning.valid_pairs(stored_pairs(spark, root)).where(F.col("show_ts").isNotNull())


def clean_days(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Clean pairs with ``dt``, each day cleaned on its own."""
    return cleaning.clean_pairs(stored_pairs(spark, root, days), scope=("dt",))


# Queries ---------------------------------------------------------------------------------------

def parse_stored_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line as (uid, pos_item, neg_item, show_ts, dt), placeholder rows included."""
    return stored_pairs(spark, root)


def read_pairs_range(spark: SparkSession, root: str, first_day: str = "20240229",
                     last_day: str = "20240307") -> DataFrame:
    """Stored pairs of every day folder from ``first_day`` to ``last_day``, each read once."""
    lines = read_table(spark, root, PAIR_LINES).where(F.col("dt").between(first_day, last_day))
    return parse_pair_lines(lines)


def valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stored pairs with two different items and a negative id longer than 2 characters."""
    return cleaning.valid_pairs(stored_pairs(spark, root))


def first_positive_time(spark: SparkSession, root: str) -> DataFrame:
    """Earliest time each user had each item as the clicked item."""
    return cleaning.first_positive_time(timed_valid_pairs(spark, root))


def drop_shown_after_click(spark: SparkSession, root: str) -> DataFrame:
    """Valid pairs without those whose negative the user had clicked strictly earlier."""
    return cleaning.drop_shown_after_click(timed_valid_pairs(spark, root)).select(*PAIR_COLUMNS, "dt")


def distinct_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (uid, pos_item, show_ts) among valid timed pairs."""
    return cleaning.distinct_clicks(timed_valid_pairs(spark, root))


def coclick_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different items one user clicked in the same display batch."""
    return cleaning.coclick_pairs(timed_valid_pairs(spark, root))


def drop_coclicked(spark: SparkSession, root: str) -> DataFrame:
    """Valid timed pairs without those whose negative was clicked in the same batch."""
    return cleaning.drop_coclicked(timed_valid_pairs(spark, root)).select(*PAIR_COLUMNS, "dt")


def clean_pairs_day(spark: SparkSession, root: str, day: str = "20240307") -> DataFrame:
    """Job B on one stored day: valid, not shown after click, not co-clicked."""
    ensure_checkpoint_dir(spark)
    return cleaning.clean_pairs(stored_pairs(spark, root, [day]), checkpoint=True).select(*PAIR_COLUMNS)


def clean_pairs_lookback(spark: SparkSession, root: str, day: str = "20240307",
                         days_back: int = 7) -> DataFrame:
    """Job B over ``day`` and the ``days_back`` days before it, cleaned together."""
    ensure_checkpoint_dir(spark)
    return cleaning.clean_pairs(stored_pairs(spark, root, lookback_days(day, days_back)), checkpoint=True).select(
        *PAIR_COLUMNS, "dt")


def pair_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored day, the rows that survive each cleaning stage, each day cleaned alone."""
    flags = cleaning.stage_flags(stored_pairs(spark, root), scope=("dt",))

    def survivors(flag: str, name: str):
        return F.sum(F.col(flag).cast("long")).alias(name)

    return flags.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_lines"),
        survivors("parsed_ok", "parsed"), survivors("valid", "valid"),
        survivors("after_shown", "after_shown"), survivors("clean", "clean"),
    )


def pair_weights(spark: SparkSession, root: str, day: str = "20240307") -> DataFrame:
    """A week of clean pairs collapsed to (uid, pos_item, neg_item) with weight, days, last_ts."""
    clean = clean_pairs_lookback(spark, root, day)
    return clean.groupBy("uid", "pos_item", "neg_item").agg(
        F.count(F.lit(1)).alias("weight"),
        F.countDistinct("dt").alias("days"),
        F.max("show_ts").alias("last_ts"),
    )


def item_pos_neg_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per item, clean rows with it as clicked and as passed-over item, and clicking users."""
    clicked = F.struct(F.col("pos_item").alias("item"), F.lit(1).alias("p"), F.lit(0).alias("n"), F.col("uid").alias("uid"))
    passed = F.struct(F.col("neg_item").alias("item"), F.lit(0).alias("p"), F.lit(1).alias("n"),
                      F.lit(None).cast("string").alias("uid"))
    return clean_days(spark, root).select(F.inline(F.array(clicked, passed))).groupBy("item").agg(
        F.sum("p").cast("long").alias("as_pos"),
        F.sum("n").cast("long").alias("as_neg"),
        F.countDistinct("uid").alias("users"),
    )


def coclick_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered item pairs with the number of display batches in which both were clicked.

    Clean pairs of every day (each day cleaned alone) give the batches'
    distinct clicks; the batches are then self-joined on (uid, show_ts).
    """
    clicks = clean_days(spark, root).select("uid", "show_ts", "pos_item").distinct()
    left = clicks.select("uid", "show_ts", F.col("pos_item").alias("item_1"))
    right = clicks.select("uid", "show_ts", F.col("pos_item").alias("item_2"))
    pairs = left.join(right, on=["uid", "show_ts"]).where(F.col("item_1") != F.col("item_2"))
    return pairs.groupBy("item_1", "item_2").agg(F.count(F.lit(1)).alias("batches"))


# Reference SQL (DuckDB) --------------------------------------------------------------------------

# DuckDB text of the characters U+0000..U+0020 that are trimmed around a number.
CONTROL_CHARS_SQL = " || ".join(f"chr({c})" for c in range(0x21))

PARSED_PAIRS_SQL = r"""
stripped AS (SELECT dt, line, rtrim(line, chr(1)) AS s FROM pair_lines),
split_lines AS (
  SELECT dt, line, split(s, chr(1)) AS f, CASE WHEN s = '' THEN 0 ELSE len(split(s, chr(1))) END AS n
  FROM stripped
),
parsed AS (
  SELECT CASE WHEN n = 4 THEN f[1] ELSE line END AS uid,
         CASE WHEN n = 4 THEN f[2] END AS pos_item,
         CASE WHEN n = 4 THEN f[3] END AS neg_item,
         CASE WHEN n = 4 AND regexp_matches(trim(f[4], {ctrl}), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(f[4], {ctrl}) AS BIGINT) END AS show_ts,
         dt
  FROM split_lines
),
valid AS (
  SELECT * FROM parsed
  WHERE pos_item IS NOT NULL AND neg_item IS NOT NULL AND pos_item <> neg_item AND length(neg_item) > 2
),
timed AS (SELECT * FROM valid WHERE show_ts IS NOT NULL)
""".replace("{ctrl}", CONTROL_CHARS_SQL)

PARSE_PAIR_LINES_SQL = "WITH " + PARSED_PAIRS_SQL + " SELECT * FROM parsed"

VALID_PAIRS_SQL = "WITH " + PARSED_PAIRS_SQL + " SELECT * FROM valid"

FIRST_POSITIVE_TIME_SQL = (
    "WITH " + PARSED_PAIRS_SQL + " SELECT uid, pos_item, min(show_ts) AS first_ts FROM timed GROUP BY ALL"
)

DROP_SHOWN_AFTER_CLICK_SQL = "WITH " + PARSED_PAIRS_SQL + """
SELECT p.* FROM timed p
WHERE NOT EXISTS (SELECT 1 FROM timed q
                  WHERE q.uid = p.uid AND q.pos_item = p.neg_item AND q.show_ts < p.show_ts)
"""

DISTINCT_CLICKS_SQL = "WITH " + PARSED_PAIRS_SQL + " SELECT DISTINCT uid, pos_item, show_ts FROM timed"

COCLICK_PAIRS_SQL = "WITH " + PARSED_PAIRS_SQL + """
SELECT DISTINCT a.uid, a.show_ts, a.pos_item AS item_1, b.pos_item AS item_2
FROM timed a JOIN timed b ON a.uid = b.uid AND a.show_ts = b.show_ts AND a.pos_item <> b.pos_item
"""

DROP_COCLICKED_SQL = "WITH " + PARSED_PAIRS_SQL + """
SELECT p.* FROM timed p
WHERE NOT (p.pos_item <> p.neg_item AND EXISTS (
  SELECT 1 FROM timed q WHERE q.uid = p.uid AND q.show_ts = p.show_ts AND q.pos_item = p.neg_item))
"""

# Job B per day written in the plain join-then-filter form.
CLEAN_BY_DAY_SQL = PARSED_PAIRS_SQL + """,
step2 AS (
  SELECT p.* FROM timed p
  WHERE NOT EXISTS (SELECT 1 FROM timed q WHERE q.dt = p.dt AND q.uid = p.uid
                    AND q.pos_item = p.neg_item AND q.show_ts < p.show_ts)
),
clean AS (
  SELECT p.* FROM step2 p
  WHERE NOT EXISTS (SELECT 1 FROM step2 q WHERE q.dt = p.dt AND q.uid = p.uid
                    AND q.show_ts = p.show_ts AND q.pos_item = p.neg_item)
)
"""

CLEAN_PAIRS_DAY_SQL = (
    "WITH " + CLEAN_BY_DAY_SQL + " SELECT uid, pos_item, neg_item, show_ts FROM clean WHERE dt = '20240307'"
)

PAIR_STAGE_COUNTS_SQL = "WITH " + CLEAN_BY_DAY_SQL + """
SELECT d.dt, d.n_lines,
       coalesce(p.c, 0) AS parsed, coalesce(v.c, 0) AS valid,
       coalesce(s.c, 0) AS after_shown, coalesce(c.c, 0) AS clean
FROM (SELECT dt, count(*) AS n_lines FROM pair_lines GROUP BY dt) d
LEFT JOIN (SELECT dt, count(*) AS c FROM parsed WHERE show_ts IS NOT NULL GROUP BY dt) p USING (dt)
LEFT JOIN (SELECT dt, count(*) AS c FROM timed GROUP BY dt) v USING (dt)
LEFT JOIN (SELECT dt, count(*) AS c FROM step2 GROUP BY dt) s USING (dt)
LEFT JOIN (SELECT dt, count(*) AS c FROM clean GROUP BY dt) c USING (dt)
"""

ITEM_POS_NEG_COUNTS_SQL = "WITH " + CLEAN_BY_DAY_SQL + """
SELECT item, sum(p)::BIGINT AS as_pos, sum(n)::BIGINT AS as_neg, count(DISTINCT uid) AS users FROM (
  SELECT pos_item AS item, 1 AS p, 0 AS n, uid FROM clean
  UNION ALL SELECT neg_item, 0, 1, NULL FROM clean
) GROUP BY item
"""

COCLICK_ITEM_COUNTS_SQL = "WITH " + CLEAN_BY_DAY_SQL + """,
batch_clicks AS (SELECT DISTINCT uid, show_ts, pos_item FROM clean)
SELECT a.pos_item AS item_1, b.pos_item AS item_2, count(*) AS batches
FROM batch_clicks a JOIN batch_clicks b ON a.uid = b.uid AND a.show_ts = b.show_ts AND a.pos_item <> b.pos_item
GROUP BY ALL
"""

# Job B over the look-back window of 20240307, all eight days cleaned together.
LOOKBACK_SQL = PARSED_PAIRS_SQL + """,
window_rows AS (SELECT * FROM timed WHERE dt BETWEEN '20240229' AND '20240307'),
lb_step2 AS (
  SELECT p.* FROM window_rows p
  WHERE NOT EXISTS (SELECT 1 FROM window_rows q WHERE q.uid = p.uid AND q.pos_item = p.neg_item
                    AND q.show_ts < p.show_ts)
),
lb_clean AS (
  SELECT p.* FROM lb_step2 p
  WHERE NOT EXISTS (SELECT 1 FROM lb_step2 q WHERE q.uid = p.uid AND q.show_ts = p.show_ts
                    AND q.pos_item = p.neg_item)
)
"""

CLEAN_PAIRS_LOOKBACK_SQL = "WITH " + LOOKBACK_SQL + " SELECT uid, pos_item, neg_item, show_ts, dt FROM lb_clean"

PAIR_WEIGHTS_SQL = "WITH " + LOOKBACK_SQL + """
SELECT uid, pos_item, neg_item, count(*) AS weight, count(DISTINCT dt) AS days, max(show_ts) AS last_ts
FROM lb_clean GROUP BY ALL
"""

READ_PAIRS_RANGE_SQL = (
    "WITH " + PARSED_PAIRS_SQL + " SELECT * FROM parsed WHERE dt BETWEEN '20240229' AND '20240307'"
)
