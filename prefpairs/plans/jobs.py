"""Job A (build raw pairs for a day) and job B (clean them), with their sinks.

* :func:`build_pairs_day` reads one day of logs, builds the raw pairs and
  replaces that day's folder of U+0001-delimited text.
* :func:`build_pairs_from_lines` does the same from the raw tab-delimited lines,
  :func:`write_pairs_from_text` from logs stored as text files.
* :func:`build_and_clean_pairs` runs job A and then job B on its result.
* :func:`backfill_pairs_range` runs job A day by day and can resume after a stop.

Output folders default to a folder under ``spark.checkpoint.dir``; pass
``out_root`` to write elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.operators import cleaning
from prefpairs.operators.neighbours import SLOTS_AFTER, SLOTS_BEFORE
from prefpairs.operators.shows import default_channel
from prefpairs.plans.logs import PREPARED_CLICKS_SQL, Logs, build_pairs, load_blacklist, load_logs
from prefpairs.sources import loglines
from prefpairs.sources.layouts import APP, CLICK, DETAIL, WEB
from prefpairs.sources.pairfiles import (append_pairs_day as append_day, as_stored, day_path, days_between,
                                         lookback_days, parse_pair_lines, read_pair_files, write_pairs_day)
from prefpairs.tables import (BLACKLIST_LINES, PAIR_LINES, RAW_LOG_LINES, discard, ensure_checkpoint_dir, fresh_dir,
                              materialize, path_exists, read_table, shared_dir)

PAIR_COLUMNS = ["uid", "pos_item", "neg_item", "show_ts"]


def _require_day(day: str | None) -> str:
    if not day:
        raise ValueError("a day (yyyyMMdd) is required")
    return day


def pairs_of_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Job A's rows for ``day``: raw pairs of that day's logs without blacklisted users."""
    _require_day(day)
    return build_pairs(load_logs(spark, root, day), load_blacklist(spark, root)).select(*PAIR_COLUMNS)


def build_pairs_day(spark: SparkSession, root: str, day: str = "20240306", out_root: str | None = None,
                    num_files: int | None = None) -> DataFrame:
    """Job A: build the raw pairs of ``day`` and replace ``<out_root>/dt=<day>``.

    Returns the pairs as values (NULL stays NULL).  They are computed once, into
    the shared folder, and both the text and the result are read from there.
    """
    pairs, _ = materialize(pairs_of_day(spark, root, day), "pairs")
    write_pairs_day(pairs, out_root or shared_dir(spark, "prefpairs", "raw_pairs"), day, num_files)
    return pairs


def parsed_logs_of_day(spark: SparkSession, root: str, day: str, on_malformed: str = "drop") -> Logs:
    """The four logs of ``day`` parsed from the raw tab-delimited lines.

    Pairing reads each log several times, so one pass over the lines parses all
    logs into the shared folder, with files of its own for each log.  In ``fail``
    mode a malformed line stops the job there, before any join runs.
    """
    raw = read_table(spark, root, RAW_LOG_LINES).where(F.col("dt") == day)
    rows, _ = materialize(loglines.parse_all_sources(raw, on_malformed), "logs", partition_by="source")
    click, detail, web, app = (rows.where(F.col("source") == layout.source).select(*layout.columns, "dt")
                               for layout in (CLICK, DETAIL, WEB, APP))
    return Logs(click, detail, default_channel(web), default_channel(app))


def build_pairs_from_lines(spark: SparkSession, root: str, day: str = "20240306", on_malformed: str = "drop",
                           out_root: str | None = None) -> DataFrame:
    """Job A from raw lines: parse the day's click and impression lines by
    position, build the raw pairs and replace ``<out_root>/dt=<day>``."""
    _require_day(day)
    logs = parsed_logs_of_day(spark, root, day, on_malformed)
    blacklist = loglines.parse_blacklist(read_table(spark, root, BLACKLIST_LINES))
    pairs, _ = materialize(build_pairs(logs, blacklist).select(*PAIR_COLUMNS), "pairs")
    write_pairs_day(pairs, out_root or shared_dir(spark, "prefpairs", "raw_pairs_from_lines"), day)
    return pairs


def write_pairs_from_text(spark: SparkSession, log_roots: dict[str, str], blacklist: str, out_root: str, day: str,
                          on_malformed: str = "fail", before: int = SLOTS_BEFORE, after: int = SLOTS_AFTER,
                          num_files: int | None = None) -> DataFrame:
    """Job A from logs stored as tab-delimited text; replaces ``<out_root>/dt=<day>`` and returns the pairs.

    ``log_roots`` names the folder of the ``click``, ``detail``, ``web`` and
    ``app`` log, each with a folder ``dt=<day>``; a log without that folder had no
    rows on the day.  ``blacklist`` is a text file or folder.  ``before`` and
    ``after`` bound the slots that count as neighbours.
    """
    _require_day(day)
    click, detail, web, app = (
        materialize(loglines.read_log_text(spark, log_roots[layout.source], day, layout, on_malformed), "logs", layout.source)[0]
        for layout in (CLICK, DETAIL, WEB, APP))
    logs = Logs(click, detail, default_channel(web), default_channel(app))
    built = build_pairs(logs, loglines.read_blacklist_text(spark, blacklist), before, after)
    pairs, _ = materialize(built.select(*PAIR_COLUMNS), "pairs")
    write_pairs_day(pairs, out_root, day, num_files)
    return pairs


def build_and_clean_pairs(spark: SparkSession, root: str, day: str = "20240306") -> DataFrame:
    """Job A then job B for one day: clean training pairs from one day of logs.

    Job B refers to its input several times, so job A's rows are written to
    the reliable checkpoint folder once and read back, instead of being
    recomputed for every reference.
    """
    ensure_checkpoint_dir(spark)
    raw = pairs_of_day(spark, root, day).checkpoint(eager=True)
    return cleaning.clean_pairs(raw, checkpoint=True).select(*PAIR_COLUMNS)


def backfill_pairs_range(spark: SparkSession, root: str, first_day: str = "20240305",
                         last_day: str = "20240308", out_root: str | None = None,
                         force: bool = False) -> DataFrame:
    """Job A for every calendar day of a range, one day per folder.

    A day whose folder holds a completed write (Spark's ``_SUCCESS`` marker)
    is skipped unless ``force``; a stopped run is resumed by running the
    range again, and each day is replaced as a whole, so every day exists
    once.  Returns the pairs of the range with ``dt``, as values (NULL stays
    NULL).  Days built in this run are read back; only those skipped are built
    again for the result, because their text can't tell NULL from ``null``.
    Pass the pairs folder as ``out_root`` to resume it; without it a new folder
    is used, so that days written from other inputs are never taken as done.
    """
    out_root = out_root or fresh_dir(spark, "prefpairs", "backfilled_pairs")
    values = fresh_dir(spark, "prefpairs", "backfilled_values")
    days, skipped = days_between(first_day, last_day), []
    for day in days:
        if not force and path_exists(spark, day_path(out_root, day) + "/_SUCCESS"):
            skipped.append(day)
            continue
        pairs_of_day(spark, root, day).write.parquet(day_path(values, day))
        write_pairs_day(spark.read.parquet(day_path(values, day)), out_root, day)
    again = build_pairs(load_logs(spark, root), load_blacklist(spark, root)).where(F.col("dt").isin(skipped)).select(*PAIR_COLUMNS, "dt")
    if len(skipped) == len(days):
        return again
    built = spark.read.schema(again.schema).parquet(values)
    return built.unionByName(again) if skipped else built


def append_pairs_day(spark: SparkSession, root: str, day: str = "20240306", out_root: str | None = None,
                     times: int = 2) -> DataFrame:
    """Appends job A's rows for ``day`` to a pairs folder ``times`` times and reads the day back.

    Without ``out_root`` a new folder is used, so the day starts empty.
    Appending adds files and never touches earlier content or other days.
    """
    out_root = out_root or fresh_dir(spark, "prefpairs", "appended_pairs")
    pairs, path = materialize(pairs_of_day(spark, root, day), "pairs")
    for _ in range(times):
        append_day(pairs, out_root, day)
    discard(spark, path)
    return as_stored(read_pair_files(spark, out_root, [day]))


def clean_stored_days(spark: SparkSession, pairs_root: str, out_root: str, day: str,
                      days_back: int = 0) -> DataFrame:
    """Job B on stored text pairs: cleans ``day`` (and ``days_back`` earlier
    days together with it) and replaces ``<out_root>/dt=<day>`` with the
    surviving rows of ``day``.  Lines without four fields or an integer time
    are dropped."""
    days = lookback_days(_require_day(day), days_back)
    parsed = parse_pair_lines(read_pair_files(spark, pairs_root, days))
    ensure_checkpoint_dir(spark)
    clean = cleaning.clean_pairs(parsed, checkpoint=True).where(F.col("dt") == day).select(*PAIR_COLUMNS)
    write_pairs_day(clean, out_root, day)
    return clean


def clean_built_pairs_day(spark: SparkSession, root: str, day: str = "20240306",
                          pairs_root: str | None = None, clean_root: str | None = None) -> DataFrame:
    """Job A then job B through the stored text, as the jobs run in production.

    Job A replaces ``<pairs_root>/dt=<day>``; job B reads that text back and
    replaces ``<clean_root>/dt=<day>``.  A NULL item written by job A is read
    back as the text ``null``, which job B treats as an ordinary item id.
    """
    run = fresh_dir(spark, "prefpairs", "built_and_cleaned")
    pairs_root = pairs_root or f"{run}/raw"
    clean_root = clean_root or f"{run}/clean"
    write_pairs_day(pairs_of_day(spark, root, day), pairs_root, day)
    clean_stored_days(spark, pairs_root, clean_root, day)
    return as_stored(read_pair_files(spark, clean_root, [day]))


def reconcile_pairs_day(spark: SparkSession, root: str, day: str = "20240306") -> DataFrame:
    """Pairs whose count differs between a rebuilt day and the stored day.

    The built side is written form (NULL as the text ``null``); the stored
    side keeps well-formed lines only.  Both are counted in one aggregation.
    """
    built = pairs_of_day(spark, root, day).select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(c) for c in PAIR_COLUMNS[:3]],
        F.col("show_ts"), F.lit(1).alias("b"), F.lit(0).alias("s"))
    stored = parse_pair_lines(read_table(spark, root, PAIR_LINES).where(F.col("dt") == day))
    stored = stored.where(F.col("show_ts").isNotNull()).select(
        *PAIR_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("s"))
    counts = built.unionByName(stored).groupBy(*PAIR_COLUMNS).agg(
        F.sum("b").cast("long").alias("n_built"), F.sum("s").cast("long").alias("n_stored"))
    return counts.where(F.col("n_built") != F.col("n_stored"))


__all__ = [
    "append_pairs_day", "backfill_pairs_range", "build_and_clean_pairs", "build_pairs_day", "clean_built_pairs_day",
    "clean_stored_days",
    "build_pairs_from_lines", "pairs_of_day", "parsed_logs_of_day", "reconcile_pairs_day",
    "write_pairs_from_text",
]


# Reference SQL (DuckDB) --------------------------------------------------------------------------

_BUILT_SQL = "WITH " + PREPARED_CLICKS_SQL + """,
built AS (
  SELECT * FROM (SELECT * FROM detail_pair_rows UNION ALL SELECT * FROM feed_pair_rows) p
  WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.uid = p.uid)
)"""

BUILD_PAIRS_DAY_SQL = _BUILT_SQL + " SELECT uid, pos_item, neg_item, show_ts FROM built WHERE dt = '20240306'"

BACKFILL_PAIRS_RANGE_SQL = (
    _BUILT_SQL + " SELECT uid, pos_item, neg_item, show_ts, dt FROM built WHERE dt BETWEEN '20240305' AND '20240308'"
)

CLEAN_BUILT_PAIRS_DAY_SQL = _BUILT_SQL + """,
day AS (SELECT uid, pos_item, coalesce(neg_item, 'null') AS neg_item, show_ts FROM built WHERE dt = '20240306'),
valid AS (SELECT * FROM day WHERE pos_item <> neg_item AND length(neg_item) > 2),
step2 AS (SELECT p.* FROM valid p WHERE NOT EXISTS (
  SELECT 1 FROM valid q WHERE q.uid = p.uid AND q.pos_item = p.neg_item AND q.show_ts < p.show_ts))
SELECT p.uid, p.pos_item, p.neg_item, p.show_ts FROM step2 p WHERE NOT EXISTS (
  SELECT 1 FROM step2 q WHERE q.uid = p.uid AND q.show_ts = p.show_ts AND q.pos_item = p.neg_item)
"""

BUILD_AND_CLEAN_PAIRS_SQL = _BUILT_SQL + """,
day AS (SELECT * FROM built WHERE dt = '20240306'),
valid AS (SELECT * FROM day WHERE pos_item IS NOT NULL AND neg_item IS NOT NULL AND pos_item <> neg_item
          AND length(neg_item) > 2),
step2 AS (SELECT p.* FROM valid p WHERE NOT EXISTS (
  SELECT 1 FROM valid q WHERE q.uid = p.uid AND q.pos_item = p.neg_item AND q.show_ts < p.show_ts))
SELECT p.uid, p.pos_item, p.neg_item, p.show_ts FROM step2 p WHERE NOT EXISTS (
  SELECT 1 FROM step2 q WHERE q.uid = p.uid AND q.show_ts = p.show_ts AND q.pos_item = p.neg_item)
"""
