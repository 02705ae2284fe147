"""Removing users from stored days of preference pairs after they were blacklisted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.sources.layouts import PAIR_DELIMITER
from prefpairs.sources.pairfiles import day_path
from prefpairs.tables import discard, folders_in, materialize

#: A day's rows wait here, whole, while its folder is being replaced.  Spark skips folders with this first letter.
STAGED = "_purged"


def _read(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    return spark.read.format(file_format).option("lineSep", "\n").load(path)


def _write(rows: DataFrame, path: str, file_format: str) -> None:
    rows.write.format(file_format).mode("overwrite").save(path)


def _replace_day(spark: SparkSession, rows: DataFrame, root: str, day: str, file_format: str) -> None:
    """Replaces a day by way of a staged copy, from which :func:`purge_users` restores it after a stop."""
    staged = f"{root}/{STAGED}/dt={day}"
    _write(rows, staged, file_format)
    _write(_read(spark, staged, file_format), day_path(root, day), file_format)
    discard(spark, staged)


def purge_users(spark: SparkSession, root: str, blacklist: DataFrame, file_format: str = "text") -> list[str]:
    """Removes all lines of blacklisted users from ``<root>/dt=<day>`` and returns the days that were rewritten.

    ``blacklist`` has ``uid``.  A stored line is one text column; its user is
    what stands before the first U+0001, or the whole line.  Days without such
    users keep their files.  After a stop, run it again: it first completes the
    day that was being replaced.
    """
    root = root.rstrip("/")
    for name in folders_in(spark, f"{root}/{STAGED}"):
        rows, path = materialize(_read(spark, f"{root}/{STAGED}/{name}", file_format), "purge")
        _replace_day(spark, rows, root, name.removeprefix("dt="), file_format)
        discard(spark, path)

    def user(lines: DataFrame) -> Column:
        return F.substring_index(lines[lines.columns[0]], PAIR_DELIMITER, 1)

    uids = blacklist.select("uid")
    stored = _read(spark, root, file_format)
    days = stored.join(uids, user(stored) == uids["uid"], "left_semi").select(F.col("dt").cast("string")).distinct()
    affected = sorted(r.dt for r in days.collect())
    for day in affected:
        lines = _read(spark, day_path(root, day), file_format)
        _replace_day(spark, lines.join(uids, user(lines) == uids["uid"], "left_anti"), root, day, file_format)
    return affected


def stored_lines(spark: SparkSession, root: str, file_format: str = "text") -> DataFrame:
    """``(dt, line)`` of all stored days."""
    lines = _read(spark, root, file_format)
    return lines.select(F.col("dt").cast("string"), F.col(lines.columns[0]).alias("line"))


PURGE_BLACKLISTED_HISTORY_SQL = """
SELECT dt, line FROM pair_lines WHERE split_part(line, chr(1), 1) NOT IN (
  SELECT split(rtrim(line, chr(9)), chr(9))[2] FROM blacklist_lines WHERE len(split(rtrim(line, chr(9)), chr(9))) = 2)
"""
