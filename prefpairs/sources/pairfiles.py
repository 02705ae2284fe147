"""Stored preference pairs: U+0001-delimited text, one folder ``dt=<day>`` per day.

A stored line is ``uid, pos_item, neg_item, show_ts`` joined by U+0001, with
NULL written as the text ``null``.  Writing a day replaces its folder and
leaves other days alone; appending adds files beside existing ones.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.functions import text as T
from prefpairs.sources.layouts import PAIR_DELIMITER

PAIR_COLUMNS = ("uid", "pos_item", "neg_item", "show_ts")

DAY_FORMAT = "%Y%m%d"


def parse_pair_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Pairs from stored lines, one output row per input line.

    A line with exactly four fields (after dropping empty trailing fields)
    gives its first three fields as written and ``show_ts`` as a 64-bit
    integer, or NULL when field 3 is not one.  Any other line gives
    ``uid`` = the whole line and NULL elsewhere, so that validity filters drop it.
    """
    line = F.col(line_col)
    split = T.evaluate_once(lines, _fields=T.fields_array(line, PAIR_DELIMITER))
    fields = F.col("_fields")
    four = F.size(fields) == 4
    parsed = T.evaluate_once(split, _show_ts=F.when(four, T.parse_long(T.field(fields, 3))))
    return parsed.select(
        F.when(four, T.field(fields, 0)).otherwise(line).alias("uid"),
        F.when(four, T.field(fields, 1)).alias("pos_item"),
        F.when(four, T.field(fields, 2)).alias("neg_item"),
        F.col("_show_ts").alias("show_ts"),
        *keep,
    )


def pair_text(pairs: DataFrame) -> DataFrame:
    """One ``value`` column per pair: the four fields joined by U+0001, NULL as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in PAIR_COLUMNS]
    return pairs.select(F.concat_ws(PAIR_DELIMITER, *parts).alias("value"))


def day_path(root: str, day: str) -> str:
    return f"{root.rstrip('/')}/dt={day}"


def write_pairs_day(pairs: DataFrame, root: str, day: str, num_files: int | None = None) -> str:
    """Replace the folder of ``day`` under ``root`` with ``pairs``; other days stay.

    The folder is cleared even when ``pairs`` is empty, and a rerun after a
    stopped run leaves exactly one copy of the day.  ``num_files`` caps the
    number of files with a final shuffle that keeps the upstream stages wide.
    """
    out = pair_text(pairs)
    if num_files:
        out = out.repartition(num_files)
    path = day_path(root, day)
    out.write.mode("overwrite").text(path)
    return path


def append_pairs_day(pairs: DataFrame, root: str, day: str) -> str:
    """Add ``pairs`` as new files in the folder of ``day``, creating it if needed."""
    path = day_path(root, day)
    pair_text(pairs).write.mode("append").text(path)
    return path


def read_pair_files(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """Stored lines of the given days under ``root`` as ``(dt, line)``.

    Only the listed day folders are opened; a day without a folder gives no rows.
    """
    from prefpairs.tables import path_exists

    frames = []
    for day in days:
        path = day_path(root, day)
        if path_exists(spark, path):
            frames.append(spark.read.text(path, lineSep="\n").select(F.lit(day).alias("dt"), F.col("value").alias("line")))
    if not frames:
        return spark.createDataFrame([], "dt string, line string")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def as_stored(lines: DataFrame) -> DataFrame:
    """Stored lines read back as four text fields and an integer time, as written."""
    parsed = parse_pair_lines(lines)
    return parsed.select(*PAIR_COLUMNS)


def parse_day(day: str) -> date:
    return datetime.strptime(day, DAY_FORMAT).date()


def days_between(first: str, last: str) -> list[str]:
    """Every calendar day from ``first`` to ``last`` inclusive, as ``yyyyMMdd``."""
    start, end = parse_day(first), parse_day(last)
    if end < start:
        raise ValueError(f"empty day range {first}..{last}")
    return [(start + timedelta(days=i)).strftime(DAY_FORMAT) for i in range((end - start).days + 1)]


def lookback_days(day: str, days_back: int = 7) -> list[str]:
    """``day`` and the ``days_back`` calendar days before it, oldest first."""
    end = parse_day(day)
    return days_between((end - timedelta(days=days_back)).strftime(DAY_FORMAT), day)
