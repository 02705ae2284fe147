"""Position-based readers of the raw tab-delimited logs and the blacklist.

A raw line is split on tab with trailing empty fields dropped.  It is
malformed when it has fewer fields than its layout needs (``short``) or when a
numeric position does not hold an integer of its width (``bad_number``).
``on_malformed="fail"`` stops the job at the first malformed line, so that a
broken upstream export is noticed; ``"drop"`` skips such lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefpairs.functions import text as T
from prefpairs.sources.layouts import LAYOUTS, LOG_DELIMITER, Layout
from prefpairs.tables import path_exists

MALFORMED_MODES = ("fail", "drop")
FIELDS = "_fields"


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_fields``, the line split on tab with trailing empty fields dropped, computed once per row."""
    return T.evaluate_once(lines, **{FIELDS: T.fields_array(F.col(line_col), LOG_DELIMITER)})


def reason_from_fields(layout: Layout, fields: Column) -> Column:
    """``short``, ``bad_number`` or NULL for the split fields of a line of ``layout``."""
    numbers_ok = F.lit(True)
    for pos, kind in layout.numeric_positions():
        parsed = T.parse_long(T.field(fields, pos)) if kind == "long" else T.parse_int(T.field(fields, pos))
        numbers_ok = numbers_ok & parsed.isNotNull()
    return F.when(F.size(fields) < layout.min_fields, F.lit("short")).when(~numbers_ok, F.lit("bad_number"))


def malformed_reason(layout: Layout, line: Column) -> Column:
    """``short``, ``bad_number`` or NULL for a well-formed line of ``layout``."""
    return reason_from_fields(layout, T.fields_array(line, LOG_DELIMITER))


def reason_by_source(source: Column, line: Column, fields: Column | None = None) -> Column:
    """Malformed reason of a line whose layout is named by ``source``; NULL if fine.

    Pass ``fields`` (see :func:`with_fields`) to reuse an already split line.
    """
    fields = fields if fields is not None else T.fields_array(line, LOG_DELIMITER)
    expr = None
    for name, layout in LAYOUTS.items():
        branch = reason_from_fields(layout, fields)
        expr = F.when(source == name, branch) if expr is None else expr.when(source == name, branch)
    return expr


def _guard(df: DataFrame, reason: Column, line: Column, on_malformed: str) -> DataFrame:
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}")
    if on_malformed == "drop":
        return df.where(reason.isNull())
    failure = F.raise_error(F.concat(F.lit("malformed log line ("), reason, F.lit("): "), line))
    return df.where(F.when(reason.isNotNull(), failure).otherwise(F.lit(True)))


def parse_lines(lines: DataFrame, layout: Layout, on_malformed: str = "drop",
                line_col: str = "line", keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Typed rows of ``layout`` from a DataFrame of raw lines.

    Columns are the layout's columns in its order, followed by ``keep``.
    """
    line = F.col(line_col)
    fields = F.col(FIELDS)
    numbers = {name: T.parse_long(T.field(fields, pos)) for pos, name in layout.longs.items()}
    numbers.update({name: T.parse_int(T.field(fields, pos)) for pos, name in layout.ints.items()})
    split = with_fields(lines, line_col)
    typed = T.evaluate_once(split, **numbers)
    short = F.size(fields) < layout.min_fields
    reason = F.when(short, F.lit("short")).when(
        _any_null([F.col(n) for n in numbers]), F.lit("bad_number"))
    guarded = _guard(typed, reason, line, on_malformed)
    texts = {name: T.field(fields, pos) for pos, name in layout.texts.items()}
    exprs = {**{n: F.col(n) for n in numbers}, **texts}
    return guarded.select(*[exprs[c].alias(c) for c in layout.columns], *keep)


def parse_all_sources(lines: DataFrame, on_malformed: str = "drop", keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Typed rows of all logs from one pass over raw lines that name their ``source``.

    Every line is split once and read by the layout of its source.  The result has
    ``source``, the columns of all layouts (NULL where a log has no such column)
    and ``keep``.  Lines of other sources give nothing.
    """
    fields = F.col(FIELDS)

    def by_source(value: Callable[[Layout], Column | None]) -> Column:
        out = F.lit(None)
        for name, layout in LAYOUTS.items():
            branch = value(layout)
            out = out if branch is None else F.when(F.col("source") == name, branch).otherwise(out)
        return out

    def read(places: str, parse: Callable[[Column], Column]) -> dict[str, Column]:
        names = dict.fromkeys(c for layout in LAYOUTS.values() for c in getattr(layout, places).values())
        return {c: by_source(lambda layout: next(
            (parse(T.field(fields, pos)) for pos, name in getattr(layout, places).items() if name == c), None)) for c in names}

    numbers = read("longs", T.parse_long) | read("ints", T.parse_int)
    texts = read("texts", lambda text: text)
    typed = T.evaluate_once(with_fields(lines.where(F.col("source").isin(*LAYOUTS))), **numbers)
    reason = F.when(F.size(fields) < by_source(lambda layout: F.lit(layout.min_fields)), F.lit("short")).when(
        by_source(lambda layout: _any_null([F.col(c) for c in (*layout.longs.values(), *layout.ints.values())])),
        F.lit("bad_number"))
    return _guard(typed, reason, F.col("line"), on_malformed).select(
        "source", *numbers, *[text.alias(name) for name, text in texts.items()], *keep)


def _any_null(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c.isNull()
    return out


def raw_lines_of(raw: DataFrame, source: str, dt: str | None = None) -> DataFrame:
    """Rows of the raw-lines table for one source and, optionally, one day."""
    cond = F.col("source") == source
    if dt is not None:
        cond = cond & (F.col("dt") == dt)
    return raw.where(cond)


def parse_blacklist(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``uid`` of every line that has exactly two tab-delimited fields.

    The uid is field 1 as written, spaces kept; other lines give nothing and
    repeated lines give repeated rows.
    """
    fields = F.col(FIELDS)
    return with_fields(lines, line_col).where(F.size(fields) == 2).select(T.field(fields, 1).alias("uid"))


def read_log_text(spark, root: str, day: str, layout: Layout, on_malformed: str = "fail") -> DataFrame:
    """Typed rows of one day of a tab-delimited log stored as text under ``<root>/dt=<day>``.

    Only that day's folder is opened; without one the day has no rows.  Columns
    are the layout's, plus ``dt``.
    """
    path = f"{root.rstrip('/')}/dt={day}"
    text = spark.read.text(path) if path_exists(spark, path) else spark.createDataFrame([], "value string")
    return parse_lines(text.select(F.col("value").alias("line"), F.lit(day).alias("dt")), layout, on_malformed)


def read_blacklist_text(spark, path: str) -> DataFrame:
    """Blacklisted uids from a tab-delimited text file or folder (no day)."""
    return parse_blacklist(spark.read.text(path).select(F.col("value").alias("line")))
