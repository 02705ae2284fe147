"""Table-level identifier cleaning and time keys for any log column.

These apply the identifier rules of :mod:`prefpairs.functions.ids` and the
time rules of :mod:`prefpairs.functions.timekeys` to a whole table in one
projection, so they run inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.functions import timekeys as K
from prefpairs.functions.ids import clean_qid, is_integer_text, is_token, regexp_group_after
from prefpairs.functions.text import evaluate_once


def clean_identifiers(df: DataFrame, col: str, pattern: str | None = None, group: int = 1) -> DataFrame:
    """Adds ``<col>_clean`` (quotes and backslashes removed, then up to five
    trailing yyMMdd dates), ``<col>_token`` and ``<col>_integer`` checks.

    With ``pattern``, also adds ``<col>_match``: group ``group`` of the first
    match, searching from character offset ``group``.
    """
    cleaned = evaluate_once(df, **{f"{col}_clean": clean_qid(F.col(col))})
    out = cleaned.withColumns({
        f"{col}_token": is_token(F.col(f"{col}_clean")),
        f"{col}_integer": is_integer_text(F.col(f"{col}_clean")),
    })
    if pattern:
        out = out.withColumn(f"{col}_match", regexp_group_after(F.col(col), pattern, group))
    return out


def add_time_keys(df: DataFrame, col: str, lookback_days: int = 7) -> DataFrame:
    """Adds UTC time keys from a ``yyyyMMddHHmmss`` text column.

    ``event_time`` (strict: 31 February gives NULL), ``event_day``,
    ``prev_day``, ``lookback_day`` (``lookback_days`` earlier), ``midnight``,
    ``ten_min`` and ``ten_min_text``; all NULL when the time is not readable.
    """
    timed = evaluate_once(df, event_time=K.compact_time(F.col(col)))
    epoch = F.unix_seconds(F.col("event_time"))
    day = F.date_from_unix_date(F.floor(epoch / K.SECONDS_PER_DAY).cast("int"))
    ten_min = F.timestamp_seconds(K.floor_to(epoch, K.TEN_MINUTES))
    text = F.col(col)
    ten_min_text = F.concat(
        F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2), F.lit(" "),
        F.substring(text, 9, 2), F.lit(":"), F.substring(text, 11, 1), F.lit("0:00"))
    return timed.withColumns({
        "event_day": F.date_format(day, "yyyyMMdd"),
        "prev_day": K.shift_day(day, -1),
        "lookback_day": K.shift_day(day, -lookback_days),
        "midnight": F.timestamp_seconds(F.floor(epoch / K.SECONDS_PER_DAY) * K.SECONDS_PER_DAY),
        "ten_min": ten_min,
        "ten_min_text": F.when(F.col("event_time").isNotNull(), ten_min_text),
    })
