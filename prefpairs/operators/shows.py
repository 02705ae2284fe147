"""Impression-log operators: channel defaults, the feed union, latest impression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_SHOW_COLUMNS = ("show_ts", "uid", "channel", "page", "item", "group_id", "slot", "dt")

# The text that stands for a missing feed channel.
MISSING_CHANNEL = "null"


def default_channel(shows: DataFrame) -> DataFrame:
    """Replaces a NULL or empty channel with the text ``null``; others stay as logged."""
    return shows.withColumn(
        "channel", F.coalesce(F.nullif(F.col("channel"), F.lit("")), F.lit(MISSING_CHANNEL))
    )


def union_feed_shows(web: DataFrame, app: DataFrame) -> DataFrame:
    """All web and app feed impressions as one bag, with channel defaults applied.

    There is no origin column: a web list and an app list with the same
    (uid, group_id, channel) are one list.
    """
    cols = list(FEED_SHOW_COLUMNS)
    return default_channel(web.select(*cols).unionByName(app.select(*cols)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as ``max(struct(order))``, an ordinary aggregate with a
    map-side partial step, so a hot key is reduced before the shuffle.
    """
    best = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])


def latest_show_per_user_item(detail_shows: DataFrame) -> DataFrame:
    """Latest detail impression per (dt, uid, item), by (show_ts, group_id, slot)."""
    shows = detail_shows.where(F.col("uid").isNotNull() & F.col("item").isNotNull())
    return latest_per_key(shows, ["dt", "uid", "item"], ["show_ts", "group_id", "slot"])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows for a quick look; with ``order_by``, the first in that order.

    An ordered preview is planned as a top-k: each task keeps its best ``n``
    rows and only those reach the final merge.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
