"""As-of attribution of clicks to the impressions that preceded them.

For each click key, the chosen impression is the latest one shown strictly
before the key's last click.  An impression precedes some click of the key
exactly when it precedes the last one, so clicks are first reduced to
``max(click_ts)`` per key: the join with impressions is then many-to-one and
the result has one row per key, never one per click.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.operators.clicks import detail_clicks, feed_clicks

DETAIL_KEYS = ("dt", "uid", "item")
DETAIL_ORDER = ("show_ts", "group_id", "slot")
FEED_KEYS = ("dt", "uid", "item", "channel")
FEED_ORDER = ("show_ts", "group_id", "slot", "page")


def latest_before_last_click(clicks: DataFrame, shows: DataFrame, keys: Sequence[str],
                             order: Sequence[str]) -> DataFrame:
    """Per key, the impression with the greatest ``order`` shown before the last click.

    Returns ``keys``, ``order`` and ``last_click_ts``.  Keys with no earlier
    impression give no row; equal times do not count.  The aggregate after the
    join groups by the join keys, so it reuses the join's partitioning and
    needs no second shuffle.
    """
    keys, order = list(keys), list(order)
    last = clicks.groupBy(*keys).agg(F.max("click_ts").alias("last_click_ts"))
    candidates = shows.select(*keys, *[c for c in order if c not in keys]).join(last, on=keys, how="inner")
    candidates = candidates.where(F.col("show_ts") < F.col("last_click_ts"))
    # last_click_ts is the same for every candidate of a key, so as the last
    # struct field it never decides the maximum; grouping by the join keys
    # alone lets the aggregate reuse the join's partitioning and sort order.
    best = candidates.groupBy(*keys).agg(F.max(F.struct(*order, "last_click_ts")).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order], F.col("_best.last_click_ts"))


def attribute_detail_clicks(prepared_clicks: DataFrame, detail_shows: DataFrame,
                            with_click_time: bool = False) -> DataFrame:
    """Latest detail impression before the last detail click, per (dt, uid, item)."""
    out = latest_before_last_click(detail_clicks(prepared_clicks), detail_shows, DETAIL_KEYS, DETAIL_ORDER)
    return out if with_click_time else out.drop("last_click_ts")


def attribute_feed_clicks(prepared_clicks: DataFrame, feed_shows: DataFrame,
                          with_click_time: bool = False) -> DataFrame:
    """Latest feed impression before the last feed click, per (dt, uid, item, channel).

    A click's channel is its referrer as logged, and ``feed_shows`` carry the
    defaulted channel, so an empty referrer matches nothing and the referrer
    ``null`` matches impressions whose channel was missing.
    """
    out = latest_before_last_click(feed_clicks(prepared_clicks), feed_shows, FEED_KEYS, FEED_ORDER)
    return out if with_click_time else out.drop("last_click_ts")
