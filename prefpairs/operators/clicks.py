"""Click-log operators: usable users, article ids, detail/feed split, blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.functions.ids import is_valid_uid, item_from_url
from prefpairs.functions.text import evaluate_once

DETAIL = "detail"
FEED = "feed"


def valid_click_users(clicks: DataFrame) -> DataFrame:
    """Clicks whose uid is not NULL, not empty and not "null" in any case (no trimming)."""
    return clicks.where(is_valid_uid(F.col("uid")))


def with_item_ids(clicks: DataFrame) -> DataFrame:
    """Adds ``item``, the article id in the clicked URL, or NULL."""
    return evaluate_once(clicks, item=item_from_url(F.col("url")))


def split_by_referrer(clicks: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``channel``.

    A referrer starting with lower-case ``http`` marks a detail-page click.
    Every other click, including an empty, NULL or upper-case ``HTTP``
    referrer, is a feed click whose channel is the referrer as logged.
    """
    is_detail = F.coalesce(F.col("referrer").startswith("http"), F.lit(False))
    return clicks.withColumns({
        "kind": F.when(is_detail, F.lit(DETAIL)).otherwise(F.lit(FEED)),
        "channel": F.when(~is_detail, F.col("referrer")),
    })


def prepared_clicks(clicks: DataFrame) -> DataFrame:
    """Usable clicks with their article id, kind and channel."""
    return split_by_referrer(with_item_ids(valid_click_users(clicks)))


def detail_clicks(prepared: DataFrame) -> DataFrame:
    """Detail-page clicks that point to an article."""
    return prepared.where((F.col("kind") == DETAIL) & F.col("item").isNotNull())


def feed_clicks(prepared: DataFrame) -> DataFrame:
    """Feed clicks that point to an article."""
    return prepared.where((F.col("kind") == FEED) & F.col("item").isNotNull())


def distinct_uids(blacklist: DataFrame) -> DataFrame:
    """The distinct non-NULL uids of a blacklist, for joins that must not repeat rows."""
    return blacklist.select("uid").where(F.col("uid").isNotNull()).distinct()


def exclude_blacklisted(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Rows whose uid differs from every blacklisted uid (exact equality).

    A NULL uid matches nothing and is kept.  The blacklist is joined as it is:
    repeated uids do no harm to an anti join, and without an aggregate on
    either side adaptive execution can split the rows of a very active uid.
    """
    return df.join(blacklist.select("uid"), on="uid", how="left_anti").select(*df.columns)
