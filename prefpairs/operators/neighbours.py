"""Pairing each attributed click with the items shown near it in the same list.

A neighbour sits from ``before`` slots before to ``after`` slots after the
clicked slot, inclusive, and is not the clicked slot itself.  Instead of a
band join on ``slot`` inside each list, every attributed click is expanded to
the ``before + after`` slot numbers it can pair with, and the impressions are
equi-joined on the list key plus ``slot``.  The shuffle is then keyed by the
slot as well, so one very long list is spread over many tasks, and adaptive
execution can still split a hot slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ("dt", "uid", "pos_item", "neg_item", "show_ts")

# Default slot window: six slots before the click to two after it.
SLOTS_BEFORE = 6
SLOTS_AFTER = 2


def slot_offsets(before: int = SLOTS_BEFORE, after: int = SLOTS_AFTER) -> list[int]:
    """Slot differences that count as neighbours: -before..after without 0."""
    return [d for d in range(-before, after + 1) if d != 0]


def _with_neighbour_slots(attributed: DataFrame, before: int, after: int) -> DataFrame:
    offsets = F.array(*[F.lit(d).cast("long") for d in slot_offsets(before, after)])
    slot = F.col("slot").cast("long")
    return attributed.withColumn("_n_slot", F.explode(F.transform(offsets, lambda d: d + slot)))


def _pairs(attributed: DataFrame, shows: DataFrame, list_keys: Sequence[str], before: int, after: int,
           residual: Column | None, extra_show_cols: Sequence[str] = ()) -> DataFrame:
    a = _with_neighbour_slots(attributed, before, after).select(
        *list_keys, F.col("_n_slot"), F.col("item").alias("pos_item"),
        *[F.col(c).alias(f"_a_{c}") for c in extra_show_cols],
    )
    n = shows.select(
        *list_keys, F.col("slot").cast("long").alias("_n_slot"), F.col("item").alias("neg_item"),
        "show_ts", *[F.col(c).alias(f"_n_{c}") for c in extra_show_cols],
    )
    joined = a.join(n, on=[*list_keys, "_n_slot"], how="inner")
    if residual is not None:
        joined = joined.where(residual)
    return joined.select(*PAIR_COLUMNS)


def detail_pairs(attributed: DataFrame, detail_shows: DataFrame, before: int = SLOTS_BEFORE,
                 after: int = SLOTS_AFTER) -> DataFrame:
    """Pairs of each attributed detail click with its list neighbours.

    Lists are (dt, uid, group_id).  Output ``(dt, uid, pos_item, neg_item,
    show_ts)`` with the neighbour's item and show time; repeated impressions
    give repeated rows and a neighbour may have been shown after the click.
    """
    return _pairs(attributed, detail_shows, ["dt", "uid", "group_id"], before, after, None)


def page_rule(clicked_page: Column, neighbour_page: Column) -> Column:
    """Both pages positive (they may differ), or both the same negative page."""
    return ((neighbour_page > 0) & (clicked_page > 0)) | ((clicked_page < 0) & (neighbour_page == clicked_page))


def feed_pairs(attributed: DataFrame, feed_shows: DataFrame, before: int = SLOTS_BEFORE,
               after: int = SLOTS_AFTER) -> DataFrame:
    """Pairs of each attributed feed click with its list neighbours under the page rule.

    Lists are (dt, uid, group_id, channel), so web and app impressions of one
    list pair with each other.  Page 0 never pairs, so those rows are removed
    on both sides before the join.
    """
    a = attributed.where(F.col("page") != 0)
    n = feed_shows.where(F.col("page") != 0)
    rule = page_rule(F.col("_a_page"), F.col("_n_page"))
    return _pairs(a, n, ["dt", "uid", "group_id", "channel"], before, after, rule, extra_show_cols=["page"])


def union_pairs(*branches: DataFrame) -> DataFrame:
    """Bag union of pair branches projected to the pair columns."""
    out = branches[0].select(*PAIR_COLUMNS)
    for b in branches[1:]:
        out = out.unionByName(b.select(*PAIR_COLUMNS))
    return out
