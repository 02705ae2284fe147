"""Position bias: how likely users look at a display slot at all, whatever stands there.

An impression is clicked if the user examines its slot and likes its item, so
its click probability is e * a, with e of the slot and a of the item (the
examination hypothesis of Richardson, Dominowska and Ragno, 2007).  Both are
estimated together by expectation maximisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prefpairs.tables import discard, materialize


def slot_examination(impressions: DataFrame, rounds: int = 20) -> DataFrame:
    """``(slot, impressions, clicks, examination)`` from impressions with ``slot``, ``item`` and ``clicked``.

    All probabilities start at one half.  Impressions of one slot and item with
    the same outcome weigh the same, so they are counted once, and every round
    works on these counts.  An item has one row for each slot at most, so its
    rows meet in one window; only the few slots are joined.
    """
    spark = impressions.sparkSession
    state, path = materialize(impressions.groupBy("slot", "item").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("clicked").alias("c")).withColumns({"e": F.lit(0.5), "a": F.lit(0.5)}), "examination")
    missed, unexplained = F.col("n") - F.col("c"), 1 - F.col("e") * F.col("a")
    # Where e and a are both 1 no impression is left without a click.
    seen = F.col("c") + F.when(missed > 0, missed * F.col("e") * (1 - F.col("a")) / unexplained).otherwise(0)
    liked = F.col("c") + F.when(missed > 0, missed * F.col("a") * (1 - F.col("e")) / unexplained).otherwise(0)
    of_item = Window.partitionBy("item")
    for _ in range(rounds):
        slots = state.groupBy("slot").agg((F.sum(seen) / F.sum("n")).alias("e"))
        appeal = F.sum(liked).over(of_item) / F.sum("n").over(of_item)
        following, following_path = materialize(
            state.select("slot", "item", "n", "c", appeal.alias("a")).join(slots, "slot"), "examination")
        discard(spark, path)
        state, path = following, following_path
    return state.groupBy("slot").agg(F.sum("n").alias("impressions"), F.sum("c").alias("clicks"), F.first("e").alias("examination"))
