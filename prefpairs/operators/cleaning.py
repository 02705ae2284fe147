"""Cleaning stored pairs: validity, "shown after it was clicked", co-clicks.

Every operator takes a ``scope``: extra key columns inside which the rules
apply.  An empty scope treats all rows together; ``("dt",)`` cleans each day
on its own in one job, which is how per-day reports are computed without a
driver-side loop over days.

Contradictions are found with anti joins against small per-key aggregates
(the earliest click time per user and item, the distinct clicks per display
batch), never by listing all pairs of a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ("uid", "pos_item", "neg_item", "show_ts")

# A negative item id needs more than this many characters to be kept.
MIN_NEG_ITEM_CHARS = 2


def valid_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with two non-NULL, different items and a ``neg_item`` longer than 2 characters.

    ``pos_item`` has no length rule and ``show_ts`` may be NULL.
    """
    return pairs.where(
        F.col("pos_item").isNotNull() & F.col("neg_item").isNotNull()
        & (F.col("pos_item") != F.col("neg_item"))
        & (F.length("neg_item") > MIN_NEG_ITEM_CHARS)
    )


def first_positive_time(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Earliest ``show_ts`` per (scope, uid, pos_item), as ``first_ts``."""
    return (pairs.where(F.col("show_ts").isNotNull())
            .groupBy(*scope, "uid", "pos_item").agg(F.min("show_ts").alias("first_ts")))


def drop_shown_after_click(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Drops a pair when the user had its ``neg_item`` as a ``pos_item`` strictly earlier.

    Joins each pair to the earliest time its negative item was clicked, so the
    right side has one row per (uid, item); equal times keep the pair.
    """
    first = first_positive_time(pairs, scope).select(
        *[F.col(c).alias(f"_q_{c}") for c in scope],
        F.col("uid").alias("_q_uid"), F.col("pos_item").alias("_q_item"), "first_ts",
    )
    cond = [F.col(c) == F.col(f"_q_{c}") for c in scope] + [
        F.col("uid") == F.col("_q_uid"),
        F.col("neg_item") == F.col("_q_item"),
        F.col("first_ts") < F.col("show_ts"),
    ]
    return pairs.join(first, on=cond, how="left_anti")


def distinct_clicks(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct (scope, uid, pos_item, show_ts) among pairs with a time."""
    return pairs.where(F.col("show_ts").isNotNull()).select(*scope, "uid", "pos_item", "show_ts").distinct()


def drop_coclicked(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Drops a pair whose ``neg_item`` was itself clicked in the same display batch.

    A batch is (uid, show_ts).  A pair is dropped when its items differ and
    another pair of the batch has ``pos_item`` equal to its ``neg_item``;
    this is an anti join against the batch's distinct clicks.
    """
    clicks = distinct_clicks(pairs, scope).select(
        *[F.col(c).alias(f"_q_{c}") for c in scope],
        F.col("uid").alias("_q_uid"), F.col("show_ts").alias("_q_ts"), F.col("pos_item").alias("_q_item"),
    )
    cond = [F.col(c) == F.col(f"_q_{c}") for c in scope] + [
        F.col("uid") == F.col("_q_uid"),
        F.col("show_ts") == F.col("_q_ts"),
        F.col("neg_item") == F.col("_q_item"),
        F.col("pos_item") != F.col("neg_item"),
    ]
    return pairs.join(clicks, on=cond, how="left_anti")


def coclick_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (uid, show_ts, item_1, item_2) of different items clicked in one batch.

    Both orders appear.  This lists item pairs inside a batch, so its output
    grows with the square of the clicks per batch; cleaning uses
    :func:`drop_coclicked` instead, which never builds these pairs.
    """
    clicks = distinct_clicks(pairs)
    left = clicks.select("uid", "show_ts", F.col("pos_item").alias("item_1"))
    right = clicks.select("uid", "show_ts", F.col("pos_item").alias("item_2"))
    return left.join(right, on=["uid", "show_ts"], how="inner").where(F.col("item_1") != F.col("item_2"))


def clean_pairs(parsed: DataFrame, scope: Sequence[str] = (), checkpoint: bool = False) -> DataFrame:
    """Job B's three steps on pairs that have a ``show_ts``.

    1. keep valid pairs; 2. drop pairs shown after their negative was clicked;
    3. drop pairs whose negative was clicked in the same batch.  Survivors
    keep their multiplicity.  Step 3 looks only at step 2's survivors.

    Step 3 reads step 2's survivors twice (as pairs and as the batch clicks).
    With ``checkpoint`` they are written once to the reliable checkpoint
    folder, so the scan, the parsing and step 2's shuffles run once; this
    runs a job immediately.
    """
    step1 = valid_pairs(parsed.where(F.col("show_ts").isNotNull()))
    step2 = drop_shown_after_click(step1, scope)
    if checkpoint:
        step2 = step2.checkpoint(eager=True)
    return drop_coclicked(step2, scope)


def stage_flags(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Every parsed row with booleans telling which cleaning stages it survives.

    Adds ``parsed_ok``, ``valid``, ``after_shown`` and ``clean``.  Left joins
    against the same per-key aggregates that :func:`clean_pairs` anti-joins
    with, so one pass yields the counts of every stage.
    """
    scope = list(scope)
    rows = parsed.withColumn("parsed_ok", F.col("show_ts").isNotNull())
    rows = rows.withColumn("valid", F.col("parsed_ok") & F.coalesce(
        F.col("pos_item").isNotNull() & F.col("neg_item").isNotNull()
        & (F.col("pos_item") != F.col("neg_item")) & (F.length("neg_item") > MIN_NEG_ITEM_CHARS),
        F.lit(False)))
    valid = rows.where("valid")
    first = first_positive_time(valid, scope).select(
        *scope, "uid", F.col("pos_item").alias("neg_item"), "first_ts")
    rows = rows.join(first, on=[*scope, "uid", "neg_item"], how="left")
    rows = rows.withColumn("after_shown", F.col("valid") & ~F.coalesce(F.col("first_ts") < F.col("show_ts"), F.lit(False)))
    survivors = rows.where("after_shown").select(*scope, "uid", "show_ts", F.col("pos_item").alias("neg_item")).distinct()
    survivors = survivors.withColumn("_coclicked", F.lit(True))
    rows = rows.join(survivors, on=[*scope, "uid", "show_ts", "neg_item"], how="left")
    return rows.withColumn("clean", F.col("after_shown") & F.col("_coclicked").isNull()).drop("first_ts", "_coclicked")
