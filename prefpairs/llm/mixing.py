"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size says how many copies of each of its
documents the mix should hold, say 0.4 or 2.4.  The whole part is taken as it
is.  The fractions are rounded dependently (Deville and Tillé, 1998): two
documents exchange expected words at random until one of them is in or out for
certain, and the other one carries the remaining fraction on.  Every document
keeps its own probability, and the last undecided one of a source goes to the
nearer side, so a source's taken words miss its target by half a document at most.

The exchanges form a tree.  Documents are dealt to groups of about GROUP_ROWS,
each group leaves at most one undecided document, and those meet on the next
level.  No group grows with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefpairs.tables import materialize

GROUP_ROWS = 64
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, n, target)``: the words each source gives to the mix.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, get the ``weights`` in turn and share the total size by them.  No
    target exceeds ``max_copies`` times its source's size; what is cut off goes
    to the other sources by weight.  The windows below run over one row per
    source.
    """
    source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = source.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")).withColumn(
        "cap", F.col("source_size") * float(max_copies))
    whole = Window.partitionBy()
    upto = Window.orderBy(F.col("cap") / F.col("w")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The mix would hold this many words if every source took cap / w of this source for each unit of its weight.
    at_own_cap = F.sum("cap").over(upto) + F.col("cap") / F.col("w") * (F.sum("w").over(whole) - F.sum("w").over(upto))
    capped = weighed.withColumn("total", F.sum("source_size").over(whole)).withColumn(
        "full", at_own_cap <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(whole)
    free = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(whole)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", left * F.col("w") / free))
    return capped.select("source", "source_size", "n", target.alias("target"))


def _random(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends on the keys alone, so reruns agree."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _exchange(acc: Column, x: Column) -> Column:
    """Settles one of two undecided documents; ``acc`` also lists the settled ones."""
    def state(of: Column, p: Column, done: Column) -> Column:
        return F.struct(*[of[c].alias(c) for c in ("key", "row", "size")], p.alias("p"), done.alias("done"))

    def settled(of: Column, taken: bool) -> Column:
        return F.concat(acc["done"], F.array(F.struct(of["row"].alias("row"), F.lit(taken).alias("up"))))

    room_a, has_a = (1.0 - acc["p"]) * acc["size"], acc["p"] * acc["size"]
    room_x, has_x = (1.0 - x["p"]) * x["size"], x["p"] * x["size"]
    to_a, to_x = F.least(room_a, has_x), F.least(has_a, room_x)
    a_gains = _random(acc["key"], x["key"]) * (to_a + to_x) < to_x
    return (
        F.when(acc["row"].isNull(), state(x, x["p"], acc["done"]))
        .when(a_gains & (room_a <= has_x), state(x, x["p"] - to_a / x["size"], settled(acc, True)))
        .when(a_gains, state(acc, acc["p"] + to_a / acc["size"], settled(x, False)))
        .when(has_a <= room_x, state(x, x["p"] + to_x / x["size"], settled(acc, False)))
        .otherwise(state(acc, acc["p"] - to_x / acc["size"], settled(x, True)))
    )


def number_copies(items: DataFrame) -> DataFrame:
    """``items`` with a ``key`` of its own for each row; rows that shared one are numbered.

    The rows of a key are counted within each part of the table (the upper bits
    of ``row``) before the parts are added up, so no task numbers all rows of a
    frequent key.  The set of keys does not depend on the parts.
    """
    items = items.withColumn("part", F.shiftright("row", 33))
    before = F.sum("here").over(Window.partitionBy("key").orderBy("part")) - F.col("here")
    parts = items.groupBy("key", "part").agg(F.count(F.lit(1)).alias("here")).select("key", "part", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("key", "part").orderBy("row")) - 1
    number = F.col("before") + F.col("nth")
    return items.withColumn("nth", nth).join(parts, ["key", "part"]).withColumn(
        "key", F.when(number == 0, F.col("key")).otherwise(F.xxhash64("key", number))).drop("part", "nth", "before")


def pivotal_round(items: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(row, up)``: whether each fraction ``p`` is rounded up.

    ``items`` has ``row`` (unique), ``key`` (a unique hash that seeds the row's
    random choices), ``source``, ``n`` (rows of the source at most), ``size`` above 0 and
    ``p`` between 0 and 1.
    """
    largest = items.agg(F.max("n")).first()[0] or 0
    start = F.expr("named_struct('key', 0L, 'row', cast(null as bigint), 'size', 0D, 'p', 0D, "
                   "'done', cast(array() as array<struct<row: bigint, up: boolean>>))")
    decided = []
    for level in range(max(1, math.ceil(math.log(max(largest, 2), group_rows)) + 1)):
        cells = F.ceil(F.col("n") / group_rows)
        grouped = items.groupBy("source", cells.alias("n"), F.pmod(F.xxhash64("key", F.lit(level)), cells).alias("cell")).agg(
            F.sort_array(F.collect_list(F.struct("key", "row", F.col("size").cast("double").alias("size"), "p"))).alias("members"))
        settled, _ = materialize(
            grouped.select("source", "n", F.aggregate("members", start, _exchange).alias("s")), "mixing", "level")
        decided.append(settled.select(F.inline("s.done")))
        items = settled.select("source", "n", "s.key", "s.row", "s.size", "s.p")
    decided.append(items.select("row", (F.col("p") >= 0.5).alias("up")))
    out = decided[0]
    for more in decided[1:]:
        out = out.union(more)
    return out


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Decides how often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id``, ``size`` (its
    words; 0 without text), ``source_size``, ``target`` (words its source gives
    to the mix), ``copies`` and ``taken`` (copies times size).  Repeated rows are
    decided one by one, a null source is a source of its own, and an empty
    table gives an empty result.
    """
    rows, _ = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                    F.xxhash64("doc_id", "source", "text").alias("key"),
                    F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
        "mixing", "rows")
    targets, _ = materialize(source_targets(rows, weights, max_copies), "mixing", "targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "whole", F.floor(wanted + 1e-12)).withColumn("p", F.greatest(wanted - F.col("whole"), F.lit(0.0)))
    ups = pivotal_round(number_copies(planned.where("size > 0 and p > 0").select(
        "key", "row", "source", "n", "size", "p")))
    copies = F.col("whole") + F.coalesce(F.col("up").cast("int"), F.lit(0))
    return planned.join(ups, "row", "left").select(
        "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it.

    Rows that share a doc_id (or have none) are all taken as often as the one
    of them that is taken most.
    """
    plan = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("copies").alias("_copies"))
    return docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
