"""What stands before a row in its group's order, when one group is too large for a task.

A window function sorts a whole group in one task.  Here all rows are cut by
range of (group, order) into parts of similar size, so a very active user is
spread over many of them.  Inside a part a window does the work.  Only what
crosses an edge is handed on: one row for each part, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefpairs.tables import materialize


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``previous``, a struct of the ``order`` columns of the row before in the same group, or NULL.

    ``group`` and ``order`` together must tell all rows apart, and no group
    column may be NULL.  Also adds ``part``, which :func:`with_last_mark` needs.
    """
    # The part of a row is fixed by writing it, so a task that runs again can't deal the rows anew.
    parts, _ = materialize(rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()), "ordered")
    row = F.struct(*group, *order)
    edges = parts.groupBy("part").agg(F.max(row).alias("_edge")).select(
        "part", F.lag("_edge").over(Window.orderBy("part")).alias("_edge"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy("part").orderBy(*group, *order)), "_edge")
    placed = parts.join(edges, "part").withColumn("_before", before)
    same = F.struct(*group) == F.struct(*[F.col(f"_before.{c}") for c in group])
    return placed.withColumn("previous", F.when(same, F.struct(*[F.col(f"_before.{c}") for c in order]))).drop("_edge", "_before")


def with_last_mark(rows: DataFrame, group: Sequence[str], order: Sequence[str], mark: Column, name: str) -> DataFrame:
    """Adds ``name``, the greatest ``mark`` (NULL where a row has none) of the group's rows up to this one.

    ``rows`` come from :func:`with_previous` with the same ``group`` and ``order``.
    """
    group_key = F.struct(*group)
    marked, _ = materialize(rows.withColumn("_mark", mark), "ordered")
    # A group that goes on in the next part is the last one of this part.
    ends = marked.groupBy("part").agg(F.min(group_key).alias("_first"), F.max(F.struct(group_key.alias("of"), "_mark")).alias("_last"))
    earlier = Window.partitionBy("_of").orderBy("part", "_side").rowsBetween(Window.unboundedPreceding, -1)
    sides = ends.select("part", F.lit(0).alias("_side"), F.col("_first").alias("_of"), F.lit(None).cast(marked.schema["_mark"].dataType).alias("_mark")).union(
        ends.select("part", F.lit(1), "_last.of", "_last._mark"))
    carried = sides.withColumn("_carried", F.max("_mark").over(earlier)).where("_side = 0").select("part", "_of", "_carried")
    here = F.max("_mark").over(Window.partitionBy("part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    known = F.when(group_key == F.col("_of"), F.col("_carried"))
    return marked.withColumn("_here", here).join(carried, "part").withColumn(name, F.greatest("_here", known)).drop(
        "_mark", "_here", "_of", "_carried")


def numbered(rows: DataFrame, order: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """Adds ``name``, which counts the rows in the order of ``order`` from ``start`` on, without gaps.

    ``order`` must tell all rows apart.
    """
    parts, _ = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    before = F.coalesce(F.sum("_size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.groupBy("part").agg(F.count(F.lit(1)).alias("_size")).select("part", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return parts.join(offsets, "part").withColumn(name, place + F.col("_before") + start).drop("part", "_before")
