"""Top-k and bounded random samples per group that stay parallel under skew.

Spark keeps only the first ``k`` rows of each group in every task before it
shuffles them for the final ranking, so a heavy group is cut down by many tasks.
It does so up to a limit.  For a larger ``k``, every group is first split into
``buckets`` sub-groups by a hash; each sub-group keeps its own best ``k`` rows,
and a second window ranks the at most ``k * buckets`` survivors of each group.
The global best ``k`` of a group are always among its sub-groups' best ``k``, so
the result is exact either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    spread: Sequence[str], rank_col: str = "place", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order),
    numbered from 1 in ``rank_col``.

    ``spread`` names columns whose hash splits a group into sub-groups if ``k`` is
    large; they should vary within a group (for example the ranked entity's id).
    """
    groups = list(groups)
    if k > int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
        df = (df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
              .withColumn("_local_rank", F.row_number().over(local))
              .where(F.col("_local_rank") <= k)
              .drop("_bucket", "_local_rank"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def sample_per_group(df: DataFrame, groups: Sequence[str], k: int, seed: int = 0,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``min(n, k)`` rows of each group of ``n`` rows, chosen at random without replacement.

    Equal rows are counted and numbered, and a row's place in the draw is a hash
    of its values, its number and ``seed``.  So repeated rows are separate
    candidates, and tasks that run again draw the same rows.  The ``k`` first per
    group come from :func:`top_k_per_group`, so a heavy group is sampled by many tasks.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).drop("_n")
    keyed = copies.withColumn("_s", F.xxhash64(*df.columns, "_copy", F.lit(seed)))
    order = [F.col("_s"), *[F.col(c) for c in df.columns], F.col("_copy")]
    out = top_k_per_group(keyed, groups, order, k, spread=["_s"], rank_col="_pick", buckets=buckets)
    return out.select(*df.columns)
