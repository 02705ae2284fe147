"""Samples of distinct texts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_distinct(rows: DataFrame, size: int, group: str | None = None) -> DataFrame:
    """About ``size`` distinct rows of each group, and at least one; each comes once, however many copies it has.

    Rows are chosen by a hash, so reruns agree.  Without ``group`` all rows are
    one group.  A null group is left out.
    """
    chance = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 52)) / float(1 << 52)
    rows = rows.withColumn("_chance", chance).withColumn("_group", F.col(group) if group else F.lit(0))
    limits = rows.select("_group", "_chance").distinct().groupBy("_group").agg(
        F.greatest(F.min("_chance"), F.lit(float(size)) / F.count(F.lit(1))).alias("_limit"))

    def first_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[float] = set()
        for batch in batches:
            new = batch[~batch["_chance"].duplicated() & ~batch["_chance"].isin(seen)]
            seen.update(new["_chance"])
            yield new

    # Each task passes on one copy at most, so a frequent text is not sorted or sent as a whole.
    chosen = rows.join(F.broadcast(limits), "_group").where("_chance <= _limit").drop("_group", "_limit")
    return chosen.mapInPandas(first_copies, chosen.schema).dropDuplicates(["_chance"]).drop("_chance")
