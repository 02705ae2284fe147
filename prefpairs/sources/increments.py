"""A table that grows by one folder for each batch and is compacted now and then.

Batches are numbered.  A batch that runs again replaces its own folder, so
nothing is lost or counted twice.  Every so many batches all earlier rows are
merged into one snapshot.  Spark marks a snapshot as complete when its last
file is there, and only that small marker makes readers switch to it.  So a
stop during compaction changes nothing, and a reader opens one snapshot and a
bounded number of later batches.

Folders that a snapshot covers are no longer read.  They are left for the
store's retention rules to delete, because a reader may still be using them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prefpairs.tables import folders_in

COMPACT_AFTER = 50


@dataclass(frozen=True)
class Increments:
    """Rows of ``schema`` under ``root``.

    ``merge`` turns rows of several batches into those of one and must give the
    same result in any grouping and order of the batches.  ``arrange`` lays out
    the files of a snapshot.
    """

    spark: SparkSession
    root: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = COMPACT_AFTER
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        return sorted(int(name.removeprefix(prefix)) for name in folders_in(self.spark, folder) if name.startswith(prefix))

    def _stored(self) -> tuple[DataFrame, int, int]:
        """All rows as stored, the last batch of the snapshot and the number of later batches."""
        covered = max(self._numbers(f"{self.root}/_snapshots", "upto="), default=-1)
        later = [n for n in self._numbers(self.root, "batch_id=") if n > covered]
        paths = [f"{self.root}/batch_id={n}" for n in later] + ([f"{self.root}/_snapshots/upto={covered}"] if covered >= 0 else [])
        if not paths:
            return self.spark.createDataFrame([], self.schema), covered, 0
        return self.spark.read.schema(self.schema).parquet(*paths), covered, len(later)

    def read(self) -> DataFrame:
        """The merged rows of all complete batches."""
        return self.merge(self._stored()[0])

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Stores a batch, and compacts the table if enough batches have come since the last time."""
        rows.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
        stored, covered, later = self._stored()
        if later >= self.compact_after and batch_id > covered:
            self.arrange(self.merge(stored)).write.mode("overwrite").parquet(f"{self.root}/_snapshots/upto={batch_id}")
