"""Maintained tables: user address components and the deduplicated blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.functions.ids import is_valid_uid
from prefpairs.operators.graph import component_sizes, connected_components
from prefpairs.sources.loglines import parse_blacklist
from prefpairs.tables import (BLACKLIST_LINES, VISIT_LOG, ensure_checkpoint_dir, fresh_dir, path_exists,
                              read_table)

BLACKLIST_TABLE_SCHEMA = "uid string, n_lines bigint"


def user_ip_components(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped through shared client addresses: each user's component and its size."""
    ensure_checkpoint_dir(spark)
    ip = F.col("ip")
    links = read_table(spark, root, VISIT_LOG).where(
        is_valid_uid(F.col("uid")) & ip.isNotNull() & (ip != "") & (ip != "-")).select("uid", "ip")
    return component_sizes(connected_components(links, "uid", "ip"))


def read_blacklist_table(spark: SparkSession, table_root: str) -> DataFrame:
    """``(uid, n_lines)`` of the table: the sums of all merged batches."""
    if not path_exists(spark, table_root):
        return spark.createDataFrame([], BLACKLIST_TABLE_SCHEMA)
    rows = spark.read.schema(BLACKLIST_TABLE_SCHEMA).option("recursiveFileLookup", "true").parquet(table_root)
    return rows.groupBy("uid").agg(F.sum("n_lines").alias("n_lines"))


def merge_blacklist_batch(lines: DataFrame, table_root: str, batch_id: str, append: bool = False) -> None:
    """Merges one batch of blacklist lines into the table at ``table_root``.

    The table is stored as increments: each batch adds one folder with the line
    counts of its uids, and no stored row is rewritten.  ``batch_id`` names the
    batch.  Merging a batch again, after a stop or on top of later batches,
    replaces its own folder and changes nothing else.  ``append`` adds to the
    folder instead, for a batch that is merged in pieces.
    """
    counts = parse_blacklist(lines).groupBy("uid").agg(F.count(F.lit(1)).alias("n_lines"))
    counts.write.mode("append" if append else "overwrite").parquet(f"{table_root}/batch_{batch_id}")


def merge_blacklist(spark: SparkSession, root: str, table_root: str | None = None, batches: int = 1,
                    name: str | None = None) -> DataFrame:
    """Merges every blacklist line of a folder into a deduplicated ``(uid, n_lines)`` table.

    Without ``table_root`` a new table is started.  ``name`` names the lines, for
    example by their day; merging lines of that name again replaces them.
    Without it the name comes from the lines themselves, so merging the same
    lines again changes nothing and other lines are added.  ``batches`` splits
    the lines into that many pieces by a hash, merged one after the other.
    """
    table_root = table_root or fresh_dir(spark, "prefpairs", "blacklist_table")
    lines = read_table(spark, root, BLACKLIST_LINES)
    if name is None:
        total, n = lines.agg(F.sum(F.xxhash64("line").cast("decimal(38,0)")), F.count(F.lit(1))).first()
        name = f"{n}_{int(total or 0) % (1 << 64):016x}"
    part = F.pmod(F.xxhash64("line"), F.lit(batches))
    for piece in range(batches):
        merge_blacklist_batch(lines.where(part == piece), table_root, name, append=piece > 0)
    return read_blacklist_table(spark, table_root)


MERGE_BLACKLIST_SQL = """
SELECT uid, count(*) AS n_lines FROM (
  SELECT split(rtrim(line, chr(9)), chr(9))[2] AS uid FROM blacklist_lines
  WHERE rtrim(line, chr(9)) <> '' AND len(split(rtrim(line, chr(9)), chr(9))) = 2
) GROUP BY uid
"""
