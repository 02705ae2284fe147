"""A sink of partial counts for streams that keep no state.

Each micro-batch is counted on its own, and its counts go to their own folder
``batch_id=<n>``, which replaces the one of an earlier, stopped attempt.  Counts
add up when the sink is read, and older batches are compacted.  So no row is ever too late, nothing is kept in
memory between batches, and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prefpairs.sources.increments import Increments


def read_stream(spark: SparkSession, schema: str, source: str, files_per_trigger: int | None) -> DataFrame:
    """Parquet files as they arrive in ``source``; without a limit a batch takes all that are there."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _sums(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def start_counts(stream: DataFrame, count: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                 available_now: bool) -> StreamingQuery:
    """Writes ``count`` of every micro-batch to the sink."""
    def store(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
        keys = [c for c in counts.columns if c != "n"]
        Increments(batch.sparkSession, sink, schema, _sums(keys)).put(counts, batch_id)

    return start_batches(stream, store, checkpoint, available_now)


def start_batches(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    """Hands every micro-batch and its number to ``store``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key, the sum of ``n`` over all batches (NULL keys form their own key)."""
    return Increments(spark, path, schema, _sums(keys)).read()
