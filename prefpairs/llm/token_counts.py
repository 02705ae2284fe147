"""Token counts of documents, remembered by content.

Counting tokens costs far more than hashing a text.  So each count is stored
under two digests, the text's and the tokenizer file's.  A run joins its texts
to the stored counts, encodes each distinct text that is missing once, and
appends the new counts.  A new version of the tokenizer has a new digest and
never reads old counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefpairs.llm.vocabularies import file_digest, token_counter
from prefpairs.tables import fresh_dir, materialize, path_exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``(digest, n_tokens)`` that earlier runs stored for this tokenizer version."""
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "digest binary, n_tokens bigint")
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: str, folder: str | None = None, cache: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """Counts the tokens of each whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``model``
    is a tokenizer file in ``folder`` (see :mod:`vocabularies`), ``cache`` the
    folder of stored counts, which the cluster shares; without one, the run
    starts an empty cache.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit``.  A null text counts as empty.
    Two runs that store the same count at the same time do no harm, because
    equal keys have equal counts.
    """
    spark = docs.sparkSession
    cache = cache or fresh_dir(spark, "token_counts")
    version = file_digest(model, folder)
    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          F.unhex(F.sha2(text, 256)).alias("digest"))
    known = stored_counts(spark, cache, version)
    # One row stands for each missing text, so a text that many rows share is moved and encoded once.
    # Tasks reduce their rows to one for each text before the shuffle, so no text's copies meet in one task.
    missing, _ = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("id")).join(known, "digest", "left_anti"),
        "token_counts", "missing")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(model, folder)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": version, "n_tokens": batch["text"].map(count)})

    texts = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    found = texts.join(missing.withColumnRenamed("digest", "d"),
                       F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d"))).select("digest", "text")
    found.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts, _ = materialize(stored_counts(spark, cache, version), "token_counts", "counts")
    return digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
