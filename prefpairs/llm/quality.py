"""Quality filtering by importance resampling (Xie et al., 2023).

Two generative models count hashed n-grams of three bytes: one in texts labelled
as good, one in the raw corpus.  Short n-grams see letter case, marks and
word forms, and need few labelled texts.  A document's importance is the ratio of the two
probabilities of its text.  Adding Gumbel noise to the logarithm and keeping
the top k draws k documents without replacement, each in proportion to its
importance.  k is the share of good documents among the labelled ones, times
the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefpairs.llm.wordhash import batches as text_batches
from prefpairs.llm.wordhash import mix
from prefpairs.tables import materialize, send_small_batches

BUCKETS = 1 << 14
#: Labelled documents that the target model is fitted to, at most.
LABELLED_DOCS = 20_000
SEED = 17
#: The importance of a longer text is that of a passage of this many of its n-grams, so that length does not decide.
PASSAGE = 300
_STEPS = 1024


def ngram_buckets(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, bounds)``: text i has the n-grams ``buckets[bounds[i]:bounds[i + 1]]``.

    Every text is followed by a line feed and two zero bytes, so it has an n-gram
    for each of its bytes and one for its end.
    """
    data = np.frombuffer(b"\n\0\0".join([*batch, b""]), np.uint8).astype(np.uint64)
    runs = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    ends = np.cumsum([len(text) + 3 for text in batch])
    inside = np.ones(len(runs), bool)
    inside[ends[:-1] - 1] = inside[ends[:-1] - 2] = False
    bounds = np.concatenate([[0], np.cumsum([len(text) + 1 for text in batch])])
    return (mix(runs[inside]) >> np.uint64(50)).astype(np.int64), bounds


def fit_importance(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """``(log ratio of each bucket, share of good documents)``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); rows without either
    are ignored.  The share is that of all labelled documents.  The raw model
    counts every document.  The target model counts good documents among
    LABELLED_DOCS labelled ones, chosen by a hash.
    """
    send_small_batches(docs.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
    labelled = known.groupBy("_id").agg(F.min("good").alias("good"))
    sample = labelled.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_DOCS)
    share = labelled.agg(F.avg(F.col("good").cast("double"))).first()[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            start = 0
            for texts in text_batches(batch["text"]):
                buckets, bounds = ngram_buckets(texts)
                good = np.repeat(batch["good"].to_numpy(bool)[start: start + len(texts)], np.diff(bounds))
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[good], minlength=BUCKETS)
                start += len(texts)
        yield pd.DataFrame({"bucket": range(BUCKETS), "raw": raw, "target": target})

    # The sample has at most LABELLED_DOCS rows of two short columns.
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"), "left").select(
        "text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = np.zeros((BUCKETS, 2))
    for bucket, raw, target in marked.mapInPandas(count, "bucket int, raw bigint, target bigint").groupBy("bucket").agg(
            F.sum("raw"), F.sum("target")).collect():
        counts[bucket] = raw, target
    smooth = (counts + 1) / (counts + 1).sum(axis=0)
    return np.log(smooth[:, 1] / smooth[:, 0]), 1.0 if share is None else float(share)


def importance_scores(docs: DataFrame, log_ratio: np.ndarray, name: str = "log_weight") -> DataFrame:
    """The rows of ``docs`` with the log importance of the whole text (near 0 if empty) as ``name``."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [np.add.reduceat(log_ratio[buckets], bounds[:-1]) / np.maximum(np.diff(bounds) / PASSAGE, 1)
                       for buckets, bounds in map(ngram_buckets, text_batches(batch["text"]))]
            yield batch.assign(**{name: np.concatenate(weights) if weights else np.zeros(0)})

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(score, f"{columns}, `{name}` double")


def gumbel(key: Column) -> Column:
    """Standard Gumbel noise that depends on the key alone, so a rerun draws the same documents."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting in ever narrower steps.

    Each pass counts at most 1024 steps per task, whatever the number of rows.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0  # values over ``high``
    while high > low and np.nextafter(low, high) < high:
        width = (high - low) / _STEPS
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(_STEPS - 1))
        inside = values.where(F.col(column).between(low, high)).groupBy(step.alias("step")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("step"))
        for row in inside.collect():
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        else:
            return low
    return high if above + values.where(F.col(column) == high).count() >= k else low


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document and draws the ones that stay.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``log_weight`` and ``kept``.  Equal keys
    at the border all stay.  Empty texts count as one line end.  Without labels
    every document stays.
    """
    log_ratio, share = fit_importance(docs, labels)
    scored, _ = materialize(importance_scores(docs.select("doc_id", "text"), log_ratio).select(
        "doc_id", "log_weight", (F.col("log_weight") + gumbel(F.struct("doc_id"))).alias("key")), "quality", "scores")
    border = kth_largest(scored, "key", round(share * scored.count()))
    return scored.select("doc_id", "log_weight", (F.col("key") >= border).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws, with all their columns."""
    log_ratio, share = fit_importance(docs, labels)
    weight = "log_weight"
    while weight in map(str.lower, docs.columns):
        weight += "_"
    key = F.col(weight) + gumbel(F.struct("doc_id"))
    keys, _ = materialize(importance_scores(docs.select("doc_id", "text"), log_ratio, weight).select(key.alias("key")),
                          "quality", "keys")
    border = kth_largest(keys, "key", round(share * keys.count()))
    return importance_scores(docs, log_ratio, weight).where(key >= border).select(*docs.columns)
