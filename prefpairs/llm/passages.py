"""Removes passages that an earlier document already has, by automata of recurring phrases.

A **window** is a run of ``words`` consecutive words.  A word goes if it lies in a
window that also starts in a document with a smaller id.

1. Every window is filed under one short phrase in it, the one with the least
   hash.  Equal windows share that phrase at the same place.  Neighbouring windows
   with the same phrase form a context, so a text has about one context for every
   twenty words, and most copied contexts are equal as a whole.  The least document
   of a context is found by an aggregation.
2. Contexts that share a phrase but differ elsewhere may still share windows, for
   example next to a changed word.  Only for the first document of each such
   context are single windows compared, again by an aggregation.
3. Documents are dealt into buckets.  The recurring passages of a bucket, each
   named at one place only, are compiled into an Aho-Corasick automaton, and all
   documents of the bucket are streamed through it to locate every occurrence.

No step lists pairs of documents, and a passage that very many documents share is
one row for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.llm.periodic import WordNumbers
from prefpairs.llm.wordhash import mix
from prefpairs.tables import discard, materialize

#: Words in the phrase that a window is filed under.
PHRASE_WORDS = 8

#: Text in a bucket of documents, on average.
BUCKET_BYTES = 8 << 20

#: Stands for a missing doc_id, so that such documents come last.
_NO_ID = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


class HashedText:
    """Hashes of any run of words of a text, equal for equal runs."""

    def __init__(self, text: bytes | None, hashes: _WordHashes):
        words = (text or b"").split()
        self.n = len(words)
        power, self.inverse = _powers(1 << max(16, self.n.bit_length()))
        self.total = np.zeros(self.n + 1, np.uint64)
        np.cumsum(np.fromiter(map(hashes.__getitem__, words), np.uint64, self.n) * power[: self.n], out=self.total[1:])

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix((self.total[starts + lengths] - self.total[starts]) * self.inverse[starts]).view(np.int64)

    def every_run(self, length: int) -> np.ndarray:
        """The hashes of all runs of ``length`` words, by their first word."""
        n = max(0, self.n - length + 1)
        return mix((self.total[length: length + n] - self.total[:n]) * self.inverse[:n]).view(np.int64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def contexts(text: HashedText, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(phrase, context, start, length)`` of the text's contexts: hashes of the phrase and of all words, and the place."""
    if text.n < words:
        return (np.zeros(0, np.int64),) * 4
    phrase = _least(text.every_run(PHRASE_WORDS), words - PHRASE_WORDS + 1)
    start = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]]))
    length = np.diff(np.append(start, len(phrase))) + words - 1
    return phrase[start], text.runs(start, length), start, length


def _with_rows(batch: pd.DataFrame, columns: list[str], found: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    """The arrays in ``found``, one tuple for each row of ``batch``, as columns beside that row's ``columns``."""
    rows = np.repeat(np.arange(len(batch)), [len(arrays[0]) for arrays in found])
    out = {name: np.concatenate(arrays) for name, arrays in zip(names, zip(*found), strict=True)}
    return pd.DataFrame(out | {c: batch[c].to_numpy()[rows] for c in columns})


def _contexts_of(docs: DataFrame, words: int) -> DataFrame:
    """``(phrase, context, start, length, bucket, doc, version)``"""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                hashes = _WordHashes()
                yield _with_rows(batch, ["bucket", "doc", "version"], [contexts(HashedText(t, hashes), words) for t in batch["text"]],
                                 ["phrase", "context", "start", "length"])

    return docs.select("doc", "version", "bucket", "text").mapInPandas(
        find, "phrase long, context long, start int, length int, bucket long, doc long, version long")


def _windows_of(docs: DataFrame, places: DataFrame, words: int) -> DataFrame:
    """``(window, start, bucket, doc, version)`` for every window in ``places`` (doc, version, start, length)."""
    def hashed(text: bytes, starts: np.ndarray, lengths: np.ndarray, hashes: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
        every = HashedText(text, hashes).every_run(words)
        edges = np.zeros(len(every) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + lengths - words + 1, -1)
        wanted = np.flatnonzero(np.cumsum(edges[:-1]))
        return every[wanted], wanted

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                hashes = _WordHashes()
                yield _with_rows(batch, ["bucket", "doc", "version"],
                                 [hashed(*row, hashes) for row in zip(batch["text"], batch["starts"], batch["lengths"], strict=True)],
                                 ["window", "start"])

    # A document's list is no longer than its text.
    of_doc = places.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    return docs.join(of_doc, ["doc", "version"]).select(
        "doc", "version", "bucket", "text", F.col("places.start").alias("starts"), F.col("places.length").alias("lengths")).mapInPandas(
        find, "window long, start int, bucket long, doc long, version long")


def _recurring(docs: DataFrame, words: int) -> DataFrame:
    """Passages that recur: ``(bucket, doc, version, start, length, first, once)``.

    Each names one place in its bucket.  All its windows start in documents up
    to ``first``.  ``once`` marks those that have to be found at that place only.
    """
    spark = docs.sparkSession
    place = F.struct("doc", "version", "start", "length")
    in_bucket, _ = materialize(_contexts_of(docs, words).groupBy("phrase", "context", "bucket").agg(
        F.min(place).alias("at"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("places")), "passages", "in_bucket")
    known, known_path = materialize(in_bucket.groupBy("phrase", "context").agg(F.min("at").alias("at")), "passages", "contexts")
    whole = in_bucket.join(known.select("phrase", "context", F.col("at.doc").alias("first")), ["phrase", "context"]).where(
        "first < last").select("bucket", "at.*", "first", (F.col("places") == 1).alias("once"))

    several, several_path = materialize(known.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("phrase"),
                                        "passages", "phrases")
    windows, windows_path = materialize(_windows_of(docs, known.join(several, "phrase").select("at.*"), words),
                                        "passages", "windows")
    firsts, firsts_path = materialize(windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where(
        "first < last").select("window", "first"), "passages", "firsts")
    single = windows.join(firsts, "window").where("first < doc").select(
        "bucket", "doc", "version", "start", F.lit(words).alias("length"), "first", F.lit(True).alias("once"))
    found, _ = materialize(whole.unionByName(single), "passages", "recurring")
    for path in (known_path, several_path, windows_path, firsts_path):
        discard(spark, path)
    return found


def _spelt(words: list[bytes]) -> tuple[str, int]:
    """The words with the same number of letters each, and that number.

    Each position in a word has letters of its own.  So a phrase can only match
    whole words, and no node of an automaton has many children.
    """
    numbers = WordNumbers()
    numbered = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    letters = max(1, -(-len(numbers).bit_length() // 6))
    return np.stack([i % 4 * 64 + (numbered >> 6 * i & 63) for i in range(letters)], 1).astype(np.uint8).tobytes().decode("latin-1"), letters


def _joined(passages: pd.DataFrame) -> pd.DataFrame:
    """``(start, end, first)``: passages that occur once become one where they overlap or touch."""
    once = passages[passages["once"]].sort_values("start")
    if not len(once):
        return passages[["start", "end", "first"]]
    end = np.maximum.accumulate(once["end"].to_numpy())
    new = np.flatnonzero(np.concatenate([[True], once["start"].to_numpy()[1:] > end[:-1]]))
    joined = pd.DataFrame({"start": once["start"].to_numpy()[new], "end": np.maximum.reduceat(end, new),
                           "first": np.maximum.reduceat(once["first"].to_numpy(), new)})
    return pd.concat([passages.loc[~passages["once"], ["start", "end", "first"]], joined])


def _locate(docs: pd.DataFrame, texts: list[list[bytes]], passages: pd.DataFrame) -> list[np.ndarray]:
    """For each document of a bucket, which of its words lie in a passage of an earlier document."""
    between = b" "  # no word, so that no phrase goes from one text to the next
    words = [word for text in texts for word in (*text, between)]
    begin = np.cumsum([0] + [len(text) + 1 for text in texts])
    edges = np.zeros(len(words) + 1, np.int64)
    if len(passages):
        spelt, size = _spelt(words)
        at = passages.merge(docs[["doc", "version"]].assign(begin=begin[:-1]).drop_duplicates(["doc", "version"]), on=["doc", "version"])
        at["start"] += at["begin"]
        at["end"] = at["start"] + at["length"]
        automaton = ahocorasick.Automaton()
        for start, end, first in _joined(at).itertuples(index=False):
            phrase = spelt[start * size: end * size]
            automaton.add_word(phrase, (min(first, automaton.get(phrase, (first,))[0]), end - start))
        automaton.make_automaton()
        found = np.array([(last, first, length) for last, (first, length) in automaton.iter(spelt)], np.int64).reshape(-1, 3)
        end = (found[:, 0] + 1) // size
        earlier = found[:, 1] < docs["doc"].to_numpy()[np.searchsorted(begin, end, "right") - 1]
        np.add.at(edges, (end - found[:, 2])[earlier], 1)
        np.add.at(edges, end[earlier], -1)
    covered = np.cumsum(edges[:-1]) > 0
    return [covered[start: start + len(text)] for start, text in zip(begin, texts)]


def drop_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """The texts without passages of ``words`` or more words that a document with a smaller id has, too.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Words are separated by space and the characters 0x09 to 0x0D, and are equal
    only if every byte is.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.
    Passages are judged on the texts as they came.  Rows with one doc_id take
    nothing from each other.  Rows without a doc_id come after all others.  A
    null text has no words.
    """
    if words < 2 * PHRASE_WORDS:
        raise ValueError(f"passages need at least {2 * PHRASE_WORDS} words")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), F.xxhash64("text").alias("version"),
                       F.col("text").cast("binary").alias("text")).withColumn(
        "bucket", F.pmod(F.xxhash64("doc", "version"), F.lit(size // BUCKET_BYTES + 1)))

    def remove(documents: pd.DataFrame, passages: pd.DataFrame) -> pd.DataFrame:
        counts, gone, kept = [], [], []
        texts = [(text or b"").split() for text in documents["text"]]
        for text, covered in zip(texts, _locate(documents, texts, passages), strict=True):
            counts.append(len(text))
            gone.append(int(covered.sum()))
            kept.append(b" ".join(compress(text, ~covered) if gone[-1] else text).decode("utf-8", "replace"))
        return pd.DataFrame({"doc": documents["doc"], "n_words": counts, "n_removed": gone, "kept": kept})

    recurring = _recurring(rows, words)
    out = rows.groupBy("bucket").cogroup(recurring.groupBy("bucket")).applyInPandas(
        remove, "doc long, n_words long, n_removed long, kept string")
    return out.select(F.nullif("doc", F.lit(_NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words", "n_removed", "kept")
