"""Documents that share most of their word shingles: an exact, size-aware set join.

Two documents link if the Jaccard similarity of their shingle sets reaches a
threshold.  Following Deng, Tao and Li (2018), light and heavy sets get
different treatment.

* A **light** set is cut into subsets of a fixed size of a few shingles, by the
  shingles' hashes.  Linked sets differ in so few shingles that at least one of
  their subsets is equal, so equal subsets name all candidates.
* A **heavy** set would have thousands of subsets.  Instead, its first shingles
  in hash order enter inverted lists, and linked sets meet in one of them.

The boundary between the two is where the estimated cost of both is least.

Many near copies of one text would make all their pairs candidates.  But the
result is which documents are connected, so each set is first compared with a
single hub: at every key the set that meets most others is the hub, and a set
takes the one it meets under most keys.  What is connected then needs no
further comparison.  Between the groups that remain,
sets meet in inverted lists of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefpairs.llm.wordhash import mix, shingle_sets
from prefpairs.operators.graph import edge_components
from prefpairs.tables import Workspace, materialize, send_small_batches

#: Reading an entry of an inverted list costs this much of writing a key.
SCAN_COST = 0.02

#: Documents whose shingles a task holds at a time.
SLICE_ROWS = 1000


def _size_classes() -> np.ndarray:
    """The least size of each class; a class reaches up to 1.5 times its least size."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 3 // 2 + 1)
    return np.array(lows)


LOWS = _size_classes()


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets link from a Jaccard similarity of ``num / den`` on."""

    words: int
    num: int
    den: int

    def class_of(self, size: int) -> int:
        return int(np.searchsorted(LOWS, size, "right")) - 1

    def differences(self, size_class: int) -> int:
        """The most shingles in which two linked sets of this class or a smaller one can differ."""
        return int(2 * (LOWS[size_class + 1] - 1) * (self.den - self.num) // (self.den + self.num))

    def subsets(self, size_class: int) -> int:
        """How many subsets a set is cut into: a few more than can differ, because some are empty."""
        most = self.differences(size_class)
        return most + 1 + (most + 32) // 33 if most else 1

    def prefix(self, size: int) -> int:
        """So many first shingles of a set hold one of any linked set's first shingles."""
        return size - -(-size * self.num // self.den) + 1

    def reaches(self, size: int, other: int) -> bool:
        """Whether a set of this size can link with a set of the larger size ``other``."""
        return size * self.den >= other * self.num

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return common * self.den >= self.num * (len(a) + len(b) - common)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def subset_keys(shingles: np.ndarray, size_class: int, rule: Similarity) -> np.ndarray:
    """One key for each subset of a light set."""
    n, total = rule.subsets(size_class), np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=total[1:])
    ends = np.searchsorted(shingles, np.arange(1, n, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // n))
    cuts = np.concatenate([[0], ends, [len(shingles)]])
    keys = mix(mix(total[cuts[1:]] - total[cuts[:-1]]) + np.arange(n, dtype=np.uint64) + np.uint64(size_class << 40))
    filled = cuts[1:] > cuts[:-1]
    # With fewer filled subsets than may differ, equal empty ones may be all that linked sets share.
    return keys[filled] if filled.sum() > rule.differences(size_class) else keys


def candidate_keys(shingles: np.ndarray, rule: Similarity, heavy_from: int) -> np.ndarray:
    """The keys under which a set meets every set it may link with."""
    size, keys = len(shingles), []
    own = rule.class_of(size)
    if size < heavy_from:
        keys.append(subset_keys(shingles, own, rule))
        if rule.reaches(size, int(LOWS[own + 1])):
            keys.append(subset_keys(shingles, own + 1, rule))
    if rule.reaches(size, heavy_from):
        keys.append(shingles[: rule.prefix(size)])
    return np.concatenate(keys).view(np.int64)


def heavy_boundary(sets_by_class: dict[int, int], rule: Similarity) -> int:
    """The least size of a heavy set: the class border with the lowest total cost.

    A light set costs a key for each subset.  A heavy set costs a key for each
    prefix shingle, and in the worst case every list holds all heavy sets.
    """
    def cost(border: int) -> float:
        listed = sum(n for c, n in sets_by_class.items() if c >= border - 1)
        return sum(n * (2 * rule.subsets(c) if c < border
                        else rule.prefix(int(LOWS[c])) * (1 + SCAN_COST * listed)) for c, n in sets_by_class.items())

    return int(LOWS[min(range(1, len(LOWS) - 1), key=lambda border: (cost(border), border))])


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch.iloc[i: i + SLICE_ROWS] for batch in batches for i in range(0, len(batch), SLICE_ROWS))


def _profiles(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``(doc_id, n_shingles, set, size_class)``; ``set`` is null without shingles."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"], rule.words)]
            sizes = [n for n, _ in found]
            yield batch[["doc_id"]].assign(n_shingles=sizes, set=pd.array([name for _, name in found], "Int64"),
                                           size_class=[rule.class_of(n) for n in sizes])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        profile, f"doc_id {id_type}, n_shingles long, set long, size_class int")


def _meetings(docs: DataFrame, rule: Similarity, heavy_from: int) -> DataFrame:
    """``(key, set, n)`` of every key under which at least two different sets meet."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task count once
        for batch in _slices(batches):
            found: list[tuple[np.ndarray, int, int]] = []
            for shingles in shingle_sets(batch["text"], rule.words):
                name = set_id(shingles) if len(shingles) else None
                if name is not None and name not in seen:
                    seen.add(name)
                    found.append((candidate_keys(shingles, rule, heavy_from), name, len(shingles)))
            if found:
                lengths = [len(k) for k, _, _ in found]
                yield pd.DataFrame({"key": np.concatenate([k for k, _, _ in found]),
                                    "set": np.repeat([s for _, s, _ in found], lengths),
                                    "n": np.repeat([n for _, _, n in found], lengths)})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, told = None, False  # the last row so far, and whether it was returned
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            key, name = rows["key"].to_numpy(), rows["set"].to_numpy()
            new = np.ones(len(rows), bool)
            new[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
            told = told and last is not None
            rows, key = rows[new], key[new]
            same = np.zeros(len(rows) + 1, bool)
            same[1:-1] = key[1:] == key[:-1]
            kept = same[1:] | same[:-1]
            last, last_told = rows.iloc[-1:], bool(kept[-1]) or (told and len(rows) == 1)
            if told:
                kept[0] = False
            told = last_told
            yield rows[kept]

    rows = docs.select("text").mapInPandas(keys, "key long, set long, n long")
    return rows.repartition("key").sortWithinPartitions("key", "set").mapInPandas(meet, "key long, set long, n long")


def _texts_of(docs: DataFrame, profiles: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """``(set, text)`` with one document's text for each of ``sets``."""
    chosen = profiles.join(sets, "set").groupBy("set").agg(F.min("doc_id").alias("id"))

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [set_id(s) for s in shingle_sets(batch["text"], rule.words)]
            yield batch[["set", "text"]][batch["set"].to_numpy() == np.array(names)]

    return docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "set", "text").mapInPandas(named, "set long, text string")


def _verified(pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs ``(a, b)`` whose texts link."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub, hub_set = None, None  # rows with the same b follow each other
        for batch in batches:
            linked = []
            for b, b_text, a_set in zip(batch["b"], batch["b_text"], shingle_sets(batch["a_text"], rule.words), strict=True):
                if b != hub:
                    hub, hub_set = b, next(shingle_sets([b_text], rule.words))
                linked.append(rule.linked(a_set, hub_set))
            yield batch[["a", "b"]][linked]

    with_a = pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("a_text")), "a")
    return with_a.join(texts.select(F.col("set").alias("b"), F.col("text").alias("b_text")), "b").select(
        "a", "b", "a_text", "b_text").mapInPandas(compare, "a long, b long")


def _shingles_of(texts: DataFrame, rule: Similarity) -> DataFrame:
    """``(shingle, set)``, a row for each shingle of each text."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, shingles in zip(batch["set"], shingle_sets(batch["text"], rule.words), strict=True):
                yield pd.DataFrame({"shingle": shingles.view(np.int64), "set": name})

    return texts.select("set", "text").mapInPandas(explode, "shingle long, set long")


def _needed(n: Column, other: Column, rule: Similarity) -> Column:
    """The least number of common shingles with which sets of these sizes link."""
    return F.ceil((n + other) * rule.num / (rule.num + rule.den))


def _rare_meetings(sets: DataFrame, texts: DataFrame, rule: Similarity, work: Workspace) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that may link, by inverted lists of rare shingles.

    ``sets`` has ``set``, ``n`` and ``group``.  With the shingles of all sets in one
    order, rare ones first, the first shingle that two linked sets share stands so
    early in both that enough others can follow.  Near copies that differ from a
    common text in changes of their own meet in none.
    """
    common = _shingles_of(texts.join(sets, "set"), rule).groupBy("shingle").agg(
        F.min("set").alias("set"), F.max("set").alias("other")).where("set = other").groupBy("set").agg(
        F.count(F.lit(1)).alias("single"))
    able = work.store(
        sets.join(common, "set", "left").where(
            F.col("n") - F.coalesce("single", F.lit(0)) >= _needed(F.col("n"), F.ceil(F.col("n") * rule.num / rule.den), rule))
        .select("set", "n", "group"), "able")
    shingles = work.store(_shingles_of(texts.join(able, "set"), rule), "shingles")
    counts = work.store(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")), "counts")
    place = F.row_number().over(Window.partitionBy("set").orderBy("sets", "shingle"))
    listed = work.store(
        shingles.join(counts, "shingle").withColumn("place", place).where("sets > 1").join(able, "set").where(
            F.col("place") <= F.col("n") - F.ceil(F.col("n") * rule.num / rule.den) + 1), "listed")
    a, b = listed.alias("a"), listed.alias("b")
    needed = _needed(F.col("a.n"), F.col("b.n"), rule)
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set") < F.col("b.set"))
                  & (F.col("a.group") != F.col("b.group")) & (F.col("a.place") <= F.col("a.n") - needed + 1)
                  & (F.col("b.place") <= F.col("b.n") - needed + 1)).select(
        F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()


def similar_groups(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Groups documents that are connected by links.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    least doc_id reachable by links.  A document with fewer words than a shingle
    has one shingle, its whole word sequence.  One without words (or with a null
    text) has none and links with nothing.  Repeated rows link with each other.
    """
    send_small_batches(docs.sparkSession)
    with Workspace(docs.sparkSession, "shingles") as work:
        profiles = work.store(_profiles(docs, rule), "profiles")
        groups = _connected_sets(docs, profiles, rule)
        placed, _ = materialize(profiles.join(groups.withColumnRenamed("node", "set"), "set", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "set").alias("group")), "shingles", "placed")
    least, _ = materialize(placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id")),
                           "shingles", "least")
    return placed.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _connected_sets(docs: DataFrame, profiles: DataFrame, rule: Similarity) -> DataFrame:
    """``(node, component)`` of every set that links with a different one."""
    by_class = dict(profiles.where("set is not null").groupBy("size_class").agg(F.countDistinct("set")).collect())
    with Workspace(docs.sparkSession, "shingles") as work:
        meetings = work.store(_meetings(docs, rule, heavy_boundary(by_class, rule)), "meetings")
        met = work.store(meetings.groupBy("set").agg(F.count(F.lit(1)).alias("meetings")), "met")
        texts = work.store(_texts_of(docs, profiles, met.select("set"), rule), "texts")

        hubs = work.store(meetings.join(met, "set").groupBy("key").agg(F.max(F.struct("meetings", "set")).alias("hub")), "hubs")
        # A common passage can bring any set to a key, so the hub that a set meets most often is the likely copy.
        first = meetings.join(hubs, "key").where("hub.set <> set").groupBy(F.col("set").alias("a"), "hub").agg(
            F.count(F.lit(1)).alias("shared")).groupBy("a").agg(F.max(F.struct("shared", "hub"))["hub"]["set"].alias("b"))
        links = work.store(_verified(first, texts, rule), "links")
        groups = edge_components(links)

        grouped = meetings.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
            "group", F.coalesce("component", "set"))
        open_keys = work.store(grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).where(
            "g < h").select("key"), "open_keys")
        left = work.store(grouped.join(open_keys, "key").groupBy("set").agg(
            F.first("n").alias("n"), F.first("group").alias("group")), "left")
        more = work.store(_verified(_rare_meetings(left, texts, rule, work), texts, rule), "more")
        return groups if more.isEmpty() else edge_components(links.union(more))


def _linkable(docs: DataFrame, rule: Similarity, work: Workspace) -> DataFrame:
    """``(doc_id, text)`` without documents that have too many shingles of their own to link with any other.

    Only shingles with small hashes are counted, a few more than a linked set
    may have alone.  What is left out of the count can only keep a document, so
    no link is lost, and a document without near copies still rarely stays.
    """
    share = 1.25 * (rule.den - rule.num) / rule.den
    limit = np.uint64(int(share * (1 << 64)))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            sets = [(len(s), s[: np.searchsorted(s, limit)].copy()) for s in shingle_sets(batch["text"], rule.words)]
            if sets:
                lengths = [len(s) for _, s in sets]
                yield pd.DataFrame({"shingle": np.concatenate([s for _, s in sets]).view(np.int64),
                                    "row": np.repeat(batch["row"].to_numpy(), lengths), "n": np.repeat([n for n, _ in sets], lengths)})

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    alone = rows.select("row", "text").mapInPandas(sample, "shingle long, row long, n int").groupBy("shingle").agg(
        F.min("row").alias("row"), F.max("row").alias("other"), F.max("n").alias("n")).where("row = other")
    apart = work.store(
        alone.groupBy("row").agg(F.count(F.lit(1)).alias("single"), F.max("n").alias("n")).where(
            F.col("n") - F.col("single") < _needed(F.col("n"), F.ceil(F.col("n") * rule.num / rule.den), rule)).select("row"),
        "apart")
    return work.store(rows.join(apart, "row", "left_anti").select("doc_id", "text"), "linkable")


def drop_similar(docs: DataFrame, rule: Similarity) -> DataFrame:
    """The rows of ``docs`` without those that link, directly or not, to a document with a smaller doc_id."""
    send_small_batches(docs.sparkSession)
    with Workspace(docs.sparkSession, "shingles") as work:
        groups = similar_groups(_linkable(docs, rule, work), rule)
        gone, _ = materialize(groups.where("component_id <> doc_id").select("doc_id").distinct(), "shingles", "gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
