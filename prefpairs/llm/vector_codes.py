"""Short codes for embeddings: every part of a vector becomes the number of the nearest codebook entry.

This is product quantisation with integer arithmetic, so codes and codebooks
are the same on every cluster.  Most distances to entries are never computed.
As in LAESA (Mico, Oncina and Vidal, 1994), a few fixed pivots are chosen for
each part, and the distances from all parts to them are computed once and
stored.  In every round only the distances between pivots and the changed
entries are new.  By the triangle inequality, the difference of the two
distances to a pivot is a lower bound of the distance between a part and an
entry.  The bounds say which entry to try first and which ones can't be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.tables import materialize

#: Integer steps in a component of 1.
STEPS = 4096

#: Scaled components beyond this are set to it, so that sums of squares fit in 64 bits.
LARGEST = 1 << 27

PIVOTS = 4

#: Stored distances are rounded to 32 bits; bounds are lowered by this share of them.
_ROUNDING = 1e-6


@dataclass(frozen=True)
class Codebook:
    """The entries for one part of the vectors, and their distances to the part's pivots."""

    entries: np.ndarray
    to_pivots: np.ndarray


def _distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of both."""
    apart = rows[:, None, :].astype(np.float64) - others[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """The first entry and those farthest from the pivots chosen before."""
    chosen = [0]
    nearest = _distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry, the first of equally near ones, and the squared distance to it.

    Entries are tried in the order of their lower bounds, each for the rows
    whose bound still allows it.
    """
    bounds = np.zeros((len(rows), len(book.entries)))
    for row_distance, entry_distance in zip(to_pivots.T.astype(np.float64), book.to_pivots.T, strict=True):
        apart = np.abs(row_distance[:, None] - entry_distance) - _ROUNDING * (row_distance[:, None] + entry_distance)
        np.maximum(bounds, apart, out=bounds)
    bounds *= bounds * (1 - _ROUNDING)
    order = np.argsort(bounds, axis=1, kind="stable")
    best, entry = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int64)
    open_rows = np.arange(len(rows))
    for tried in order.T:
        candidate = tried[open_rows]
        possible = bounds[open_rows, candidate] <= best[open_rows]
        open_rows, candidate = open_rows[possible], candidate[possible]  # later bounds are no lower
        if not len(open_rows):
            break
        apart = rows[open_rows] - book.entries[candidate]
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = (distance < best[open_rows]) | ((distance == best[open_rows]) & (candidate < entry[open_rows]))
        best[open_rows[nearer]], entry[open_rows[nearer]] = distance[nearer], candidate[nearer]
    return entry, best


def _split(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(vectors, parts, axis=1)


def _vectors(batch: pd.DataFrame) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.int32) for v in batch["vector"]]).astype(np.int64)


def _pivot_distances(batch: pd.DataFrame, parts: int) -> np.ndarray:
    """``[row, part, pivot]``"""
    return np.stack([np.frombuffer(d, np.float32) for d in batch["distances"]]).reshape(len(batch), parts, -1)


def _prepared(vectors: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """Rows with ``vector``, its integer components, and ``distances`` from each part to its pivots."""
    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _integers(batch["embedding"])
                distances = np.stack([_distances(part, p) for part, p in zip(_split(rows, len(pivots)), pivots, strict=True)], 1)
                yield batch[["vec_id", "label"]].assign(
                    vector=[r.tobytes() for r in rows.astype(np.int32)],
                    distances=[d.tobytes() for d in distances.astype(np.float32)])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInPandas(prepare, f"vec_id {types['vec_id']}, label {types['label']}, vector binary, distances binary")


def _integers(embeddings: pd.Series) -> np.ndarray:
    scaled = np.floor(np.stack(embeddings.to_numpy()).astype(np.float64) * STEPS)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def _means(rows: DataFrame, books: list[Codebook]) -> list[np.ndarray]:
    """The entries after a round: the mean of the parts nearest to each, rounded down."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(b.entries), b.entries.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            known = _pivot_distances(batch, len(books))
            for i, part in enumerate(_split(_vectors(batch), len(books))):
                entry, _ = nearest_entries(part, known[:, i], books[i])
                np.add.at(sums[i], entry, np.column_stack([part, np.ones(len(part), np.int64)]))
        for i, of_part in enumerate(sums):
            entry, place = np.indices(of_part.shape)
            yield pd.DataFrame({"part": i, "entry": entry.ravel(), "place": place.ravel(), "total": of_part.ravel()})

    # The result has a row for each number in the codebooks, whatever the number of vectors.
    totals = [np.zeros((len(b.entries), b.entries.shape[1] + 1), np.int64) for b in books]
    for row in rows.mapInPandas(add, "part int, entry int, place int, total long").groupBy("part", "entry", "place").agg(
            F.sum("total").alias("total")).collect():
        totals[row["part"]][row["entry"], row["place"]] = row["total"]
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b.entries)
            for t, b in zip(totals, books, strict=True)]


def encode_vectors(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Fits a codebook for each part of the vectors and encodes them; returns the codes and the codebooks.

    ``embeddings`` has ``vec_id``, ``embedding`` (array of float or double) and
    ``label``; other columns are ignored.  Vectors that are null or empty or
    hold a null or non-finite component are left out, and so are those with
    another length than the vector of the least vec_id.  Components become
    integers of 1/4096, rounded down.  A length that ``parts`` does not divide
    makes the first parts one component longer.  The codebooks start as the
    parts of the vectors with the least vec_ids, are refined for ``rounds``
    rounds, and an entry that is nearest to nothing stays as it is.

    The codes have ``vec_id``, ``label``, ``entries`` (array of int, the entry of
    each part) and ``error`` (long, the sum of the squared distances to them).  A
    codebook is an array with a row for each entry.
    """
    usable = F.size("embedding") > 0
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & usable & finite)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(1).collect()
    dimension = len(first[0]["embedding"]) if first else parts
    vectors = vectors.where(F.size("embedding") == dimension)
    start = [r["embedding"] for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()]
    books = _split(_integers(pd.Series(start)) if start else np.zeros((1, dimension), np.int64), parts)
    pivots = [choose_pivots(b) for b in books]
    rows, _ = materialize(_prepared(vectors, pivots), "vectors", "pivot_distances")

    def measured() -> list[Codebook]:
        return [Codebook(b, _distances(b, p)) for b, p in zip(books, pivots, strict=True)]

    for _ in range(rounds):
        books = _means(rows, measured())
    final = measured()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            known = _pivot_distances(batch, parts)
            found = [nearest_entries(part, known[:, i], final[i]) for i, part in enumerate(_split(_vectors(batch), parts))]
            yield batch[["vec_id", "label"]].assign(entries=list(np.stack([e for e, _ in found], 1)),
                                                    error=sum(d for _, d in found))

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    codes = rows.mapInPandas(encode, f"vec_id {types['vec_id']}, label {types['label']}, entries array<int>, error long")
    return codes, books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """Names the codebooks: the SHA-256 of all components by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
