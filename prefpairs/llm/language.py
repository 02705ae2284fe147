"""Language identification by the nearest of several centroids per language.

A text becomes the counts of its letter sequences (one to three letters, word
gaps included), hashed to a fixed number of dimensions, weighted by TF-IDF and
scaled to length one.  Spherical k-means gives each language a few centroids,
because one language has several kinds of text.  A text gets the language of
the centroid with the highest cosine.  A text farther from its centroid than
nearly all sampled texts of that language are from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.llm.sampling import sample_distinct

DIMENSIONS = 4096
CENTROIDS = 4
#: Distinct texts of each language that the centroids are fitted to, at most about this many.
SAMPLE_TEXTS = 400
#: Characters whose sequences are counted together.
BATCH_CHARS = 1 << 19
#: Share of a language's sampled texts that lie within its distance limit.
WITHIN_LIMIT = 0.995
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``languages[i]`` is the language of row i of ``centroids``; ``limits`` are distances."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to code point in lower case, or to 0 if it is not a letter."""
    chars = map(chr, range(0x110000))
    return np.array([(ord(c.lower()[0]) if c.isalpha() else 0) for c in chars], np.uint32)


def letter_counts(texts: list[str]) -> np.ndarray:
    """One row of hashed letter-sequence counts per text; all zero without letters."""
    lower = _letters()
    codes = lower[np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # of a gap, its first character
    keep[:-1] |= (codes[:-1] == 0) & (codes[1:] > 0) & (owner[:-1] != np.roll(owner, 1)[:-1])
    codes, owner = codes[keep].astype(np.uint64), owner[keep]
    out = np.zeros(len(texts) * DIMENSIONS, np.float32)
    run = codes
    for n in range(3):
        if n:
            run = run[:-1] * np.uint64(0x110001) + codes[n:]
        slot = (run * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(52)
        ends = owner[n:]
        inside = (ends == owner[: len(ends)]) & (run > 0)
        out += np.bincount(ends[inside] * DIMENSIONS + slot[inside].astype(np.int64), minlength=len(out))
    return out.reshape(len(texts), DIMENSIONS)


def _batches(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Successive texts of about BATCH_CHARS, with the position of the first; null is empty."""
    start, batch, size = 0, [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS or len(batch) >= 1024:
            yield start, batch
            start, batch, size = start + len(batch), [], 0
    if batch:
        yield start, batch


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means that starts from vectors far from each other."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c
                               for i, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fits the model to the columns ``text`` and ``lang``; rows that lack either are ignored.

    Document frequencies cover all rows.  The centroids are fitted to a
    sample of about SAMPLE_TEXTS distinct texts per language, and at least one.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for _, texts in _batches(batch["text"]):
                found += (letter_counts(texts) > 0).sum(axis=0)
                n += len(texts)
        yield pd.DataFrame({"slot": range(DIMENSIONS + 1), "n": [*found, n]})

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in _batches(batch["text"]):
                yield pd.DataFrame({"lang": batch["lang"].iloc[start: start + len(texts)].to_numpy(),
                                    "counts": [row.tobytes() for row in letter_counts(texts)]})

    counted = rows.select("text").mapInPandas(frequencies, "slot int, n bigint").groupBy("slot").agg(F.sum("n")).collect()
    by_slot = np.zeros(DIMENSIONS + 1)
    for slot, n in counted:
        by_slot[slot] = n
    idf = (np.log((1 + by_slot[-1]) / (1 + by_slot[:-1])) + 1).astype(np.float32)
    sample = sample_distinct(rows, SAMPLE_TEXTS, "lang")
    by_language: dict[str, list[np.ndarray]] = {}
    for lang, counts in sorted(sample.mapInPandas(features, "lang string, counts binary").collect()):
        by_language.setdefault(lang, []).append(np.frombuffer(counts, np.float32))
    languages, centroids, limits = [], [], []
    for lang, counts in by_language.items():
        vectors = _vectors(np.array([c for c in counts if c.any()] or counts[:1]), idf)
        found = _cluster(vectors, CENTROIDS)
        languages += [lang] * len(found)
        centroids.append(found)
        limits += [np.quantile(1 - (vectors @ found.T).max(axis=1), WITHIN_LIMIT)] * len(found)
    return LanguageModel(idf, languages, np.vstack(centroids) if centroids else np.zeros((0, DIMENSIONS)),
                         np.array(limits))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicts the language of every whole text from the text alone.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (the
    cosine, 0 to 1) and ``rejected``.  ``lang_pred`` is ``und`` with score 0 if
    the text is null or has no letters, or if the model knows no language.
    Other columns are ignored.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for start, texts in _batches(batch["text"]):
                counts = letter_counts(texts)
                best, cosine = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if len(model.languages):
                    similar = _vectors(counts, model.idf) @ model.centroids.T
                    known = counts.any(axis=1)
                    best[known], cosine[known] = similar.argmax(axis=1)[known], similar.max(axis=1)[known]
                far = 1 - cosine > np.array([*model.limits, 0.0])[best]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start: start + len(texts)].to_numpy(),
                                    "lang_pred": names[best], "score": cosine.clip(0, 1), "rejected": far})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
