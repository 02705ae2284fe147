"""Passages in which a text repeats itself word for word: "no no no no", looping output, copied table rows.

A **run** is a maximal stretch of words that repeats with some period at least
four times.  Runs are found scale by scale.  At the scale of ``b`` words, texts
are cut into blocks of ``b`` words, and every block is laid over all places in
the ``2 * b`` words that follow it.  The sum of squared differences of the word
numbers is zero where the words are equal.  A convolution gives these sums for
all places at once, as an integer transform modulo a prime, so no rounding can
hide a match.  A match at distance ``d`` is the seed of a run of period ``d``,
which is then extended word by word.

Every run with a period from ``b`` to ``2 * b - 1`` contains two neighbouring
blocks that both match at its period, so only such seeds are extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6

#: Texts are searched together until they hold this many words.
BATCH_WORDS = 1 << 17

#: A prime with roots of unity of every order up to 2**30; products of two residues fit in 64 bits.
PRIME = 3 * (1 << 30) + 1
_GENERATOR = 5
_P = np.uint64(PRIME)

#: Numbers in one transform, so that it stays in the processor's cache.
_TRANSFORM_SIZE = 1 << 16


def _product(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    out = a * b
    return out - out // _P * _P


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a + b
    return np.minimum(out, out - _P)  # the smaller is the residue, because the other one wraps around


def _difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a - b
    return np.minimum(out, out + _P)


@lru_cache(maxsize=128)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(_GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(half, np.uint64)
    done = 1
    while done < half:
        more = min(done, half - done)
        out[done: done + more] = _product(out[:more], np.uint64(pow(root, done, PRIME)))
        done += more
    return out[None, :, None]


def _transform(columns: np.ndarray) -> np.ndarray:
    """The transform of each column, in bit-reversed order."""
    n, width = columns.shape
    half = n // 2
    while half:
        pairs = columns.reshape(-1, 2, half, width)
        low, high = pairs[:, 0], pairs[:, 1]
        columns = np.stack([_sum(low, high), _product(_difference(low, high), _roots(half, False))], axis=1)
        half //= 2
    return columns.reshape(n, width)


def _inverse(columns: np.ndarray) -> np.ndarray:
    """Undoes :func:`_transform`, up to a factor of the number of rows."""
    n, width = columns.shape
    half = 1
    while half < n:
        pairs = columns.reshape(-1, 2, half, width)
        low, high = pairs[:, 0], _product(pairs[:, 1], _roots(half, True))
        columns = np.stack([_sum(low, high), _difference(low, high)], axis=1)
        half *= 2
    return columns.reshape(n, width)


@lru_cache(maxsize=64)
def _negated(n: int) -> np.ndarray:
    """Where the transform of a reversed sequence has each of its values, in bit-reversed order."""
    place = np.arange(n)
    place[1:] ^= (1 << (np.frexp(place[1:])[1] - 1)) - 1
    return place


def _mismatches(blocks: np.ndarray) -> np.ndarray:
    """For blocks in columns, ``[k, j]`` is the squared difference of block j and the words b + k after its start.

    It is taken modulo the prime, so it is zero wherever all words are equal.
    The last two blocks only serve as text after the others.
    """
    b, width = blocks.shape
    spectrum = _transform(np.concatenate([blocks, np.zeros_like(blocks)]))
    # The text after a block is the next block and, b words later, the one after it.
    even, odd = spectrum[:b, 1:], spectrum[b:, 1:]
    after = np.concatenate([_sum(even[:, :-1], even[:, 1:]), _difference(odd[:, :-1], odd[:, 1:])])
    products = _inverse(_product(spectrum[_negated(2 * b), :-2], after))[:b]
    squares = _product(blocks, blocks)
    own = squares.sum(axis=0)
    head = np.concatenate([np.zeros((1, width), np.uint64), np.cumsum(squares, axis=0)])[:b]
    after_squares = own[1:-1] - head[:, 1:-1] + head[:, 2:]
    return _difference(_product((own[:-2] + after_squares) % _P, np.uint64(2 * b)), _sum(products, products))


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the start of ``a`` and ``b`` are equal."""
    n, done, step = min(len(a), len(b)), 0, 32
    a, b = a[:n], b[:n]
    while done < n:
        differ = a[done: done + step] != b[done: done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 4 * step
    return n


def _known_periods(runs: list[tuple[int, int, int]], b: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Per block, the period and the end of the known run that holds it and the next block, or 0."""
    period, end = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    for start, stop, q in runs:
        rows = slice(-(-start // b), max(0, (stop - 2 * b) // b + 1))
        period[rows], end[rows] = q, stop
    return period, end


def _runs_at(words: np.ndarray, b: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs ``(start, end, period)`` with a period from b to 2 b - 1, given those with a smaller one."""
    count = len(words) // b - 2
    period, end = _known_periods(known, b, count)
    found: list[tuple[int, int, int]] = []
    last: dict[int, int] = {}  # for each distance the end of the last stretch that repeats at it
    step = max(2, _TRANSFORM_SIZE // (2 * b))
    for first in range(0, count, step):
        # One more block than reported, so that neighbours can be compared, and two of following text.
        blocks = words[first * b: min(first + step + 3, count + 2) * b].reshape(-1, b).T.astype(np.uint64)
        equal = _mismatches(np.ascontiguousarray(blocks)) == 0
        distance, block = np.nonzero(equal[:, :-1] & equal[:, 1:])
        distance, block = distance + b, block + first
        # What repeats within a run of a shorter period is that run again.
        inside = (period[block] > 0) & (block * b + 2 * b + distance <= end[block])
        new = ~(inside & (distance % np.maximum(period[block], 1) == 0))
        for i, d in sorted(zip((block[new] * b).tolist(), distance[new].tolist(), strict=True)):
            if i + d < last.get(d, 0):
                continue
            stop = i + d + _equal_words(words[i:], words[i + d:])
            start = i - _equal_words(words[:i][::-1], words[: i + d][::-1])
            last[d] = stop
            if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * d):
                found.append((start, stop, d))
    return found


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each text, a sequence of word numbers, its runs ``(start, length, period)`` by start, then period."""
    runs: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    top = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    b, left = 1, [i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS]
    while left:
        # A number of its own ends each text, and different numbers follow the last one.
        starts = np.cumsum([0] + [len(texts[i]) + 1 for i in left])
        ends = np.arange(top, top + len(left) + 4 * b)
        words = np.concatenate([x for i, end in zip(left, ends) for x in (texts[i], [end])] + [ends[len(left):]])
        known = [(s + start, s + stop, q) for s, i in zip(starts.tolist(), left)
                 for (start, stop), q in runs[i].items() if stop - start >= 2 * b]
        for start, stop, q in _runs_at(words, b, known):
            text = int(np.searchsorted(starts, start, "right")) - 1
            place = (start - int(starts[text]), stop - int(starts[text]))
            runs[left[text]].setdefault(place, q)
            runs[left[text]][place] = min(q, runs[left[text]][place])
        b *= 2
        left = [i for i in left if len(texts[i]) >= LEAST_REPEATS * b]
    return [sorted((start, stop - start, q) for (start, stop), q in found.items()) for found in runs]


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and the first period of every run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period: start + length] = True
    return b" ".join([w for w, gone in zip(words, dropped.tolist(), strict=True) if not gone])


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _searched(texts: Iterator[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    def results(batch):
        numbers = WordNumbers()
        found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in batch])
        return ((runs, _without_repeats(words, runs)) for words, runs in zip(batch, found, strict=True))

    batch, size = [], 0
    for words in texts:
        batch.append(words)
        size += len(words)
        if size >= BATCH_WORDS:
            yield from results(batch)
            batch, size = [], 0
    yield from results(batch)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Finds all runs of every text, and the text without the repeats.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    separated by space and the characters 0x09 to 0x0D, and are equal only if
    every byte is.  Returns one row per row of ``docs``: ``doc_id``, ``runs``, an
    array of ``start`` (number of the first word, from 0), ``length`` and
    ``period`` in words, by start, then period; and ``collapsed``, the words joined
    by one space without those that a run repeats.  A run lasts at least four
    periods and six words, has no shorter period, and cannot be extended.  A null
    text has no words.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_searched((text or b"").split() for text in batch["text"]))
            runs = [[{"start": s, "length": n, "period": q} for s, n, q in r] for r, _ in found]
            yield batch[["doc_id"]].assign(runs=runs, collapsed=[text.decode("utf-8", "replace") for _, text in found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        search, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
