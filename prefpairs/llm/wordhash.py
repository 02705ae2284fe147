"""Hashes of words and word sequences, computed for many texts at a time.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z in lower
case.  A word's hash is a polynomial in its bytes, so the hashes of all words
of a batch come from one running sum instead of a loop over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed together until they hold this many bytes, and longer ones in pieces of about that size.
BATCH_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix((lower + np.uint64(1)) * np.uint64(_BASE))


_CODES = _byte_codes()
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_GAP = re.compile(rb"[ \t-\r]")
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``."""
    if len(_powers[0]) < n:
        size = max(n, 2 * BATCH_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def batches(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in lists of about BATCH_BYTES; a null text is empty."""
    batch, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        batch.append(data)
        size += len(data) + 1
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _piece_hashes(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and starts of the words in a piece that begins and ends with white space."""
    data = np.frombuffer(piece, np.uint8)
    gap = _SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts


def word_hashes(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text i has the words ``hashes[bounds[i]:bounds[i + 1]]``.

    The hash of a word does not depend on its place, so a long text is cut at
    white space and never needs the memory of all its bytes' hashes.
    """
    data = b" " + b" ".join(batch) + b" "
    hashes, starts, lo = [], [], 0
    while lo < len(data) - 1:
        gap = _GAP.search(data, lo + BATCH_BYTES)
        hi = gap.start() if gap else len(data) - 1
        found, at = _piece_hashes(data[lo: hi + 1])
        hashes.append(found)
        starts.append(at + lo)
        lo = hi
    text_starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in batch])])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` words; runs may cross from one text to the next."""
    n = max(0, len(words) - k + 1)
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = mix(out + words[i: i + n])
    return out


def shingle_sets(texts: Iterable[str | None], k: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``k`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for batch in batches(texts):
        words, bounds = word_hashes(batch)
        runs = sequence_hashes(words, k)
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo >= k:
                yield np.unique(runs[lo: hi - k + 1])
            else:
                yield sequence_hashes(words[lo:hi], int(hi - lo)) if hi > lo else words[:0]
