"""Vector codes against plain integer loops without pivots, on made-up vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from prefpairs.llm import vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, entries string"


def codes_by_hand(vectors, parts, entries, rounds):
    """``vectors`` maps ids to integer components."""
    size = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[k * size: (k + 1) * size] for k in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(book, part):
        return min((sum((x - y) ** 2 for x, y in zip(entry, part)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(book, v[k])[1]].append(v[k])
            for n, group in members.items():
                book[n] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: [nearest(book, part) for book, part in zip(books, v)] for i, v in cut.items()}
    return {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [3, 2000])
def test_codes_equal_plain_loops(spark, spread):
    rng = random.Random(spread)
    # A small spread gives many equal distances.
    vectors = {i: [rng.randrange(-spread, spread) for _ in range(12)] for i in range(300)}
    rows = [(i, [x / 4096 for x in v], i % 3, "x") for i, v in vectors.items()]
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), parts=4, entries=7, rounds=3)
    want, want_books = codes_by_hand(vectors, 4, 7, 3)
    assert {r.vec_id: (r.entries, r.error) for r in codes.collect()} == want
    assert [b.tolist() for b in books] == want_books


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.1] * 8, None, None), (1, [0.1] * 8, None, None), (2, None, 1, None), (3, [], 1, None), (4, [None] * 8, 1, None),
            (5, [math.nan] * 8, 1, None), (6, [math.inf] * 8, 1, None), (7, [0.1] * 9, 1, None), (None, [1e300] * 8, 1, None)]
    vectors = spark.createDataFrame(rows, VECTORS)
    codes, _ = vector_codes.encode_vectors(vectors)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert vector_codes.encode_vectors(vectors.where("vec_id = 2"))[0].count() == 0


def test_bounds_never_exclude_the_nearest_entry():
    rng = np.random.default_rng(1)
    rows, entries = rng.integers(-5000, 5000, (2000, 6)), rng.integers(-5000, 5000, (16, 6))
    pivots = vector_codes.choose_pivots(entries)
    book = vector_codes.Codebook(entries, vector_codes._distances(entries, pivots))
    entry, distance = vector_codes.nearest_entries(rows, vector_codes._distances(rows, pivots).astype(np.float32), book)
    every = ((rows[:, None] - entries[None]) ** 2).sum(2)
    assert (entry == every.argmin(1)).all()
    assert (distance == every.min(1)).all()
