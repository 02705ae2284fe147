"""Periodic runs against a plain search for every period, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prefpairs.llm import periodic


def runs_by_hand(words):
    """Every maximal stretch at every period; the least period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - start >= max(6, 4 * q):
                found.setdefault((start, stop + q), q)
            start = stop + 1
    return sorted((start, stop - start, q) for (start, stop), q in found.items())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4))
def test_runs_of_few_different_words(texts):
    assert periodic.find_runs([np.array(t, np.int64) for t in texts]) == [runs_by_hand(t) for t in texts]


@pytest.mark.parametrize("seed", range(20))
def test_long_periods_and_nested_runs(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(4):
        words = [rng.randrange(rng.choice([2, 50])) for _ in range(rng.randrange(400, 900))]
        for _ in range(4):
            start, period = rng.randrange(len(words)), rng.randrange(1, 200)
            for i in range(start + period, min(len(words), start + rng.randrange(3, 7) * period)):
                words[i] = words[i - period]
        texts.append(words)
    assert periodic.find_runs([np.array(t) for t in texts]) == [runs_by_hand(t) for t in texts]


def test_no_run_crosses_from_one_text_to_the_next():
    assert periodic.find_runs([np.zeros(5, np.int64), np.zeros(5, np.int64)]) == [[], []]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (None, " a\ta a\na a  a b", "x"), (3, "a b a b a b a b", None), (3, "a b a b a b a b", None),
         (4, "A a A a A a a", "x")], "doc_id long, text string, runs string")
    rows = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.periodic_runs(docs).collect()]
    looped = (3, [(0, 8, 2)], "a b")
    assert rows == [(1, [], ""), (2, [], ""), (None, [(0, 6, 1)], "a b"), looped, looped, (4, [], "A a A a A a a")]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_a_long_text(spark):
    words = 40_000
    docs = spark.range(1).selectExpr("id AS doc_id", f"repeat('w x y z v ', {words // 5}) AS text")
    row = periodic.periodic_runs(docs).first()
    assert ([tuple(r) for r in row.runs], row.collapsed) == ([(0, words, 5)], "w x y z v")
