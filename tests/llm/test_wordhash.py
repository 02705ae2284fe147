"""Hashes of words, whatever the length of a text and its place in a batch."""

from __future__ import annotations

import random

import numpy as np

from prefpairs.llm import wordhash


def test_long_texts_hash_like_their_words():
    draw = random.Random(2)
    words = [f"w{draw.randrange(5000)}" for _ in range(150_000)] + ["x" * (wordhash.BATCH_BYTES + 7), "end"]
    text = "".join(word + draw.choice([" ", "\n", " \t "]) for word in words)
    assert len(text) > 3 * wordhash.BATCH_BYTES
    hashes, bounds = wordhash.word_hashes([b"", b"a B", text.encode(), b" ", b"b"])
    assert np.diff(bounds).tolist() == [0, 2, len(words), 0, 1]
    one = {word: wordhash.word_hashes([word.encode()])[0][0] for word in {*words, "a", "b"}}
    assert hashes.tolist() == [one["a"], one["b"], *[one[word] for word in words], one["b"]]
    assert len(set(one.values())) == len(one)
