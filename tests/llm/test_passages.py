"""Removal of recurring passages against a dictionary of all windows, on made-up words."""

from __future__ import annotations

import random

import pytest

from prefpairs.llm import passages

DOCS = "doc_id long, text string, kept string, bucket string"


def kept_by_hand(docs, words):
    """``docs`` holds (doc_id, text); an id of None comes last."""
    texts = [((1 << 63) - 1 if i is None else i, (text or "").split(" ") if text else []) for i, text in docs]
    first = {}
    for doc, text in texts:
        for k in range(len(text) - words + 1):
            window = tuple(text[k: k + words])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in texts:
        gone = set()
        for k in range(len(text) - words + 1):
            if first[tuple(text[k: k + words])] < doc:
                gone.update(range(k, k + words))
        out.append((len(text), len(gone), " ".join(w for k, w in enumerate(text) if k not in gone)))
    return out


def copied(rng, count, vocabulary):
    """Made-up texts that take passages of all lengths around 50 words from each other, some with a changed word."""
    texts = [[f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(10, 400))] for _ in range(count)]
    for _ in range(3 * count):
        source, target = rng.choice(texts), rng.choice(texts)
        start, length = rng.randrange(len(source)), rng.choice([30, 49, 50, 51, 75, 120, 300])
        passage = source[start: start + length]
        if rng.random() < 0.3:
            passage[rng.randrange(len(passage))] = "changed"
        place = rng.randrange(len(target) + 1)
        target[place:place] = passage
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize(("seed", "vocabulary"), [(1, 5000), (2, 2)])
def test_passages_equal_a_dictionary_of_windows(spark, monkeypatch, seed, vocabulary):
    monkeypatch.setattr(passages, "BUCKET_BYTES", 30_000)
    texts = copied(random.Random(seed), 60, vocabulary)
    docs = [(i * 7 % 61, t) for i, t in enumerate(texts)] + [(None, texts[3]), (5, texts[9]), (5, texts[9]), (70, None), (71, "")]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS)
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in passages.drop_repeated_passages(frame).collect())
    assert got == sorted((i or 0, *row) for (i, _), row in zip(docs, kept_by_hand(docs, 50), strict=True))


def test_no_documents(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_long_copies_and_other_separators(spark):
    words = [f"w{i * i % 9973}" for i in range(30_000)]
    docs = spark.createDataFrame([(1, " ".join(words), "", ""), (2, "\t\r\n ".join(words) + " end", "", "")], DOCS)
    second = passages.drop_repeated_passages(docs).where("doc_id = 2").first()
    assert (second.n_words, second.n_removed, second.kept) == (30_001, 30_000, "end")
