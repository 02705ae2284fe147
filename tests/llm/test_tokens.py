"""Token ids and counts against the tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest

from prefpairs.llm import bpe, token_counts, vocabularies

RANKS, PIECES = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
DOCS = "doc_id long, text string, block string"


def odd_texts():
    """Made-up texts of characters that tokenizers treat in their own ways."""
    draw = random.Random(3)
    texts = ["".join(draw.choice(" ab's\t\n\r ﬁé中▁1!<s>\x1c\x00") for _ in range(draw.randrange(40))) for _ in range(800)]
    return [None, "", " ", "  ", "a ", " a", "<s> </s>", "<|endoftext|>", "x" * 50_000, "word " * 20_000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[:5] + [(None, "no id", None)], DOCS)


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    encode = vocabularies.byte_encoder(RANKS)
    rows = bpe.decode_ids(bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in rows) == sorted(
        (str(r.doc_id), r.text or "") for r in docs.collect())
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == encode(bytes(row.decoded).decode())
        assert row.n_tokens * 4 == len(row.ids)


def test_words_end_where_the_library_splits():
    # Made-up texts of all kinds of white space, and of characters that only some engines take for it.
    encode = vocabularies.byte_encoder(RANKS)
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["\u180e", "\u200b", "\ufeff"]
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice([*"ab'1!é", "'s", " ", "\t", draw.choice(spaces)]) for _ in range(draw.randrange(12)))
        words = bpe.words_of(text)
        assert "".join(words) == text
        assert [i for word in words for i in encode(word)] == encode(text), ascii(text)
    assert len(bpe.words_of("a\tb\r\nc\xa0d")) == 4


def test_counts_equal_the_library(docs):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabularies.path_of(PIECES))
    want = sorted((str(r.doc_id), len((r.text or "").encode()), len(pieces.encode(r.text or ""))) for r in docs.collect())
    got = token_counts.count_tokens(docs, PIECES, limit=100).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_stored_counts_are_used_and_only_misses_are_added(spark, scratch_dir):
    cache = scratch_dir + "/counts"
    first = spark.createDataFrame([(1, "a b", None), (2, "a b", None), (3, "c", None)], DOCS)
    token_counts.count_tokens(first, PIECES, cache=cache).collect()
    assert spark.read.parquet(cache).count() == 2
    second = spark.createDataFrame([(4, "c", None), (5, "d", None)], DOCS)
    token_counts.count_tokens(second, PIECES, cache=cache).collect()
    assert spark.read.parquet(cache).count() == 3
    token_counts.count_tokens(second, "byte_bpe_50k.json", cache=cache).collect()
    assert spark.read.parquet(cache).count() == 5


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert bpe.encode_texts(docs, RANKS).count() == 0
    nothing = spark.createDataFrame([(1, None, None), (2, "", None)], DOCS)
    assert {tuple(r) for r in bpe.encode_texts(nothing, RANKS).collect()} == {(1, 0, b""), (2, 0, b"")}
    assert token_counts.count_tokens(docs, PIECES).count() == 0
