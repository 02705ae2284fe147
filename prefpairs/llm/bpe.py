"""Byte-level BPE over a corpus: each distinct word is encoded once.

A corpus repeats its words far more often than its texts.  So the texts are
dealt to blocks, every block lists its distinct words, and the lists are
shuffled by word.  There each distinct word is encoded a single time for the
whole corpus.  Its ids travel back to the blocks that hold it, which put every
text together again in the order of its words.

A word here is a run of characters with the white space before it.  The split
pattern never joins characters across the start of such a run, so the ids of a
text are those of its words in order.

Texts and word lists travel compressed, because they are most of what is
shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.llm.vocabularies import MEMORY_WORDS, byte_encoder, token_ranks
from prefpairs.tables import send_small_batches

#: Characters of text in a block, and in one compressed row of it.
BLOCK_CHARS = 12_000_000
ROW_CHARS = 1_000_000

#: Texts that a task holds unpacked at a time.
SLICE_ROWS = 256

#: Lists that the words are dealt to by their hash: so many, and one more for each block.
WORD_LISTS = 64

#: White space as the split pattern's regex engine sees it.  Python's own class also has U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def words_of(text: str) -> list[str]:
    """Cuts a text before every run of white space, where no token can cross.  Joined, the words are the text."""
    return _WORDS.findall(text)


def _pack(strings: list[bytes]) -> bytes:
    """Byte strings as one compressed one: their number, their lengths, their bytes."""
    lengths = np.fromiter(map(len, strings), np.uint32, len(strings))
    return zstandard.compress(np.uint32(len(strings)).tobytes() + lengths.tobytes() + b"".join(strings), 3)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, np.uint32, 1)[0])
    ends = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint32, n, 4), dtype=np.int64)]) + 4 + 4 * n
    bounds = ends.tolist()
    return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _pack_texts(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Puts successive texts into rows of about ROW_CHARS and deals the rows to blocks."""
    for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
        texts, start = batch.column("text").to_pylist(), 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < ROW_CHARS:
                size += len(texts[end])
                end += 1
            ids = batch.column("doc_id").slice(start, end - start)
            packed = _pack([t.encode("utf-8", "surrogatepass") for t in texts[start:end]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([zlib.crc32(packed) % blocks], pa.int32()),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([packed])],
                ["block", "doc_ids", "texts"])
            start = end


def _list_words(batches: Iterator[pa.RecordBatch], n_lists: int) -> Iterator[pa.RecordBatch]:
    """Lists the distinct words of each block; the rows of a block follow each other.

    The more blocks a corpus has, the more lists share its words.  A list without words gives no row.
    """
    rows = (row for batch in batches for row in zip(batch.column("block").to_pylist(), batch.column("texts"), strict=True))
    for block, packed in groupby(rows, key=lambda row: row[0]):
        words: set[str] = set()
        for _, texts in packed:
            for text in _unpack(texts.as_py()):
                words.update(words_of(text.decode("utf-8", "surrogatepass")))
        lists: defaultdict[int, list[bytes]] = defaultdict(list)
        while words:
            data = words.pop().encode("utf-8", "surrogatepass")
            lists[zlib.crc32(data) % n_lists].append(data)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(lists), pa.int32()), pa.array(list(lists), pa.int32()),
             pa.array([_pack(sorted(words)) for words in lists.values()], pa.binary())], ["block", "part", "words"])


def _encode_words(batches: Iterator[pa.RecordBatch], ranks: str, folder: str | None) -> Iterator[pa.RecordBatch]:
    """Adds the ids of each listed word; all lists that can hold a word follow each other in one task."""
    encode, known, current = byte_encoder(ranks, folder), {}, None
    for batch in batches:
        ids = []
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("words"), strict=True):
            words = _unpack(packed.as_py())
            if part != current or len(known) > MEMORY_WORDS:
                current, known = part, {}
            for word in words:
                if word not in known:
                    known[word] = np.array(encode(word.decode("utf-8", "surrogatepass")), "<u4").tobytes()
            ids.append(_pack([known[word] for word in words]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("words"), pa.array(ids, pa.binary())], ["block", "words", "ids"])


def _join_texts(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Replaces the words of a block's texts by their ids."""
    ids_of: dict[str, bytes] = {}
    for listed, ids in zip(words.column("words"), words.column("ids"), strict=True):
        keys = (word.decode("utf-8", "surrogatepass") for word in _unpack(listed.as_py()))
        ids_of.update(zip(keys, _unpack(ids.as_py()), strict=True))
    encoded = []
    for doc_ids, packed in zip(texts.column("doc_ids"), texts.column("texts"), strict=True):
        ids = [b"".join(map(ids_of.__getitem__, words_of(text.decode("utf-8", "surrogatepass"))))
               for text in _unpack(packed.as_py())]
        encoded.append(pa.RecordBatch.from_arrays([doc_ids.values, pa.array(ids, pa.binary())], ["doc_id", "ids"]))
    return pa.Table.from_batches(encoded)


def encode_texts(docs: DataFrame, ranks: str, folder: str | None = None) -> DataFrame:
    """Encodes every whole text without special tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``ranks``
    is a .tiktoken file in ``folder`` (see :mod:`vocabularies`).  Returns one row
    per row of ``docs``: ``doc_id``, ``n_tokens`` and ``ids``, the token ids as
    little-endian unsigned 32-bit integers.  A null text counts as empty and has
    no tokens.  Repeated rows and null ids are encoded like any other row.
    """
    send_small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    packed = texts.mapInArrow(lambda it: _pack_texts(it, blocks),
                              f"block int, doc_ids array<{id_type}>, texts binary").repartition("block")
    words = packed.sortWithinPartitions("block").mapInArrow(
        lambda it: _list_words(it, WORD_LISTS + blocks), "block int, part int, words binary").repartition("part").sortWithinPartitions(
        "part").mapInArrow(lambda it: _encode_words(it, ranks, folder), "block int, words binary, ids binary")
    encoded = packed.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _join_texts, f"doc_id {id_type}, ids binary")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, ranks: str, folder: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``ids`` of each row stand for.

    Every task joins the ids to the table of token bytes, which has one row per
    token of the vocabulary.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {i: token for token, i in token_ranks(ranks, folder).items()}
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            texts = [b"".join(map(by_id.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist()))
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded binary")
