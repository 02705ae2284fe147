"""Files of public tokenizers, found by name in a folder.

The folder is an argument or, if that is None, the environment variable
TOKENIZER_DIR of the process that reads the file.  Tasks load a file once per
Python worker.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache

#: The split pattern that belongs to the .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that a Python worker remembers before it starts anew.
MEMORY_WORDS = 1_000_000


def path_of(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def token_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids, from a .tiktoken file."""
    with open(path_of(name, folder), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def byte_encoder(name: str, folder: str | None = None) -> Callable[[str], list[int]]:
    """Encodes a text without special tokens."""
    import tiktoken

    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(name, folder),
                             special_tokens={}).encode_ordinary


@lru_cache(maxsize=4)
def file_digest(name: str, folder: str | None = None) -> str:
    """Identifies the version of a tokenizer by its file's content."""
    with open(path_of(name, folder), "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@lru_cache(maxsize=4)
def token_counter(name: str, folder: str | None = None) -> Callable[[str], int]:
    """Counts the tokens of a text, without special tokens, truncation or padding.

    ``name`` ends in .json (tokenizers library) or .model (sentencepiece).
    """
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path_of(name, folder))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path_of(name, folder))
    return _count_by_word(pieces) if _keeps_words_apart(pieces) else lambda text: len(pieces.encode(text))


def _keeps_words_apart(pieces) -> bool:
    """Whether no piece goes on past a word, and texts are encoded as they are.

    Then the tokens of a text are those of its words, each with the spaces before it.
    """
    spaced = any(re.search("[^▁]▁", pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    return not spaced and pieces.encode(" ﬁ  a ", out_type=str) == [
        *pieces.encode(" ﬁ", out_type=str), *pieces.encode(" a", out_type=str), "▁"]


def _count_by_word(pieces) -> Callable[[str], int]:
    class Counts(dict):
        def __missing__(self, word: str) -> int:
            if len(self) >= MEMORY_WORDS:
                self.clear()
            self[word] = n = len(pieces.encode(word)) if word else 1  # a last single space
            return n

    counts, words = Counts(), re.compile(" *[^ ]+| +")

    def count(text: str) -> int:
        if not text or "▁" in text:
            return len(pieces.encode(text))
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(counts[word[1:]] for word in words.findall(" " + text))
        return sum(map(counts.__getitem__, text.split(" ")))

    return count
