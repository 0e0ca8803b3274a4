"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RANK_FILE = "byte_bpe_50k.tiktoken"
KNOWN_CHARS = 2_000_000


class Tokenizer:
    """Encodes texts and remembers the ids of words, as most words of a corpus repeat."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers. Between two characters
        that are no white space, a single space always begins a new token, so words
        can be encoded one by one; texts with doubled spaces are encoded whole."""
        if "  " in text:
            return self._encode(text)
        first, *rest = text.split(" ")
        known = self._known
        for word in rest:
            if word not in known:
                self._chars += len(word)
                if self._chars > KNOWN_CHARS:
                    self._known, self._chars = {}, 0
                    return self._encode(text)
                known[word] = self._encode(" " + word)
        return self._encode(first) + b"".join(map(known.__getitem__, rest))


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the one of the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer of a rank file's content, kept by each Python worker."""
    return Tokenizer(ranks)
