"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary splits a text before merging bytes."""

# The fast encoder's regular expressions run out of stack on longer runs of white space.
_LONG_BLANK = re.compile(r"\s{100000}")


class ByteTokenizer:
    """Ids of ``<name>.json`` in a folder of tokenizer files.

    ``<name>.tiktoken`` beside it holds the same vocabulary as ranks; it gives the same ids
    several times faster and is used wherever it can be.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        with open(f"{folder}/{name}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.exact = Tokenizer.from_file(f"{folder}/{name}.json")
        special = {t.content: k for k, t in self.exact.get_added_tokens_decoder().items() if t.special}
        self.fast = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.byte_lengths[rank] = len(token)

    def encode(self, text: str | None, special: bool = False) -> np.ndarray:
        """Token ids; together the tokens spell the text's UTF-8 bytes exactly.

        With ``special``, the strings of special tokens get the ids of these tokens, as the
        tokenizer does by default; otherwise they are text like any other.
        """
        if not text:
            return np.empty(0, np.uint32)
        if _LONG_BLANK.search(text):
            self.exact.encode_special_tokens = not special
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        ids = self.fast.encode(text, allowed_special="all") if special else self.fast.encode_ordinary(text)
        return np.array(ids, np.uint32)


@lru_cache(maxsize=2)
def tokenizer(folder: str, name: str = "byte_bpe_50k") -> ByteTokenizer:
    """One tokenizer for each Python worker."""
    return ByteTokenizer(folder, name)
