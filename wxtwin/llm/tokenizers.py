"""Ids of the tokenizers library for many texts, word by word.

Texts repeat their words, so a worker process encodes each distinct word
once and keeps its ids under the word's 64-bit hash.  No token crosses white
space, which makes the ids of a text those of its words in a row.  A new word
of Latin-1 characters is cut by the vocabulary's own split pattern and merged
by the library's model; other words go through the whole library.  Both ways
give the ids that the library gives for the text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from wxtwin.llm.byte_chars import TO_CHARACTERS
from wxtwin.llm.words import SEPARATORS, Texts, hash_spans

# Words whose ids a worker process remembers.  Beyond that it starts afresh with
# those of the texts at hand, however many these are.
MAX_WORDS = 2_000_000

# The split pattern of the vocabulary after lower-casing, with its classes of
# letters, numbers and white space written out for Latin-1.
_LETTERS = "a-zªµºß-öø-ÿ"
_NUMBERS = "0-9²³¹¼½¾"
_SPACES = "\\t\\n\\v\\f\\r \\x85\\xa0"
_SPLIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|"
                    f"[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


class WordEncoder:
    """Encodes texts with a word-level BPE vocabulary (lower case, white
    space dropped); strings of special tokens count as ordinary text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)      # sorted hashes of known words
        self.begins = np.empty(0, dtype=np.int64)     # where their ids begin in the pool
        self.lengths = np.empty(0, dtype=np.int64)
        self.pool = np.empty(0, dtype=np.uint32)

    def word_ids(self, word: str) -> list[int]:
        try:
            word.encode("latin-1")
        except UnicodeEncodeError:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [t.id for part in _SPLIT.findall(word.lower())
                for t in self.merge(part.encode().decode("latin-1").translate(TO_CHARACTERS))]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [self.word_ids(w) for w in words]
        lengths = np.array([len(x) for x in found], dtype=np.int64)
        begins = len(self.pool) + np.cumsum(lengths) - lengths
        self.pool = np.concatenate([self.pool, np.array([i for x in found for i in x], dtype=np.uint32)])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begins = np.insert(self.begins, at, begins)
        self.lengths = np.insert(self.lengths, at, lengths)

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets that bound each text's."""
        starts, ends, first = t.spans(SEPARATORS)
        # Case of A-Z never matters among Latin-1 characters; a combining
        # mark (first byte 0xC4 or more) can make it matter.
        latin = not (t.data >= 0xC4).any()
        keys, at, word = np.unique(hash_spans(t.data, starts, ends, lower=latin),
                                   return_index=True, return_inverse=True)
        i = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[i] != keys if len(self.keys) else np.ones(len(keys), dtype=bool)
        if new.any():
            if len(self.keys) + new.sum() > MAX_WORDS:
                self._forget()
                new[:] = True
            self._learn(keys[new], [t.data[starts[j]:ends[j]].tobytes().decode() for j in at[new]])
        i = np.searchsorted(self.keys, keys)
        lengths = self.lengths[i][word]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.pool[np.repeat(self.begins[i][word] - stops[:-1], lengths) + np.arange(stops[-1])]
        return ids, stops[first]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The worker process's encoder for a vocabulary (its JSON text)."""
    return WordEncoder(vocabulary)
