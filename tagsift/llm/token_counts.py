"""Counting the tokens of a word-level byte-pair vocabulary without building the tokens.

New words of a batch are held as one ragged array of symbols.  In each round every
word merges its pair of the lowest rank, all words at the same time, until none has a
pair left; the symbols that survive are its tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagsift.llm.chunks import Remembered, groups

TOKENIZER_FILE = "word_bpe_49k.json"

# Python splits at these, the tokenizer doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


class PairMerger:
    """The merges of a vocabulary, for whole batches of words."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._size = len(vocab)
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        single = {t: i for t, i in vocab.items() if len(t) == 1}
        self._inner = np.zeros(1 + max(map(ord, single)), np.int64)
        self._last = self._inner.copy()
        for t, i in single.items():
            self._inner[ord(t)] = i
            self._last[ord(t)] = vocab.get(t + end, i)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], len(self._keys))

    def counts(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty word."""
        out = np.zeros(len(words), np.int64)
        if not words:
            return out
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._inner[codes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self._last[codes[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        none = len(self._keys)
        while len(symbols):
            rank = np.full(len(symbols), none)
            rank[:-1] = np.where(word[:-1] == word[1:], self._rank(symbols[:-1], symbols[1:]), none)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(begins, append=len(word))
            lowest = np.minimum.reduceat(rank, begins)
            over = lowest == none
            out[word[begins[over]]] = size[over]
            merge = (rank == np.repeat(lowest, size)) & (rank < none)
            # A run of one symbol merges in twos from its left end.
            at = np.arange(len(merge))
            run = at - np.maximum.accumulate(np.where(merge, -1, at))
            merge &= run % 2 == 1
            left = np.flatnonzero(merge)
            symbols[left] = self._merged[rank[left]]
            keep = ~np.repeat(over, size)
            keep[left + 1] = False
            symbols, word = symbols[keep], word[keep]
        return out


class TokenCounter:
    """Tokens of whole texts, as the vocabulary's own tokenizer would make them."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special)) if special else None
        with open(path, encoding="utf-8") as f:
            self._merger = PairMerger(json.load(f)["model"])
        self._known = Remembered(self._of_chunks)

    def _of_chunks(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk; chunks hold no white space."""
        text = self._normalize(" ".join(chunks))
        found = self._words(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        chunk = np.searchsorted(spaces, np.array([at for _, (at, _) in found], np.int64))
        return np.bincount(chunk, self._merger.counts([w for w, _ in found]), len(chunks)).astype(int).tolist()

    def _of_text(self, text: str) -> int:
        return int(self._merger.counts([w for w, _ in self._words(self._normalize(text))]).sum())

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for group in groups(texts):
            parts = [self._special.split(t) if self._special and "<" in t else [t] for t in group]
            odd = [bool(_NOT_SPACE.search(t)) for t in group]
            chunks = [[] if o else [c for s in p for c in s.split()] for o, p in zip(odd, parts, strict=True)]
            self._known.learn(chunks)
            out += [len(p) - 1 + (sum(map(self._of_text, p)) if o else sum(map(self._known.__getitem__, c)))
                    for o, p, c in zip(odd, parts, chunks, strict=True)]
        return out


def _count_batches(batches: Iterator[pd.Series], path: str) -> Iterator[pd.Series]:
    counter = TokenCounter(path)
    for texts in batches:
        yield pd.Series(counter.count(["" if t is None else t for t in texts]), dtype="int64")


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text, whole and without begin or end tokens; a null text has none.

    Strings of special tokens inside a text count as one token each.
    """
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _count_batches(batches, tokenizer_file)

    return F.pandas_udf(of_batches, "long")(text)
