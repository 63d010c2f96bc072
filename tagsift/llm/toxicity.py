"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Text is folded first, so that look-alike letters and digits written for letters
match too.  The lexicon holds beginnings of words with the weight of the evidence
that they give; one pass of an Aho-Corasick automaton finds them all.  Phrases in
which an entry is harmless don't count.  The sum is set against the length of the
text and turned into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed

# Labelled documents of each class that the lexicon is learned from, at most.
TOXIC_DOCS = 5_000
CLEAN_DOCS = 15_000

LEXICON_LIMIT = 5_000
MIN_DOCS = 3
MIN_EVIDENCE = 2.0
STEM_LENGTHS = range(4, 9)

# Characters written in place of letters: digits and signs, then Cyrillic and Greek letters that look alike.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}


class _Folding(dict):
    """What each character becomes: a plain lower-case letter, or a space."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        base = LOOKALIKES.get(c) or unicodedata.normalize("NFKD", c).lower()[:1]
        base = LOOKALIKES.get(base, base)
        self[code] = out = base if base.isalpha() else " "
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """``text`` as folded words with one space around each."""
    return f" {' '.join((text or '').lower().translate(_FOLDING).split())} "


def _entries(words: set[str]) -> Iterator[str]:
    """Lexicon entries that match any of ``words``: beginnings, and short words as a whole."""
    for w in words:
        if len(w) < STEM_LENGTHS[0]:
            yield f" {w} "
        for n in STEM_LENGTHS:
            if n <= len(w):
                yield f" {w[:n]}"


@dataclass
class Lexicon:
    """Weights of entries, phrases that excuse them, and the line that turns sums into log-odds."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    offset: float = -2.0
    slope: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, w in self.weights.items():
            found.add_word(entry, (len(entry), w))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def evidence(folded: str, automaton: ahocorasick.Automaton | None) -> float:
    """Summed weights of the entries in a folded text, against the logarithm of its length."""
    if automaton is None:
        return 0.0
    hits, excused = [], []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        # The space behind a phrase belongs to the next word.
        excused.append((start, end)) if weight is None else hits.append((start, weight))
    excused.sort()
    total, k, harmless_to = 0.0, 0, 0
    for start, weight in sorted(hits):
        while k < len(excused) and excused[k][0] <= start:
            harmless_to = max(harmless_to, excused[k][1])
            k += 1
        if start >= harmless_to:
            total += weight
    return total / math.log2(2 + folded.count(" ") / 100)


def _phrases(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Two-word phrases around the entries in a folded text."""
    words, out = folded.split(), set()
    spaces = [i for i, c in enumerate(folded) if c == " "]
    for end, (length, _) in automaton.iter(folded):
        k = bisect_left(spaces, end - length + 1)
        out.update(" ".join(words[a:a + 2]) for a in (k - 1, k) if 0 <= a < len(words) - 1)
    return out


def _counted(docs: DataFrame, items) -> DataFrame:
    """In how many toxic and clean documents each of ``items(folded text)`` is found."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                (toxic if label else clean).update(set(items(fold(text))))
            keys = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"item": keys, "toxic": [toxic[k] for k in keys], "clean": [clean[k] for k in keys]})

    return docs.mapInPandas(count, "item string, toxic long, clean long").groupBy("item").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _evidence_for(n_toxic: int, n_clean: int) -> Column:
    """The log-ratio of an item's shares of toxic and clean documents, less one standard error."""
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    return F.log(toxic / (n_toxic + 1)) - F.log(clean / (n_clean + 1)) - F.sqrt(1 / toxic + 1 / clean)


def _chosen(strongest_first: list) -> dict[str, float]:
    """Weights of the entries; of entries that begin alike, only the strongest."""
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for item, weight in strongest_first:
        own = {item[:n] for n in range(2, len(item) + 1)}
        if item not in beginnings and not own & chosen.keys():
            chosen[item] = weight
            beginnings |= own
    return chosen


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, with a weak pull to zero, by Newton's method."""
    design = np.column_stack([np.ones(len(x)), x])
    beta, pull = np.zeros(2), np.array([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - y) + pull * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          toxic_docs: int = TOXIC_DOCS, clean_docs: int = CLEAN_DOCS) -> Lexicon:
    """A lexicon from the documents in ``labels`` (an id and a label of 0 or 1).

    A sample of at most ``toxic_docs`` and ``clean_docs`` labelled documents is used, chosen by
    a hash of the id.  Three quarters of it teach entries and exceptions; on the rest the sums are
    turned into probabilities, so that chance entries aren't trusted.  Without
    documents of both classes the lexicon is empty and every score is low.
    """
    known = labels.select(labels[f"`{doc_id}`"].alias("id"), labels[f"`{label}`"].alias("toxic")).where(
        "id is not null and toxic in (0, 1)").withColumn("dice", F.xxhash64("id", F.lit(5)))
    # The labels are few and written out, so that Spark sees their size and sends them to the texts, not the texts to them.
    sample = checkpointed(known.where("toxic = 1").orderBy("dice", "id").limit(toxic_docs).union(
        known.where("toxic = 0").orderBy("dice", "id").limit(clean_docs)))
    own = docs.select(docs[f"`{doc_id}`"].alias("id"), docs[f"`{text}`"].alias("text"))
    sample = checkpointed(own.join(sample, "id"))
    teach, test = sample.where("pmod(dice, 4) > 0"), sample.where("pmod(dice, 4) = 0")
    size = {r["toxic"]: r["count"] for r in teach.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Lexicon()
    entries = _counted(teach, lambda t: _entries(set(t.split()))).where(F.col("toxic") >= MIN_DOCS)
    scored = entries.select("item", _evidence_for(size[1], size[0]).alias("weight")).where(F.col("weight") >= MIN_EVIDENCE)
    weights = _chosen(scored.orderBy(F.desc("weight"), F.length("item"), "item").limit(8 * LEXICON_LIMIT).collect())
    lexicon = Lexicon(dict(list(weights.items())[:LEXICON_LIMIT]))
    if not weights:
        return lexicon
    made: list = []

    def around(t: str) -> set[str]:
        made[:] = made or [lexicon.automaton()]
        return _phrases(t, made[0])

    harmless = _counted(teach, around).where(f"toxic = 0 and clean >= {MIN_DOCS}")
    lexicon.exceptions = frozenset(
        r["item"] for r in harmless.orderBy(F.desc("clean"), "item").limit(LEXICON_LIMIT).collect())
    sums = test.select("toxic", lexicon_sum(F.col("text"), lexicon).alias("x")).toPandas()
    if sums["toxic"].nunique() == 2:
        lexicon.offset, lexicon.slope = _fit_line(sums["x"].to_numpy(), sums["toxic"].to_numpy())
    return lexicon


def lexicon_sum(text: Column, lexicon: Lexicon) -> Column:
    def sums(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([evidence(fold(t), automaton) for t in texts], dtype="float64")

    return F.pandas_udf(sums, "double")(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The probability that each text is toxic; null and empty texts have no entries."""
    return 1 / (1 + F.exp(-(F.lit(lexicon.offset) + F.lit(lexicon.slope) * lexicon_sum(text, lexicon))))
