"""Packing tokenized documents into training sequences of a fixed length.

How many pieces there are of each length says all that matters for a packing, and
that histogram has at most one entry per length whatever the corpus holds.  A
sequence is a configuration: how many pieces of each length it takes.  The linear
program "fewest sequences that take all pieces" over all configurations is solved
by multiplicative weights: lengths that lag behind weigh more, and a knapsack over
the weights prices the next configuration.  The answer is rounded down, and the few
pieces left go to the fullest sequence with room.  Pieces then find their places by
their number among those of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagsift.llm.chunks import Remembered, groups, split_chunks
from tagsift.llm.tables import checkpointed

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

ROUNDS = 400
STEP = 0.25
EAGERNESS = 8.0


class ByteTokenizer:
    """Ids as ``tokenizers`` gives them for a byte-level vocabulary, with every chunk encoded once.

    New chunks go through tiktoken with the ranks of the same file, all in one
    string: it is several times faster than one call each.  A text that holds
    the string of a special token goes to the original tokenizer as a whole.
    """

    # How the byte-level vocabulary splits words; then its characters for bytes: those that print stand for
    # themselves, all others for the code points from 256 on.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        hidden = [b for b in range(256) if b not in self.PRINTED]
        byte = {chr(b): b for b in self.PRINTED} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in self._whole.get_vocab(with_added_tokens=False).items()
                 if t not in self._special}
        self._fast = tiktoken.Encoding("chunks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._opens = np.zeros(max(ranks.values()) + 1, bool)
        self._opens[[i for t, i in ranks.items() if t[:1] == b" "]] = True
        self._later = Remembered(self._behind_space)

    def _ids(self, text: str) -> bytes:
        return np.array(self._fast.encode_ordinary(text), "<u4").tobytes()

    def _behind_space(self, chunks: list[str]) -> list[bytes]:
        plain = [c for c in chunks if c and " " not in c and c == c.strip()]
        ids = np.array(self._fast.encode_ordinary(" " + " ".join(plain)) if plain else [], "<u4")
        cuts = [*(4 * np.flatnonzero(self._opens[ids])).tolist(), 4 * len(ids)]
        if len(cuts) != len(plain) + 1:
            return [self._ids(" " + c) for c in chunks]
        data = ids.tobytes()
        found = {c: data[a:b] for c, a, b in zip(plain, cuts, cuts[1:])}
        return [found[c] if c in found else self._ids(" " + c) for c in chunks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        out = []
        for group in groups(texts):
            whole = {k for k, t in enumerate(group) if any(s in t for s in self._special)}
            chunks = [[""] if k in whole else split_chunks(t) for k, t in enumerate(group)]
            self._later.learn([c[1:] for c in chunks])
            out += [np.array(self._whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if k in whole
                    else b"".join([self._ids(c[0]), *map(self._later.__getitem__, c[1:])])
                    for k, (t, c) in enumerate(zip(group, chunks, strict=True))]
        return out


def _cut(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteTokenizer(path)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = ["" if t is None else t for t in part.column("text").to_pylist()]
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                ids += end
                n = len(ids) // 4
                # The odd piece comes first, so that all others are full.
                cuts = [0, *range(n % size or size, n + 1, size)]
                rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids"])


def pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs``, end each with ``end_id`` and cut what is longer than ``size``.

    Columns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers).  A null or empty text is the end token alone.
    Rows are handled one by one, so nulls and repeats in ``doc_id`` pass through.
    """
    return docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text")).mapInArrow(
        partial(_cut, path=tokenizer_file, size=size, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary")


def _fullest(weights: np.ndarray, lengths: np.ndarray, size: int) -> Counter:
    """The configuration of the greatest weight that fits ``size``: an unbounded knapsack."""
    best = np.zeros(size + 1)
    take = np.zeros(size + 1, np.int64)
    for room in range(int(lengths[0]), size + 1):
        fit = lengths[:np.searchsorted(lengths, room, "right")]
        worth = best[room - fit] + weights[:len(fit)]
        k = int(worth.argmax())
        best[room], take[room] = worth[k], fit[k]
    config, room = Counter(), size
    while room >= lengths[0]:
        config[int(take[room])] += 1
        room -= int(take[room])
    return config


def _fractional(counts: dict[int, int], size: int, rounds: int) -> dict[tuple, float]:
    """How many sequences of each configuration together take nearly all pieces."""
    lengths = np.array(sorted(counts))
    n = np.array([counts[x] for x in lengths.tolist()], float)
    at = {x: i for i, x in enumerate(lengths.tolist())}
    done = np.zeros(len(n))
    chosen: dict[tuple, float] = {}
    for _ in range(rounds):
        if (done >= n).all():
            break
        lag = np.where(done < n, np.exp(-EAGERNESS * done / n), 0)
        # A token of a lagging length counts for more; the length itself keeps sequences full.
        config = _fullest(lengths * (1 + lag) * (done < n), lengths, size)
        items = [(at[x], k) for x, k in config.items()]
        step = max(1.0, STEP * min(n[i] / k for i, k in items))
        step = min(step, max(min((n[i] - done[i]) / k for i, k in items), 1e-9))
        for i, k in items:
            done[i] += k * step
            if n[i] - done[i] < 1e-6:
                done[i] = n[i]
        key = tuple(sorted(config.items(), reverse=True))
        chosen[key] = chosen.get(key, 0) + step
    return chosen


def _best_fit(left: dict[int, int], plan: Counter, size: int) -> None:
    """Put the pieces ``left``, longest first, where the least room remains; sequences alike move together."""
    open_: dict[int, Counter] = {}
    for config, copies in list(plan.items()):
        if (room := size - sum(x * k for x, k in config)) and copies:
            open_.setdefault(room, Counter())[config] += copies
    for x in sorted(left, reverse=True):
        n = left[x]
        while n:
            room = min((r for r, c in open_.items() if r >= x and c), default=None)
            if room is None:
                k = min(n, size // x)
                new, copies = ((x, k),), max(1, n // k)
                plan[new] += copies
                if size - x * k:
                    open_.setdefault(size - x * k, Counter())[new] += copies
                n -= k * copies
                continue
            config, copies = next(iter(open_[room].items()))
            moved = min(n, copies)
            grown = Counter(dict(config))
            grown[x] += 1
            grown = tuple(sorted(grown.items(), reverse=True))
            for c, by in ((config, -moved), (grown, moved)):
                plan[c] += by
            open_[room][config] -= moved
            if not open_[room][config]:
                del open_[room][config]
            if room > x:
                open_.setdefault(room - x, Counter())[grown] += moved
            n -= moved


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS, rounds: int = ROUNDS) -> dict[tuple, int]:
    """Configurations, as pairs (length, how many), and the number of sequences of each; they take all pieces exactly.

    ``counts`` is the number of pieces of each length.  Time and memory depend on
    ``size`` alone, not on the counts.
    """
    left = {x: n for x, n in counts.items() if n}
    plan = Counter({((size, 1),): left.pop(size)} if size in left else {})
    if left:
        for config, copies in _fractional(left, size, rounds).items():
            whole = min(int(copies + 1e-6), *(left[x] // k for x, k in config))
            if whole:
                plan[config] += whole
                for x, k in config:
                    left[x] -= k * whole
        _best_fit(left, plan, size)
    return {c: n for c, n in plan.items() if n}


def _places(plan: dict[tuple, int]) -> dict[int, np.ndarray]:
    """Per length, rows (first number, pieces a sequence, first sequence, offset)."""
    rows: dict[int, list] = {}
    used: Counter = Counter()
    sequence = 0
    for config, copies in plan.items():
        offset = 0
        for x, k in config:
            rows.setdefault(x, []).append((used[x], k, sequence, offset))
            used[x] += k * copies
            offset += k * x
        sequence += copies
    return {x: np.array(r, np.int64) for x, r in rows.items()}


def pack(cut: DataFrame, size: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``size``.

    Each sequence is filled from offset 0 without gaps.  ``cut`` is written out once.
    Pieces are numbered within their part of the table and length, so that no task
    sees all pieces of a common length; only the histogram reaches the driver.
    """
    cut = checkpointed(cut.withColumn("part", F.spark_partition_id()))
    counts = checkpointed(cut.groupBy("part", "length").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(histogram, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part", "length").orderBy(*order)) - 1
    numbered = cut.withColumn("nth", nth).join(starts, ["part", "length"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        x, j = length.to_numpy(), number.to_numpy()
        out = np.zeros((len(x), 2), np.int64)
        for value in np.unique(x):
            at = np.flatnonzero(x == value)
            table = places[int(value)]
            first, each, sequence, offset = table[np.searchsorted(table[:, 0], j[at], "right") - 1].T
            out[at, 0] = sequence + (j[at] - first) // each
            out[at, 1] = offset + (j[at] - first) % each * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return numbered.withColumn("place", place("length", F.col("nth") + F.col("before"))).select(
        *[c for c in cut.columns if c != "part"], "place.*")
