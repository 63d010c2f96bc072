"""Removing byte strings that occur more than once in a corpus.

Every string of ``SIZE`` bytes that starts at two places is removed at both.  No
task can hold the suffix array of a corpus, so the work is dealt out by content:

1. In each window of ``SIZE`` bytes the 64-byte gram with the smallest hash is its
   anchor.  Equal windows have equal anchors.  Neighbouring windows mostly share one,
   so a document becomes about one *stretch* per 70 bytes.
2. Stretches whose anchor occurs once hold nothing repeated and go no further.
   Of those that are equal byte for byte, one goes on with the number of copies.
3. What is left is dealt out by anchor, and each task sorts the suffixes of its
   stretches; neighbours in that order that share ``SIZE`` bytes are repeated.
4. The verdict on each stretch goes back to all its copies, and their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.suffixes import repeated_starts
from tagsift.llm.tables import checkpointed

SIZE = 200
GRAM = 64

# Bytes that are hashed, or sorted, at a time.
BATCH_BYTES = 1 << 20

# Bytes of stretches with one anchor that a task sorts together; beyond it they are compared by digest.
GROUP_BYTES = 1 << 24

_POSITION_BITS = 22
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the byte values, powers of the base, and of its inverse modulo 2 ** 64."""
    n = 2 * BATCH_BYTES + 2 * SIZE + 2
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)
    powers = [np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return values, *powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours: one pass forwards and one back over blocks of that width."""
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches_of(parts: list[bytes], size: int = SIZE, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Part number, start, number of windows, anchor hash and content hash of each stretch in ``parts``."""
    lengths = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    n = len(data)
    if n < size:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    values, powers, inverse = _hash_tables()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:n])])
    grams = _mixed((sums[gram:] - sums[:-gram]) * inverse[:n - gram + 1])
    position = np.uint64((1 << _POSITION_BITS) - 1)
    # Of equal hashes the first position is the smallest.
    lowest = _sliding_min((grams & ~position) | np.arange(len(grams), dtype=np.uint64), size - gram + 1) & position
    ends = np.cumsum(lengths)
    starts = np.flatnonzero(np.arange(n - size + 1) + size <= np.repeat(ends, lengths)[:n - size + 1])
    anchor = lowest[starts].astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(new, append=len(starts))
    first = starts[new]
    last = first + count - 1 + size
    content = _mixed((sums[last] - sums[first]) * inverse[first])
    part = np.searchsorted(ends, first, "right")
    return part, first - (ends - lengths)[part], count, grams[anchor[new]].view(np.int64), content.view(np.int64)


def _in_parts(texts: list[bytes], size: int) -> Iterator[tuple[int, int, bytes]]:
    """Row number, offset and bytes; long texts in overlapping parts, so that no window is lost."""
    for k, t in enumerate(texts):
        for at in range(0, max(len(t) - size + 1, 0), BATCH_BYTES):
            yield k, at, t[at:at + BATCH_BYTES + size - 1]


def _stretches(batches: Iterator[pa.RecordBatch], size: int, gram: int) -> Iterator[pa.RecordBatch]:
    def out(held: list[tuple[int, int, bytes]], keys: np.ndarray) -> pa.RecordBatch:
        part, at, count, anchor, content = stretches_of([p for _, _, p in held], size, gram)
        row, offset = np.array([h[0] for h in held]), np.array([h[1] for h in held])
        return pa.record_batch([pa.array(x) for x in (
            anchor, content, keys[row[part]], at + offset[part], count.astype(np.int32))],
            names=["anchor", "content", "key", "at", "count"])

    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first in range(0, batch.num_rows, 1000):
            held, held_bytes = [], 0
            for part in _in_parts(batch.column("text").slice(first, 1000).to_pylist(), size):
                held.append(part)
                held_bytes += len(part[2])
                if held_bytes >= BATCH_BYTES:
                    yield out(held, keys[first:])
                    held, held_bytes = [], 0
            if held:
                yield out(held, keys[first:])


_VERDICT = "anchor long, content long, first int, last int, digest binary"


def _judge(batches: Iterator[pa.RecordBatch], size: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of stretches that arrive sorted by anchor.

    Anchors are taken together until there is enough to sort.  One with more than
    ``limit`` bytes of different stretches comes out as digests of its windows.
    """
    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, types, strict=True)],
                               names=["anchor", "content", "first", "last", "digest"])

    def sort(group: list[dict]) -> pa.RecordBatch:
        begins = np.cumsum([0, *(len(g["bytes"]) for g in group)])
        counts = np.array([g["count"] for g in group])
        starts = np.concatenate([b + np.arange(c) for b, c in zip(begins, counts)])
        again = repeated_starts(b"".join(g["bytes"] for g in group), starts, size)
        owner = np.searchsorted(begins, again, "right") - 1
        cut = np.flatnonzero((np.diff(again) != 1) | (np.diff(owner) != 0)) + 1
        found = [(group[o[0]], int(x[0] - begins[o[0]]), int(x[-1] - begins[o[0]]))
                 for x, o in zip(np.split(again, cut), np.split(owner, cut)) if len(x)]
        found = [(g["anchor"], g["content"], a, b, None) for g, a, b in found if g["copies"] == 1]
        return rows(found + [(g["anchor"], g["content"], 0, g["count"] - 1, None) for g in group if g["copies"] > 1])

    def digests(g: dict) -> pa.RecordBatch:
        return rows([(g["anchor"], g["content"], i, i, hashlib.blake2b(g["bytes"][i:i + size], digest_size=16).digest())
                     for i in range(g["count"]) for _ in range(min(g["copies"], 2))])

    held: list[dict] = []  # whole anchors, then the current one from ``begin`` on
    begin = held_bytes = begin_bytes = 0
    full = None
    for batch in batches:
        for x in batch.to_pylist():
            if held and x["anchor"] != held[-1]["anchor"]:
                if held_bytes >= BATCH_BYTES:
                    yield sort(held)
                    held, held_bytes = [], 0
                begin, begin_bytes = len(held), held_bytes
            if x["anchor"] == full:
                yield digests(x)
                continue
            held.append(x)
            held_bytes += len(x["bytes"])
            if held_bytes - begin_bytes > limit:
                full = x["anchor"]
                for g in held[begin:]:
                    yield digests(g)
                del held[begin:]
                held_bytes = begin_bytes
    if held:
        yield sort(held)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            text, wanted = batch.column("text")[k].as_py(), batch.column("wanted")[k].as_py()
            yield pa.RecordBatch.from_pylist([
                {"anchor": w["anchor"], "content": w["content"], "copies": w["copies"], "count": w["count"],
                 "bytes": text[w["at"]:w["at"] + w["count"] - 1 + size]} for w in wanted],
                pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()),
                           ("count", pa.int32()), ("bytes", pa.binary())]))


def repeated_spans(texts: DataFrame, size: int = SIZE, gram: int = GRAM, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``key`` and ``spans`` (first byte, byte after the last) of the texts that hold anything repeated.

    ``texts`` has a ``key`` and ``text`` as bytes; rows with the same key have the same text.
    Spans may overlap.
    """
    found = texts.where(F.octet_length("text") >= size).mapInArrow(
        partial(_stretches, size=size, gram=gram), "anchor long, content long, key long, at long, count int")
    # Written out, so that the join has plain shuffles on both sides and Spark can split a frequent anchor.
    twice = checkpointed(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    live = checkpointed(found.join(twice, "anchor", "left_semi"))
    distinct = live.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "at", "count")).alias("one"))
    wanted = distinct.groupBy("one.key").agg(F.collect_list(
        F.struct("anchor", "content", "copies", F.col("one.at").alias("at"), F.col("one.count").alias("count"))).alias("wanted"))
    pieces = texts.join(wanted, "key").select("text", "wanted").mapInArrow(
        partial(_slices, size=size), "anchor long, content long, copies long, count int, bytes binary")
    judged = checkpointed(pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_judge, size=size, limit=group_bytes), _VERDICT))
    crowded = judged.where("digest is not null")
    again = crowded.groupBy("anchor", "digest").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    verdict = judged.where("digest is null").drop("digest").union(
        crowded.join(again, ["anchor", "digest"]).select("anchor", "content", "first", "last"))
    # Written out like ``live``, so that Spark can split content with very many copies.
    ranges = checkpointed(verdict.groupBy("anchor", "content").agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    return (live.join(ranges, ["anchor", "content"])
            .select("key", F.transform("ranges", lambda r: F.struct(
                (F.col("at") + r["first"]).alias("first"), (F.col("at") + r["last"] + size).alias("last"))).alias("spans"))
            .groupBy("key").agg(F.flatten(F.collect_set("spans")).alias("spans")))


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, spans, strict=True):
        merged: list[list[int]] = []
        for a, b in sorted((s["first"], s["last"]) for s in (found if found is not None else ())):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        edges = [0, *(x for m in merged for x in m), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        out.append((kept, [{"first": a, "last": b} for a, b in merged]))
    return pd.DataFrame(out, columns=["kept", "removed"])


def _readable(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = _without(texts, spans)
    return out.assign(kept=[k.decode("utf-8", "ignore") for k in out["kept"]])


def without_repeats(docs: DataFrame, text: str = "text", size: int = SIZE, gram: int = GRAM,
                    group_bytes: int = GROUP_BYTES, readable: bool = False) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, its ``kept`` bytes and the spans ``removed`` (sorted, not touching).

    With ``readable``, ``kept`` is a string, without the rest of characters that were cut in part.

    Texts are taken as UTF-8 bytes, null as empty.  Strings are judged on the input and
    never across documents; a string that repeats within one document counts too.  Rows
    that are equal are different documents and lose all they share.
    """
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text]).alias("row"),
                         F.coalesce(docs[f"`{text}`"], F.lit("")).cast("binary").alias("text"))
    keyed = source.select(F.xxhash64("text", "row").alias("key"), "text", "row")
    spans = repeated_spans(keyed.select("key", "text"), size, gram, group_bytes)
    cut = F.pandas_udf(*((_readable, "kept string, removed array<struct<first:long,last:long>>") if readable else
                         (_without, "kept binary, removed array<struct<first:long,last:long>>")))
    return keyed.join(spans, "key", "left").select("row", "text", cut("text", "spans").alias("x")).select(
        "row", "text", "x.*")
