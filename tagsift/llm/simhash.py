"""Near-duplicate documents by SimHash fingerprints, found with covering hash tables.

A fingerprint has 64 bits; texts that share most of their shingles differ in few
of them.  To find all pairs within ``RADIUS`` bits without comparing all pairs,
the fingerprints go into 31 tables, each of which looks at 32 of the bits.  The
masks are the non-zero words of a linear code: bit i belongs to mask v if ``i & v``
(five bits each) has odd parity.  Whatever four bits a pair differs in, some mask
avoids all of them, so the pair meets in that table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.llm.components import components
from tagsift.llm.tables import checkpointed

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BITS = 64

# Fingerprints of one bucket that are compared directly; fuller buckets take the way of _crowded_links.
BUCKET_LIMIT = 4096

_UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` bit masks, as signed 64-bit numbers."""
    size = 1 << (radius + 1)
    return [_signed(sum(1 << i for i in range(BITS) if ((i % size) & v).bit_count() % 2)) for v in range(1, size)]


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed number; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k] + 1)).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[k - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint_of`."""
    one = partial(fingerprint_of, shingle_words=shingle_words)

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="int64")

    return of_batches(text)


def _stars(fingerprints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each member of a bucket to the first member of its component inside the bucket."""
    left = np.arange(len(ids))
    fingerprints = np.ascontiguousarray(fingerprints).view(np.uint64)  # bits of a negative number count as those of its absolute value
    a, b = [], []
    while len(left) > 1:
        first, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for x in fingerprints[frontier]:
                near |= np.bitwise_count(fingerprints[left] ^ x) <= radius
            frontier, left = left[near], left[~near]
            a.append(ids[frontier])
            b.append(np.full(len(frontier), ids[first]))
    return (np.concatenate(a), np.concatenate(b)) if a else (ids[:0], ids[:0])


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets whose rows follow one another.

    Holds one bucket at most, up to ``limit`` rows of it.  The rows of a fuller
    bucket come out with a null ``b`` instead.
    """
    def out(a: np.ndarray, b: np.ndarray | None, fp: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b), pa.array(fp)],
                               names=["a", "b", "fp"])

    held = np.empty((0, 4), np.int64)
    full = None
    for batch in batches:
        rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
                                for c in ("mask", "key", "fp", "id")])
        rows = np.concatenate([held, rows])
        cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        edges = np.concatenate(([0], cuts, [len(rows)]))
        sizes = np.diff(edges)
        for k in np.flatnonzero(sizes > 1):
            group = rows[edges[k]:edges[k + 1]]
            last = k == len(sizes) - 1
            if len(group) > limit or full == tuple(group[0, :2]):
                full = tuple(group[0, :2])
                yield out(group[:, 3], None, group[:, 2])
                if last:  # one row stays, to tell the bucket's next rows
                    edges[k] = edges[k + 1] - 1
            elif not last:
                a, b = _stars(group[:, 2], group[:, 3], radius)
                yield out(a, b, np.zeros(len(a), np.int64))
        held = rows[edges[-2]:]
    if len(held) > 1:
        a, b = _stars(held[:, 2], held[:, 3], radius)
        yield out(a, b, np.zeros(len(a), np.int64))


def _crowded_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links among the fingerprints of overfull buckets, without comparing pairs.

    For an even ``radius``, two fingerprints differ in at most that many bits exactly
    if some point lies within half of it of both.  Each fingerprint names all such points; those that
    name the same one are linked to the smallest of them.  A point has a fixed
    number of neighbours, so no group is larger than that.
    """
    half = radius // 2
    flips = [_signed(sum(1 << i for i in c)) for n in range(half + 1) for c in combinations(range(BITS), n)]
    points = crowded.select("id", F.explode(F.array(*[F.lit(x) for x in flips])).alias("flip"), "fp")
    return (points.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("id").alias("ids"))
            .where(F.size("ids") > 1)
            .select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a <> b").distinct())


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect the same ids as all pairs of ``distinct`` within ``radius`` bits would.

    ``distinct`` has one row ``(id, fp)`` per fingerprint.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                      for k, m in enumerate(covering_masks(radius))])
    tables = distinct.select(F.explode(masks).alias("t"), "fp", "id").select("t.mask", "t.key", "fp", "id")
    sorted_tables = tables.repartition("mask", "key").sortWithinPartitions("mask", "key")
    found = checkpointed(sorted_tables.mapInArrow(
        partial(_bucket_links, radius=radius, limit=bucket_limit), "a long, b long, fp long"))
    links = found.where("b is not null").select("a", "b")
    crowded = found.where("b is null").select(F.col("a").alias("id"), "fp").distinct()
    return links if crowded.isEmpty() else links.union(_crowded_links(crowded, radius))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    The component is the smallest id reachable over links of ``radius`` bits or
    fewer.  Texts without words (null ones too) have fingerprint zero and link like
    any other.  Rows that repeat an id are one document.  A row without an id has no component
    and connects nothing.  Equal fingerprints are merged before any comparison, so a
    large group of copies costs one row.
    """
    prints = checkpointed(docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"),
                                      fingerprint(docs[f"`{text}`"], shingle_words).alias("fp")))
    distinct = checkpointed(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id")))
    # An id whose rows have different texts connects their fingerprints.
    repeated = (prints.groupBy("doc_id").agg(F.min("fp").alias("x"), F.max("fp").alias("y")).where("x <> y and doc_id is not null")
                .select("doc_id"))
    same_id = (prints.join(repeated, "doc_id").join(distinct, "fp").select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    linked = components(fingerprint_links(distinct, radius).union(same_id))
    named = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))
