"""Choosing documents that read like a target collection, by importance resampling.

Words and word pairs are hashed to buckets.  Two bags of buckets are counted, one over the target documents and one
over all documents; a document's importance is the ratio of its probabilities
under the two.  Adding Gumbel noise to the logarithm and taking the largest draws
documents in proportion to their importance, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed

BUCKETS = 10_000

# Target documents that the target's bag is counted over, at most.
TARGET_DOCS = 50_000

# Rows that are sorted to find the last one drawn.
NEAR_ROWS = 10_000


def buckets_of(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each word and of each pair of neighbouring words."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]) >> np.uint64(20)
    return (np.concatenate([h, pairs]) % np.uint64(buckets)).astype(np.int64)


def log_ratio(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket the logarithm of target over raw probability, from all of ``docs`` (``text``, ``target``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"], strict=True):
                found = np.bincount(buckets_of(text, buckets), minlength=buckets)
                sums[0] += found
                if target:
                    sums[1] += found
        yield pd.DataFrame({"bucket": np.arange(buckets), "raw": sums[0], "target": sums[1]})

    rows = docs.mapInPandas(count, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    raw, target = np.ones(buckets), np.ones(buckets)
    for r in rows:
        raw[r["bucket"]] += r["raw"]
        target[r["bucket"]] += r["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def _last_drawn(keys: DataFrame, count: int) -> tuple[float, int]:
    """The ``count``-th largest (key, dice), by narrowing the range of keys."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        inside = keys.where(F.col("key").between(low, high))
        step = (high - low) / 1000
        n = inside.count()
        if n <= NEAR_ROWS or step <= abs(high) * 1e-13:
            last = inside.orderBy(F.desc("key"), F.desc("dice")).limit(count - above).agg(F.min(F.struct("key", "dice")).alias("x")).first()
            return last["x"]["key"], last["x"]["dice"]
        bins = dict(inside.groupBy(F.floor((F.col("key") - low) / step).alias("bin")).count().collect())
        for b in sorted(bins, reverse=True):
            if above + bins[b] >= count:
                low, high = max(low, low + (b - 1e-6) * step), min(high, low + (b + 1 + 1e-6) * step)
                above = keys.where(F.col("key") > high).count()
                break
            above += bins[b]


def resampled(docs: DataFrame, target: DataFrame, share: float = 0.5, seed: int = 0, doc_id: str = "doc_id",
              text: str = "text", buckets: int = BUCKETS, target_docs: int = TARGET_DOCS) -> DataFrame:
    """``doc_id``, ``log_weight`` (importance) and ``chosen`` of every document; ``share`` of them are chosen.

    ``target`` holds the ids of the target documents in a column named ``doc_id``.  The target's bag is counted over
    ``target_docs`` of them at most, chosen by a hash of the id; the raw one always over all documents.  Texts without
    words, null ones too, have weight 0.  Each row is drawn on its own, with noise that depends on its id,
    its text and ``seed`` alone; equal rows stand or fall together, and the number chosen can exceed the share by them.
    """
    own = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"))
    # The ids are few and written out, so that Spark sees their size and sends them to the texts, not the texts to them.
    ids = target.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    sample = checkpointed(ids.limit(target_docs).withColumn("target", F.lit(True)))
    marked = own.join(sample, "doc_id", "left")
    ratio = log_ratio(marked.select("text", F.coalesce("target", F.lit(False)).alias("target")), buckets)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(ratio[buckets_of(t, buckets)].sum()) for t in texts], dtype="float64")

    dice = F.xxhash64("doc_id", "text", F.lit(seed))
    uniform = (F.pmod(dice, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = checkpointed(own.select("doc_id", F.pandas_udf(weigh, "double")("text").alias("log_weight"), dice.alias("dice"),
                                   (-F.log(-F.log(uniform))).alias("gumbel"))
                        .withColumn("key", F.col("log_weight") + F.col("gumbel")))
    count = round(share * keys.count())
    if not count:
        return keys.select("doc_id", "log_weight", F.lit(False).alias("chosen"))
    key, last = _last_drawn(keys, count)
    chosen = (F.col("key") > key) | ((F.col("key") == key) & (F.col("dice") >= last))
    return keys.select("doc_id", "log_weight", chosen.alias("chosen"))
