"""Exact top-k search by inner product, with a uniform threshold in three phases.

The components of a vector are cut into slices, and each slice gives a list of local scores whose sum is the
score.  First every shard hands in its rows with the best local scores; the k-th best whole score among
them is a safe cutoff, as k rows reach it.  Then the cutoff goes back to the shards.  A row can only reach it if
one of its local scores reaches an equal share of it, so all other rows are left out.  The scores of
the rest are worked out exactly, in whole numbers, and the best ones are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed, finite

SLICES = 2
SHARD_VECTORS = 16_384
QUERY_BLOCK = 8192

_CHUNK = 128
_LONG = np.iinfo(np.int64)
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _whole(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down; whole numbers, kept as doubles."""
    flat = column.combine_chunks()
    return np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(len(flat), -1)


def _exact(x: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers, without rounding; cut to the range of a long."""
    if largest < 2 ** 53:  # doubles hold all sums
        return (x @ query).astype(np.int64)
    whole = [int(v) for v in np.clip(query, -1e300, 1e300)]
    sums = [sum(int(a) * b for a, b in zip(np.clip(row, -1e300, 1e300), whole)) for row in x]
    return np.array([min(max(s, _LONG.min), _LONG.max) for s in sums], np.int64)


def _shard(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; a repeated row counts once."""
    ids, x = table.column("id").to_numpy(), _whole(table.column("vector"), scale)
    again = len(np.unique(ids)) < len(ids)
    order = np.lexsort((*x.T, ids)) if again else np.argsort(ids)
    ids, x = ids[order], x[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (x[1:] != x[:-1]).any(axis=1)
    return ids[new], x[new]


def _search(rows: pa.Table, queries: pa.Table, count: int, scale: int, cutoffs: bool) -> pa.Table:
    """The best rows of one shard for one block of queries.

    Without ``cutoffs`` only rows at the top of a local list are looked at,
    otherwise all that can reach the query's cutoff.
    """
    if not len(rows) or not len(queries):
        return _FOUND.empty_table()
    (ids, x), wanted = _shard(rows, scale), queries.column("id").to_numpy()
    asked = _whole(queries.column("vector"), scale)
    bounds = queries.column("cutoff").to_pylist() if cutoffs else [None] * len(wanted)
    edges = np.linspace(0, x.shape[1], min(SLICES, x.shape[1]) + 1).astype(int)
    top = abs(x).max(initial=0)
    top_k = min(count + 1, len(ids))  # the query's own row may be among them
    out = []
    for at in range(0, len(wanted), _CHUNK):
        block = asked[at:at + _CHUNK]
        with np.errstate(over="ignore", invalid="ignore"):
            local = np.nan_to_num(np.stack([block[:, a:b] @ x[:, a:b].T for a, b in zip(edges, edges[1:])]))
        for k, (query, bound) in enumerate(zip(block, bounds[at:at + _CHUNK])):
            largest = float(top) * float(abs(query).max()) * len(query)
            if cutoffs and bound is not None:
                share = bound / (len(edges) - 1) - largest * len(query) * 2 ** -52  # less what rounding may have taken
                rows_left = np.flatnonzero((local[:, k] >= share).any(axis=0))
            elif cutoffs:
                rows_left = np.arange(len(ids))
            else:
                rows_left = np.unique(np.argpartition(-local[:, k], top_k - 1, axis=1)[:, :top_k])
            rows_left = rows_left[ids[rows_left] != wanted[at + k]]
            score = _exact(x[rows_left], query, largest)
            if len(score) > count:  # ties with the last one stay until they are sorted
                near = score >= np.partition(score, -count)[-count]
                rows_left, score = rows_left[near], score[near]
            best = np.argsort(~score, kind="stable")[:count]
            out.append((np.full(len(best), wanted[at + k]), ids[rows_left[best]], score[best]))
    return pa.table([np.concatenate(c) for c in zip(*out)], schema=_FOUND)


def top_scores(vectors: DataFrame, queries: DataFrame, count: int = 10, scale: int = 1024, vec_id: str = "vec_id",
               vector: str = "embedding", shard_vectors: int = SHARD_VECTORS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``count`` best of ``vectors`` for each of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have the same columns.  Components are multiplied by ``scale`` and rounded down, and the score is
    the inner product of these whole numbers, cut to the range of a long.  Ties go to the smaller id.  Rows with the query's id aren't compared with it;
    a query without ``count`` others gets all of them.  Vectors that are null or empty, or hold a null or something not finite, take no part,
    nor do rows without an id, and vectors of another length than the query's.  Repeated rows count once; an id that
    asks with several vectors asks with the smallest.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = df[f"`{vector}`"]
        return df.select(df[f"`{vec_id}`"].cast("long").alias("id"), v.alias("vector")).where(F.col("id").isNotNull() & finite(v) & (F.size(v) > 0))

    rows = usable(vectors)
    asked = checkpointed(usable(queries).groupBy("id").agg(F.min("vector").alias("vector")))
    shards, blocks = max(1, -(-rows.count() // shard_vectors)), max(1, -(-asked.count() // query_block))
    keys = ["dim", "shard", "block"]
    # Every shard meets every block of queries, one pair of them per group.
    left = rows.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector").groupBy(*keys)

    def search(some: DataFrame, cutoffs: bool) -> DataFrame:
        right = some.select(F.size("vector").alias("dim"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                            F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), *some.columns)
        return left.cogroup(right.groupBy(*keys)).applyInArrow(
            lambda a, b: _search(a, b, count, scale, cutoffs), "query_id long, vec_id long, score long")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    cutoff = search(asked, False).withColumn("rank", rank).where(F.col("rank") == count).select(
        F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    found = search(checkpointed(asked.join(cutoff, "id", "left")), True)
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
