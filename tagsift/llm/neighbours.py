"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard gets a hierarchical navigable
small-world graph: every layer holds a sixteenth of the one below it, and each
vector links to near ones that lie in different directions.  The links are stored
as flat arrays, one row per vector.  A search starts at the top, walks to better
neighbours and keeps the best it has met; the shards' answers are then merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsift.llm.tables import checkpointed

SHARD_VECTORS = 4096
QUERY_BLOCK = 8192
LINKS = 32
UPPER_LINKS = 16
BEAM = 128
STRIDE = 4

_CHUNK = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _level(nodes: int) -> np.ndarray:
    """The top layer of each node: one in ``UPPER_LINKS`` goes a layer up, and so on."""
    draw = np.random.default_rng(11).random(nodes)
    return np.floor(-np.log(np.maximum(draw, 1e-12)) / np.log(UPPER_LINKS)).astype(int)


def _layer(x: np.ndarray, links: int) -> np.ndarray:
    """Links of each row of ``x``, which all have the same length, as an array padded with -1.

    Of the nearest rows, one is linked unless a row already linked is nearer to it.
    Links run both ways as far as there is room.
    """
    n = len(x)
    out = np.full((n, links), -1)
    if n < 2:
        return out
    k = min(n - 1, 2 * links)
    used = np.zeros(n, int)
    back = []
    for at in range(0, n, _CHUNK):
        own = np.arange(at, min(at + _CHUNK, n))
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -np.inf
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        worth = np.take_along_axis(near, top, 1)
        order = np.argsort(-worth, axis=1)
        top, worth = np.take_along_axis(top, order, 1), np.take_along_axis(worth, order, 1)
        between = np.einsum("bkd,bld->bkl", x[top], x[top])
        taken = np.zeros(top.shape, bool)
        for j in range(k):
            hidden = (taken & (between[:, j] > worth[:, j, None])).any(axis=1)
            taken[:, j] = ~hidden & (taken.sum(axis=1) < links // 2)
        row, column = np.nonzero(taken)
        slot = np.cumsum(taken, axis=1)[row, column] - 1
        out[own[row], slot] = top[row, column]
        used[own] = taken.sum(axis=1)
        back.append(np.column_stack([top[row, column], own[row], worth[row, column]]))
    # Backward links take the room that is left, nearest first.
    back = np.concatenate(back)
    back = back[np.lexsort((-back[:, 2], back[:, 0]))]
    to, other = back[:, 0].astype(int), back[:, 1].astype(int)
    first = np.searchsorted(to, np.arange(n))
    slot = used[to] + np.arange(len(to)) - first[to]
    fits = slot < links
    out[to[fits], slot[fits]] = other[fits]
    return out


def _lifted(x: np.ndarray) -> np.ndarray:
    """``x`` with a coordinate that makes all rows equally long, so that nearness is a metric."""
    squares = (x * x).sum(axis=1)
    return np.column_stack([x, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _build(shard: pa.Table) -> pa.Table:
    x = _lifted(_matrix(shard.column("vector")))
    level = _level(len(x))
    rows = [list(r) for r in _layer(x, LINKS)]
    for up in range(1, level.max(initial=0) + 1):
        members = np.flatnonzero(level >= up)
        found = _layer(x[members], UPPER_LINKS)
        for node, near in zip(members.tolist(), np.where(found >= 0, members[found], -1)):
            rows[node].extend(near)
    return (shard.append_column("node", pa.array(np.arange(len(x)), pa.int32()))
            .append_column("links", pa.array(rows, pa.list_(pa.int32()))))


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The best nodes that each query meets on its way through one layer, best first, padded with -1.

    All queries step together; those that have no fresh node left drop out, and a node costs an inner
    product only when a query first meets it.
    """
    out = np.full((len(queries), beam), -1)
    on = np.arange(len(queries))
    # For each query and node, the number of the link that first led there; the last column is for padding.
    met = np.zeros((len(queries), len(x) + 1), np.int32)
    met[on[:, None], start] = 1
    best = np.full((len(queries), beam), -1)
    best[:, :start.shape[1]] = start
    fresh = best >= 0
    worth = np.full(best.shape, -np.inf, np.float32)
    worth[:, :start.shape[1]] = np.where(start >= 0, np.einsum("bkd,bd->bk", x[start], queries), -np.inf)
    links_followed = 1
    while len(on):
        order = np.argsort(-worth, axis=1)[:, :beam]
        best, worth, fresh = (np.take_along_axis(v, order, 1) for v in (best, worth, fresh))
        going = fresh.any(axis=1)
        if not going.all():
            out[on[~going]] = best[~going]
            on, best, worth, fresh = on[going], best[going], worth[going], fresh[going]
        who, column = np.nonzero(fresh & (np.cumsum(fresh, axis=1) <= STRIDE))
        fresh[who, column] = False
        near = links[best[who, column]]
        who = np.repeat(who, near.shape[1])[near.ravel() >= 0]
        near = near[near >= 0]
        new = met[on[who], near] == 0
        who, near = who[new], near[new]
        number = np.arange(links_followed + 1, links_followed + 1 + len(near), dtype=np.int32)
        links_followed += len(near)
        met[on[who], near] = number
        new = met[on[who], near] == number
        who, near = who[new], near[new]
        value = np.einsum("kd,kd->k", x[near], queries[on[who]])
        better = value > worth[who, -1]
        who, near, value = who[better], near[better], value[better]
        # The newly met nodes of each query, side by side behind those that it holds.
        count = np.bincount(who, minlength=len(on))
        place = beam + np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
        room = ((0, 0), (0, count.max(initial=0)))
        best, worth, fresh = (np.pad(v, room, constant_values=c) for v, c in ((best, -1), (worth, -np.inf), (fresh, False)))
        best[who, place], worth[who, place], fresh[who, place] = near, value, True
    return out


_FOUND = "query_id long, vec_id long, score double"


def _search(index: pa.Table, queries: pa.Table, count: int, beam: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(index) or not len(queries):
        return schema.empty_table()
    index = index.sort_by("node")
    exact = _matrix(index.column("vector"))
    x = _lifted(exact)
    links = index.column("links").to_pylist()
    layers = [np.array([r[:LINKS] for r in links])]
    most = max(map(len, links))
    for up in range(1, (most - LINKS) // UPPER_LINKS + 1):
        a = LINKS + (up - 1) * UPPER_LINKS
        layers.append(np.array([r[a:a + UPPER_LINKS] if len(r) > a else [-1] * UPPER_LINKS for r in links]))
    top = [k for k, r in enumerate(links) if len(r) == most]
    ids = index.column("ids").to_pylist()
    mine, wanted = _matrix(queries.column("vector")), queries.column("query_id").to_pylist()
    out = []
    for at in range(0, len(mine), _CHUNK):
        q = mine[at:at + _CHUNK]
        flat = np.column_stack([q, np.zeros(len(q))]).astype(np.float32)
        best = np.tile(np.arange(len(x)) if len(x) <= beam else np.array(top[:beam]), (len(q), 1))
        for layer in layers[::-1]:
            best = _walk(x, layer, flat, best, beam)
        score = np.where(best >= 0, np.einsum("bkd,bd->bk", exact[best], q), -np.inf)
        order = np.argsort(-score, axis=1, kind="stable")
        for k, (nodes, row) in enumerate(zip(np.take_along_axis(best, order, 1).tolist(), order)):
            me, left = wanted[at + k], count
            last = None
            for node, j in zip(nodes, row.tolist()):
                value = float(score[k, j])
                if node < 0 or left <= 0 and value < last:
                    break
                others = [i for i in ids[node] if i != me][:count]
                out += [(me, i, value) for i in others]
                left -= len(others)
                last = value
    return pa.table(list(zip(*out)), schema=schema) if out else schema.empty_table()


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared."""
    v = vectors[f"`{vector}`"]
    return vectors.select(vectors[f"`{vec_id}`"].cast("long").alias("id"), v.cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(
            F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists("vector", lambda x: x != 0), F.lit(False)))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            beam: int = BEAM, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have the same columns.  The score is the inner product in double
    precision; ties go to the smaller id, and a row isn't its own neighbour.  Vectors that
    are null or zero, or hold a null or something not finite, take no part; nor do rows without an id.  Vectors of
    another length than the query's aren't compared with it.

    Equal vectors are one node that keeps its smallest ids, as many as an answer can
    hold, so that a vector shared by very many rows costs one row.
    """
    clean = usable(vectors, vec_id, vector).distinct()
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = checkpointed(clean.withColumn("nth", nth).where(F.col("nth") <= count + 1)
                         .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-nodes.count() // shard_vectors))
    index = checkpointed(
        nodes.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                     "ids", "vector")
        .groupBy("dim", "shard").applyInArrow(
            _build, "dim int, shard int, ids array<long>, vector array<double>, node int, links array<int>"))
    asked = checkpointed(usable(queries, vec_id, vector).dropDuplicates(["id"]))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.select(F.size("vector").alias("dim"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                         F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         F.col("id").alias("query_id"), "vector")
    keys = ["dim", "shard", "block"]
    search = partial(_search, count=count, beam=beam)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: search(a, b), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
