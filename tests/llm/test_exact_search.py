"""Exact search against scores in Python's whole numbers."""

import math
import random

from tagsift.llm.exact_search import top_scores

DICE = random.Random(4)


def brute_force(rows, asked, count):
    whole = {(i, tuple(math.floor(1024 * c) for c in v)) for i, v in rows if i is not None and v and all(
        c is not None and math.isfinite(c) for c in v)}
    asked = {i: min(v for j, v in whole if j == i) for i, _ in whole if i in asked}
    out = {}
    for i, q in asked.items():
        scores = ((j, sum(a * b for a, b in zip(v, q))) for j, v in whole if j != i and len(v) == len(q))
        within = ((j, max(min(s, 2**63 - 1), -2**63)) for j, s in scores)
        out[i] = sorted(within, key=lambda x: (-x[1], x[0]))[:count]
    return {i: found for i, found in out.items() if found}


def searched(frame, condition, **options):
    got = {}
    for r in top_scores(frame, frame.where(condition), **options).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert all([x[0] for x in sorted(g)] == list(range(1, len(g) + 1)) for g in got.values())
    return {i: [x[1:] for x in sorted(g)] for i, g in got.items()}


def test_equals_brute_force_with_a_vector_that_many_rows_share(spark):
    rows = [(k, [DICE.gauss(0, 1) for _ in range(7)]) for k in range(900)]
    rows = [(k, rows[0][1] if k % 3 == 0 else v) for k, v in rows]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute_force(rows, range(0, 900, 25), 10)
    assert searched(frame, "vec_id % 25 = 0", shard_vectors=200, query_block=10) == want
    assert searched(frame, "vec_id % 25 = 0") == want


def test_odd_vectors(spark):
    rows = [(0, [1., 0.]), (1, [1., 0.]), (1, [1., 0.]), (2, [-2., 1.]), (20, [0., 0.]), (40, None), (60, [1., None]), (80, [float("nan"), 1.]),
            (100, [1., 2., 3.]), (None, [1., 1.]), (3, []), (4, [5.]), (5, [7.]), (2, [3., 3.]), (6, [1e18, -1e18]), (7, [1e300, 1.])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, score string")
    assert searched(frame, "true", shard_vectors=3, count=3) == brute_force(rows, range(200), 3)
    assert top_scores(frame.limit(0), frame).count() == 0
    assert top_scores(frame, frame.limit(0)).count() == 0
