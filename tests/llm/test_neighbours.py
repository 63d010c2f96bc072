import numpy as np

from tagsift.llm.neighbours import nearest


def brute_force(rows, query, vector, count):
    scores = [(-float(np.dot(np.array(v, float), np.array(vector, float))), i) for i, v in rows if i != query]
    return [i for _, i in sorted(scores)[:count]]


def test_recall_with_a_vector_that_many_rows_share(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 16)).astype(np.float32)
    x[500:1500] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(frame, frame.where("vec_id % 50 = 0"), shard_vectors=700).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert all(sorted(g) == list(range(1, 21)) for g in got.values()) and len(got) == 60
    hits = [len(set(g.values()) & set(brute_force(rows, q, x[q].tolist(), 20))) / 20 for q, g in got.items()]
    assert np.mean(hits) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1., 0.]), (1, [1., 0.]), (2, [2., 1.]), (20, [0., 0.]), (40, None), (60, [1., None]), (80, [float("nan"), 1.]),
            (100, [1., 2., 3.]), (None, [1., 1.]), (2, [2., 1.])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(frame, frame.where("vec_id % 20 = 0")).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert nearest(frame.limit(0), frame).count() == 0
