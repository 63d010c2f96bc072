"""Suggested tags and the removal of deleted questions against plain-Python restatements."""

import json
import math
import os
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tagsift.operators.store import QuestionStore
from tagsift.operators.tagging import nearest_tags
from tagsift.plans import store_jobs
from tests import brute_force as bf

DICE = random.Random(5)


def plain_suggestions(rows, k=5):
    own = {q: {t for t in tags or [] if t is not None} for q, _, tags in rows}
    tf = {q: Counter(w for w in stems or [] if w) for q, stems, _ in rows}
    n = sum(1 for q in own if own[q])
    df = Counter(w for q in own if own[q] for w in tf[q])
    vector = {q: {w: c * math.log(n / df[w]) for w, c in tf[q].items() if df[w] >= 2} for q in own}
    members = defaultdict(list)
    for q, tags in own.items():
        for t in tags:
            members[t].append(q)
    centroid = {}
    for t, qs in members.items():
        total = Counter()
        for q in qs:
            total.update(vector[q])
        centroid[t] = {w: x / len(qs) for w, x in total.items()}
    want = {}
    for q, v in vector.items():
        far = {t: math.sqrt(sum((v.get(w, 0) - c.get(w, 0)) ** 2 for w in v.keys() | c.keys())) for t, c in centroid.items() if t not in own[q]}
        for rank, t in enumerate(sorted(far, key=lambda t: (round(far[t], 6), t))[:k], 1):
            want[q, rank] = (t, pytest.approx(far[t], abs=1e-5))
    return want


# Made-up questions: "twin" and "Twin" always come together, and some questions have no word, no tag or a null one.
QUESTIONS = [(q, DICE.choices([f"w{i}" for i in range(40)] + ["", "of"], k=DICE.randint(0, 9)), DICE.sample([f"t{i}" for i in range(12)], DICE.randint(0, 3)))
             for q in range(80)] + [(90, ["w1", "w2"], ["twin", "Twin", "twin"]), (91, [], ["twin", None, "Twin"]), (92, None, None), (93, ["rare"], [None]),
                                    (94, ["w3"], ["", "t1"])]


@pytest.mark.parametrize("rows", [QUESTIONS, QUESTIONS[-5:], [(1, ["a"], None)], []])
def test_nearest_tags(spark, rows):
    got = nearest_tags(spark.createDataFrame(rows, "question_id bigint, stems array<string>, tags array<string>")).collect()
    assert {(r.question_id, r["rank"]): (r.tag, r.distance) for r in got} == plain_suggestions(rows)
    assert len(got) == len({(r.question_id, r["rank"]) for r in got})


def test_products_of_questions_and_tags_are_not_shuffled(spark, monkeypatch):
    rows = spark.createDataFrame(QUESTIONS, "question_id bigint, stems array<string>, tags array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = nearest_tags(rows)._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr("tagsift.operators.tagging.PART_ROWS", 100)
        got = nearest_tags(rows).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [word" not in plan and "hashpartitioning(question_id#" in plan
    assert not any("hashpartitioning(question_id" in line and "tag#" in line for line in plan.splitlines())
    assert {(r.question_id, r["rank"]): (r.tag, r.distance) for r in got} == plain_suggestions(QUESTIONS)


def test_deleted_questions_leave_the_store(spark, tmp_path):
    # Made-up pages: an empty response means that the question asked for is gone.
    item = lambda q: json.dumps({"items": [{"question_id": q}]})
    none = '{"items": []}'
    pages = [(1, 1, 1, item(1)), (2, 1, 2, none), (2, 1, 2, none),  # deleted
             (3, 2, 2, none), (4, 2, 1, item(2)), (5, 9, 2, item(2)),  # there at the same time, on another id's page
             (6, 3, 1, none),  # never seen
             (7, 4, 1, item(4)), (8, 4, 2, "{}"), (9, 4, 3, "[")]  # errors say nothing
    rows = [(k, asked, datetime(2026, 5, day), payload) for k, asked, day, payload in pages]
    stored = [(1, ["a", "b"], ["t"], 0), (1, ["a"], [], None), (2, ["a", "a", ""], ["t"], 1), (2, ["a", "a", ""], ["t"], 1), (3, ["c"], [], 1),
              (4, ["b"], [], 0), (5, [], [], None)]
    store = QuestionStore(spark, str(tmp_path / "s")).create({"questions": spark.createDataFrame(stored, "id bigint, body array<string>, tags array<string>, label int")})
    for _ in range(2):
        got = store_jobs.remove_deleted(store, spark.createDataFrame(rows, "page_id bigint, requested_id bigint, fetched_at timestamp, payload string"))
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [r for r in stored if r[0] not in (1, 3)]))
        assert dict(map(tuple, store.read("dictionary").collect())) == {"a": 2, "b": 1}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_deleted_questions_of_the_tables(spark, data_dir, workdir, name):
    folder = os.path.join(data_dir, name)
    pages, stored = ([r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("question_pages", "question_store"))
    seen, gone = {}, {}
    for p in pages:
        for i in bf.parse_items([p]):
            seen[i["question_id"]] = max(p["fetched_at"], seen.get(i["question_id"], p["fetched_at"]))
        try:
            empty = json.loads(p["payload"]).get("items") == []
        except (ValueError, AttributeError):
            empty = False
        if empty:
            gone[p["requested_id"]] = max(p["fetched_at"], gone.get(p["requested_id"], p["fetched_at"]))
    deleted = {q for q, t in gone.items() if q not in seen or t > seen[q]}
    got = store_jobs.remove_deleted_questions(spark, folder).collect()
    want = [(r["id"], r["body"], r["tags"], r["label"]) for r in stored if r["id"] not in deleted]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
