"""Fetch backlog, suspect labels and the monthly backtest against plain-Python restatements."""

import json
import os
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tagsift.operators.features import term_frequency
from tagsift.operators.stopwords import default_stop_words
from tagsift.operators.versions import latest_versions
from tagsift.plans import curation_jobs
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    tables = {n: [r.asDict() for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()]
              for n in ("question_pages", "label_requests", "stop_list", "feed_polls")}
    words = {r[0] for r in default_stop_words(spark).collect()} | {r["stopword"] for r in tables["stop_list"]}
    return folder, tables, words


def _requests(tables):
    return {r["request_id"]: r for r in tables["label_requests"] if r["label"] in (0, 1)}.values()


def _score(train, test):
    """id -> predicted label, by a model of ``train``."""
    centroids, idf, _ = bf.fit(train)
    return {q: bf.predict(bf.distances(stems, centroids, idf)) for q, (stems, _) in test.items()}


def _labelled(corpus):
    return {q: (v["stems"], v["label"]) for q, v in corpus.items() if v["label"] is not None}


def test_fetch_backlog(spark, case):
    folder, tables, _ = case
    polls, active = {}, {}
    for p in tables["feed_polls"]:
        try:
            items = json.loads(p["payload"])["items"]
        except (ValueError, KeyError, TypeError):
            continue
        for i in items or []:
            if i.get("question_id") is not None:
                polls.setdefault(i["question_id"], set()).add(p["poll_id"])
                if i.get("last_activity_date") is not None:
                    active[i["question_id"]] = max(active.get(i["question_id"], 0), i["last_activity_date"])
    fetched = {}
    for i in bf.parse_items(tables["question_pages"]):
        fetched[i["question_id"]] = max(fetched.get(i["question_id"], i["fetched_at"]), i["fetched_at"])
    asked = {r["question_id"] for r in _requests(tables)}
    at = {q: datetime.fromtimestamp(s, UTC).replace(tzinfo=None) for q, s in active.items()}
    want = {(q, fetched.get(q), at.get(q), len(polls.get(q, ())), q in asked) for q in asked | set(polls)
            if q not in fetched or q in at and fetched[q] < at[q]}
    # Times as UTC text, since collected timestamps follow the machine's time zone.
    shown = curation_jobs.fetch_backlog(spark, folder).selectExpr(
        "question_id", "string(last_fetched_at)", "string(last_active_at)", "polls", "label_requested").collect()
    moment = lambda s: None if s is None else datetime.fromisoformat(s)
    got = [(q, moment(f), moment(a), n, y) for q, f, a, n, y in shown]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_suspect_labels(spark, case):
    folder, tables, words = case
    rows = _labelled(bf.corpus(tables["question_pages"], tables["label_requests"], words, ()))
    asked = Counter((r["question_id"], r["label"]) for r in _requests(tables))
    want = set()
    for k in range(5):
        fold = {q: v for q, v in rows.items() if q % 5 == k}
        for q, label in _score({q: v for q, v in rows.items() if q % 5 != k}, fold).items():
            if label is not None and label != rows[q][1]:
                want.add((q, rows[q][1], label, asked[q, label]))
    got = curation_jobs.suspect_labels(spark, folder).collect()
    assert {(r.question_id, r.label, r.prediction, r.requests_for_prediction) for r in got} == want


def test_suspect_labels_counts_the_training_words_once(spark, data_dir, monkeypatch):
    trained = []

    def counted(*args, carry=None, **options):
        trained.extend([carry] if carry else [])
        return term_frequency(*args, carry=carry, **options)

    monkeypatch.setattr("tagsift.operators.rocchio.term_frequency", counted)
    curation_jobs.suspect_labels(spark, os.path.join(data_dir, "sf0.001"))
    assert len(trained) == 1


def test_backtest_by_month(spark, case):
    folder, tables, words = case
    pages, requests = tables["question_pages"], tables["label_requests"]
    words = words | {t for i in bf.parse_items(pages) for t in i["tags"]}
    first = {}
    for r in _requests(tables):
        first[r["question_id"]] = min(first.get(r["question_id"], r["requested_at"]), r["requested_at"])

    def as_of(t):
        return _labelled(bf.corpus([p for p in pages if p["fetched_at"] < t], [r for r in requests if r["requested_at"] < t],
                                   words, ()))

    want = set()
    for year, month in {(t.year, t.month) for t in first.values()}:
        start, end = datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        train = as_of(start)
        test = {q: v for q, v in as_of(end).items() if start <= first[q] < end}
        if train and test:
            usual = max(Counter(v[1] for v in train.values()).items(), key=lambda c: (c[1], c[0]))[0]
            found = _score(train, test)
            want.add((start.date(), len(train), len(test), sum(found[q] == v[1] for q, v in test.items()),
                      sum(v[1] == usual for v in test.values())))
    got = curation_jobs.backtest_by_month(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_backtest_sorts_out_versions_of_requested_questions_only(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    found = []
    monkeypatch.setattr(curation_jobs, "latest_versions", lambda items, keys: found.append(
        {r[0] for r in items.select("question_id").distinct().collect()}) or latest_versions(items, keys))
    curation_jobs.backtest_by_month(spark, folder)
    asked = {r["question_id"] for r in spark.read.parquet(f"{folder}/label_requests.parquet").where("label in (0, 1)").collect()}
    assert found[0] and found[0] <= asked


def test_versions_know_the_month_that_replaced_them(spark):
    # Question 1 got an older version in March, which never was its newest; question 2 has a version without a month.
    rows = [(1, "2026-01-01", 5, ["a"]), (1, "2026-03-01", 4, ["b"]), (1, "2026-04-01", 6, ["c"]), (2, None, 9, ["d"]), (2, "2026-02-01", None, ["e"])]
    versions = spark.createDataFrame(rows, "question_id int, month string, active int, stems array<string>").withColumn("month", F.to_date("month"))
    got = curation_jobs._with_next_month(versions, F.struct("active")).selectExpr("question_id", "string(month)", "string(next_month)", "stems[0]")
    assert sorted(map(tuple, got.collect())) == [(1, "2026-01-01", "2026-04-01", "a"), (1, "2026-04-01", None, "c"), (2, "2026-02-01", None, "e")]


def test_labels_as_seen(spark, case):
    folder, tables, _ = case
    items = bf.parse_items(tables["question_pages"])
    now, want = bf.latest(items), set()
    for r in _requests(tables):
        q = r["question_id"]
        seen = bf.latest([i for i in items if i["question_id"] == q and i["fetched_at"] < r["requested_at"]]).get(q)
        text = (None,) * 5 if seen is None else (seen["page_id"], seen["title"], seen["body"], tuple(seen["tags"]),
                                                 (seen["title"], seen["body"]) != (now[q]["title"], now[q]["body"]))
        want.add((r["request_id"], q, r["label"], r["requested_at"].isoformat(" "), *text))
    got = curation_jobs.labels_as_seen(spark, folder).withColumn("requested_at", F.col("requested_at").cast("string")).collect()
    moment = lambda t: datetime.fromisoformat(t).isoformat(" ")
    assert {(*r[:3], moment(r[3]), *r[4:7], None if r.tags is None else tuple(r.tags), r.edited_since) for r in got} == want
    assert len(got) == len(want) and any(r.edited_since for r in got) and any(r.edited_since is None for r in got)
