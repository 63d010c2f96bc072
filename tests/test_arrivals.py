"""Incremental ingest against a plain-Python restatement, and without the pages of earlier arrivals."""

import json
import os
from collections import Counter
from datetime import datetime

import pytest

from tagsift.operators.stopwords import default_stop_words
from tagsift.operators.store import QuestionStore
from tagsift.plans import store_jobs
from tagsift.plans.inputs import inputs
from tests import brute_force as bf

PAGES = "page_id bigint, requested_id bigint, fetched_at timestamp, payload string"


def _rows(df):
    return sorted(((r["id"], tuple(r["body"]), tuple(r["tags"]), r["label"]) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_two_arrivals_equal_a_plain_recount(spark, data_dir, workdir, name):
    folder = os.path.join(data_dir, name)
    pages, requests, stored, stop_list = ([r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()]
                                          for t in ("question_pages", "label_requests", "question_store", "stop_list"))
    words = [r[0] for r in default_stop_words(spark).collect()]
    listed = [r["stopword"] for r in stop_list]
    table = [(r["id"], tuple(r["body"]), tuple(r["tags"]), r["label"]) for r in stored]
    seen = set()
    for arrival in (lambda t: t < datetime(2026, 6, 1), lambda t: t >= datetime(2026, 6, 1)):
        own = [p for p in pages if arrival(p["fetched_at"])]
        seen |= {t for i in bf.parse_items(own) for t in i["tags"] if t is not None}
        found = {q: v for q, v in bf.corpus(own, requests, [*listed, *seen], words).items() if v["label"] is not None}
        table = [r for r in table if r[0] not in found] + [
            (q, tuple(v["stems"]), tuple(v["tags"]), v["label"]) for q, v in found.items()]
    root = os.path.join(workdir, "store")
    assert _rows(store_jobs.ingest_incremental(spark, folder, root)) == sorted(table, key=repr)
    store = QuestionStore(spark, root)

    def rest():
        return [sorted(map(repr, store.read(t).collect())) for t in ("dictionary", "stop_words", "quarantine", "arrivals")]

    df = Counter(w for _, body, _, _ in table for w in set(body) if w not in ("", None))
    assert dict(map(tuple, store.read("dictionary").collect())) == dict(df)
    assert sorted(r[0] for r in store.read("stop_words").collect()) == sorted({*listed, *seen} - {None})
    bad = {r.page_id for r in store_jobs.status_of(store_jobs.parsed_pages(inputs(spark, folder).pages)).where("status <> 'ok'").collect()}
    assert sorted(r.page_id for r in store.read("quarantine").collect()) == sorted(bad)
    before = rest()
    assert _rows(store_jobs.ingest_incremental(spark, folder, root)) == sorted(table, key=repr) and rest() == before


def test_an_arrival_needs_no_page_of_earlier_ones(spark, tmp_path):
    # Made-up pages; the tag "map" comes with the second arrival only.
    page = lambda k, q, title, tag: (k, q, datetime(2026, 5, k), json.dumps({"items": [{"question_id": q, "title": title, "tags": [tag]}]}))
    labels = spark.createDataFrame([(1, 0), (2, 1)], "question_id bigint, label int")
    store = QuestionStore(spark, str(tmp_path / "s")).create()
    first = [page(1, 1, "map java crash", "java")]
    store_jobs.ingest_arrival(store, "a", spark.createDataFrame(first, PAGES), labels)
    unreadable = spark.createDataFrame(first, PAGES).selectExpr("page_id", "requested_id", "fetched_at", "raise_error('read again') as payload")
    store_jobs.ingest_arrival(store, "a", unreadable, labels)
    got = store_jobs.ingest_arrival(store, "b", spark.createDataFrame([page(2, 2, "map java error", "map")], PAGES), labels)
    assert _rows(got) == [(1, ("map", "crash"), ("java",), 0), (2, ("error",), ("map",), 1)]
    assert sorted(map(tuple, store.read("arrivals").collect())) == [("a", 1, 1), ("b", 1, 1)]


def test_old_pages_are_left_out_by_the_scan(spark, data_dir):
    late = inputs(spark, os.path.join(data_dir, "sf0.001")).pages.where("fetched_at >= timestamp'2026-06-01'")
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at" in plan
