"""Store jobs: appends, upserts, dictionary updates, ingest reruns and the text round trip."""

import os
import threading
from collections import Counter

from pyspark.sql import functions as F

from tagsift.operators import store as ops
from tagsift.operators.features import document_frequency_of_rows
from tagsift.operators.store import QuestionStore
from tagsift.plans import store_jobs
from tagsift.plans.store_jobs import dictionary_after_upsert
from tagsift.sources.delimited import parse_lines, split_exportable

SCHEMA = "id bigint, body array<string>, tags array<string>, label int"


def _rows(df):
    return sorted((r["id"], tuple(r["body"]), tuple(r["tags"]), r["label"]) for r in df.collect())


def test_upsert_replaces_every_row_of_an_id(spark):
    stored = spark.createDataFrame([(1, ["a"], ["t"], 0), (1, ["a"], ["t"], 0), (1, ["b"], ["t"], 1),
                                    (2, ["c"], [], None)], SCHEMA)
    new = spark.createDataFrame([(1, ["z"], ["t"], 1), (3, [], ["u"], 0)], SCHEMA)
    once = ops.upsert_questions(stored, new)
    assert _rows(once) == [(1, ("z",), ("t",), 1), (2, ("c",), (), None), (3, (), ("u",), 0)]
    assert _rows(ops.upsert_questions(once, new)) == _rows(once)
    by_label = ops.upsert_questions(stored, new, ("label", "id"))
    assert _rows(by_label) == sorted([(1, ("a",), ("t",), 0), (1, ("a",), ("t",), 0), (1, ("z",), ("t",), 1),
                                      (2, ("c",), (), None), (3, (), ("u",), 0)])


def test_dictionary_update_equals_recount(spark):
    stored = spark.createDataFrame([(1, ["a", "b", "a"], [], 0), (1, ["b"], [], 1), (2, ["", "c"], [], 1)], SCHEMA)
    new = spark.createDataFrame([(1, ["d", "a"], [], 1), (4, ["c", "c"], [], 0)], SCHEMA)
    replaced = stored.join(new.select("id"), "id", "left_semi")
    updated = dictionary_after_upsert(document_frequency_of_rows(stored), replaced, new)
    recount = document_frequency_of_rows(ops.upsert_questions(stored, new))
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, recount.collect()))
    assert dict(map(tuple, recount.collect())) == {"a": 1, "c": 2, "d": 1}


def test_versions_keep_input_and_append(spark, tmp_path):
    store = QuestionStore(spark, str(tmp_path / "s")).create()
    assert store.read("questions").count() == 0 and store.exists("questions")
    rows = spark.createDataFrame([(1, ["a"], ["t"], 0)], SCHEMA)
    store.append("questions", rows)
    store.append("questions", rows)
    assert store.read("questions").count() == 2
    store.write("questions", store.read("questions").limit(1))
    assert store.read("questions").count() == 1
    again = QuestionStore(spark, str(tmp_path / "s")).create()
    assert again.read("questions").count() == 1


def test_ingest_twice_changes_nothing(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    root = os.path.join(workdir, "ingest")
    first = _rows(store_jobs.ingest_labelled_questions(spark, folder, root))
    store = QuestionStore(spark, root)
    tables = {t: sorted(map(repr, store.read(t, None).collect())) for t in ("dictionary", "stop_words")}
    second = _rows(store_jobs.ingest_labelled_questions(spark, folder, root))
    assert first == second
    assert tables == {t: sorted(map(repr, store.read(t, None).collect())) for t in ("dictionary", "stop_words")}
    recount = document_frequency_of_rows(store.read("questions"))
    assert sorted(map(tuple, recount.collect())) == sorted(map(tuple, store.read("dictionary").collect()))
    assert store.read("quarantine", None).where(F.col("status") == "ok").count() == 0


def test_append_and_merge_agree(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    appended = store_jobs.append_questions(spark, folder)
    stored = spark.read.parquet(f"{folder}/question_store.parquet").count()
    labelled = store_jobs.new_rows(store_jobs.inputs(spark, folder).corpus()).count()
    assert appended.count() == stored + labelled
    merged = store_jobs.document_frequency_merge(spark, folder)
    want = Counter(w for r in appended.collect() for w in set(r["body"]) if w not in ("", None))
    assert dict(map(tuple, merged.collect())) == dict(want)


def test_text_round_trip(spark):
    # Made-up rows: one with a hyphenated tag, one with an empty leading stem, one with empty lists.
    rows = spark.createDataFrame([(1, ["how", "sort", "list"], ["java"], 0), (2, ["x"], ["apache-spark"], 1),
                                  (3, ["", "a"], ["t"], None), (4, [], [], 1), (5, ["a,b"], ["t"], 1)], SCHEMA)
    lines, rejects = split_exportable(rows)
    assert sorted(r[0] for r in lines.collect()) == ["1,how-sort-list,java,0", "3,-a,t,", "4,,,1"]
    assert sorted(r["id"] for r in rejects.collect()) == [2, 5]
    back, bad = parse_lines(lines.unionByName(spark.createDataFrame([("1,2,3",)], "line string")))
    assert _rows(back) == [(1, ("how", "sort", "list"), ("java",), 0), (3, ("", "a"), ("t",), None), (4, (), (), 1)]
    assert [r[0] for r in bad.collect()] == ["1,2,3"]


def test_commit_writes_tables_at_the_same_time_and_reads_no_manifest_with_spark(spark, tmp_path, monkeypatch):
    store, put, both = QuestionStore(spark, str(tmp_path)), QuestionStore._put, threading.Barrier(2, timeout=60)
    with monkeypatch.context() as m:
        m.setattr(QuestionStore, "_put", lambda *a: (both.wait(), put(*a))[1])
        store.commit(replaced={"a": spark.range(2)}, added={"b": spark.range(3)})
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)
    spark.sparkContext.setJobGroup("manifest", "")
    try:
        assert sorted(store.tables()) == ["a", "b"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("manifest")
