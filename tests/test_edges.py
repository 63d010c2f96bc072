"""Hand-written answers for odd input lines, texts and interrupted writes; all rows are made up."""

import json

import pytest

from tagsift.functions.text import normalize_text
from tagsift.operators.store import QuestionStore
from tagsift.sources.delimited import split_exportable
from tagsift.sources.pages import question_items, validate_pages

GOOD = json.dumps({"items": [{"question_id": 1, "title": "a", "body": None, "tags": ["t"]}]})
QUESTIONS = "id bigint, body array<string>, tags array<string>, label int"


def test_only_a_whole_json_object_counts(spark):
    payloads = {1: GOOD, 2: GOOD + " trailing", 3: GOOD + "," + GOOD, 4: f"[{GOOD}]", 5: "7", 6: GOOD[:-2], 7: "", 8: '{"items":[]}',
                9: '{"error_id":5}', 10: GOOD + "]", 11: GOOD + "] x", 12: GOOD + "}", 13: GOOD + "} x", 14: GOOD + '],"line":[1',
                15: GOOD + '},{"line":1', 16: "null", 17: f" {GOOD} "}
    pages = spark.createDataFrame([(k, k, None, p) for k, p in payloads.items()],
                                  "page_id bigint, requested_id bigint, fetched_at timestamp, payload string")
    got = {r.page_id: (r.status, r["items"], r.missing_text) for r in validate_pages(pages).collect()}
    bad = [k for k in payloads if k not in (1, 8, 9, 17)]
    assert got == {1: ("ok", 1, 1), 17: ("ok", 1, 1), 8: ("empty", 0, 0), 9: ("error", 0, 0), **{k: ("malformed", 0, 0) for k in bad}}
    assert sorted((r.page_id, r.question_id) for r in question_items(pages).collect()) == [(1, 1), (17, 1)]


def test_only_outer_spaces_are_trimmed(spark):
    frame = spark.createDataFrame([("  Abc \u0085",), (" x ",)], "t string")
    assert [r[0] for r in frame.select(normalize_text("t")).collect()] == ["abc \u0085", "x"]


def test_items_with_line_breaks_are_refused(spark):
    rows = [(1, ["a"], ["t"], 0), (2, ["a\nb"], ["t"], 0), (3, ["a"], ["t\r"], 1)]
    lines, rejects = split_exportable(spark.createDataFrame(rows, QUESTIONS))
    assert [r.line for r in lines.collect()] == ["1,a,t,0"] and sorted(r.id for r in rejects.collect()) == [2, 3]


def test_failed_write_changes_no_table_and_blocks_nothing(spark, tmp_path):
    store = QuestionStore(spark, str(tmp_path / "s")).create()
    rows = spark.createDataFrame([(1, ["a"], ["t"], 0)], QUESTIONS)
    store.write("questions", rows)
    broken = spark.createDataFrame([("x",)], "w string").selectExpr("raise_error('stopped') as word", "1L as df")
    with pytest.raises(Exception, match="stopped"):
        store.write_all({"questions": rows.limit(0), "dictionary": broken})
    assert store.read("questions").count() == 1 and store.read("dictionary").count() == 0
    store.write("dictionary", spark.createDataFrame([("a", 1)], "word string, df bigint"))
    assert store.read("dictionary").count() == 1


def test_stored_questions_are_scored_with_the_loaded_model(spark, data_dir, workdir):
    from tagsift.operators.rocchio import fit
    from tagsift.operators.corpus import labelled
    from tagsift.plans import model_jobs
    folder = f"{data_dir}/sf0.001"
    got = model_jobs.classify_store(spark, folder).collect()
    stored = spark.read.parquet(f"{folder}/question_store.parquet")
    assert len(got) == stored.count()
    bodies = stored.dropDuplicates(["id"]).selectExpr("id as question_id", "coalesce(body, array()) as stems")
    fitted = {r.question_id: r for r in fit(labelled(model_jobs.corpus(spark, folder))).classify(bodies).collect()}
    once = {r["id"] for r in stored.groupBy("id").count().where("count = 1").collect()}
    for r in got:
        if r.id in once:
            want = fitted[r.id]
            assert (r.distance_0, r.distance_1, r.prediction) == pytest.approx((want.distance_0, want.distance_1, want.prediction))
