"""Physical plans: no Python in the data path, no documents x vocabulary product, few shuffles."""

import contextlib
import io
import os
import re

import pytest

from tagsift.operators.corpus import labelled, unlabelled
from tagsift.operators.joins import checkpointed_by
from tagsift.operators.rocchio import fit
from tagsift.plans import text_jobs
from tagsift.plans.inputs import inputs
from tagsift.sources.pages import all_tags, feed_question_ids, question_items, spread

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|RoundRobinPartitioning\(\d+\)|rangepartitioning[^,]*)", plan)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_corpus_plan_shuffles_once_by_question(spark, folder):
    plan = _plan(inputs(spark, folder).corpus())
    assert not any(f in plan for f in FORBIDDEN)
    keyed = [s for s in _shuffles(plan) if s.startswith("hashpartitioning")]
    # One shuffle for the newest versions; the label table has its own small aggregation.
    page_side = [s for s in keyed if "question_id" in s]
    assert len(page_side) <= 2
    assert "ReadSchema: struct<page_id:bigint,fetched_at:timestamp,payload:string>" in plan


def test_scoring_a_bucketed_corpus_needs_no_shuffle(spark, folder):
    q = checkpointed_by(inputs(spark, folder).corpus(), "question_id")
    model = fit(labelled(q))
    plan = _plan(model.classify(unlabelled(q)))
    assert not any(f in plan for f in FORBIDDEN)
    assert _shuffles(plan) == []
    assert "PushedFilters: [IsNull(label)" in plan


def test_label_scan_prunes_and_pushes(spark, folder):
    plan = _plan(text_jobs.current_labels(spark, folder))
    assert "PushedFilters: [In(label, [0,1])]" in plan
    assert "curator" not in plan.split("ReadSchema:")[-1]


def test_each_line_is_parsed_once(spark):
    pages = spark.range(3).selectExpr("id AS page_id", "id AS requested_id", "current_timestamp() AS fetched_at", "string(rand()) AS payload")
    polls = pages.selectExpr("page_id AS poll_id", "fetched_at AS polled_at", "payload")
    for df in (question_items(pages, dedupe=False), all_tags(pages), feed_question_ids(polls, dedupe=False)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_a_table_in_nearly_enough_partitions_is_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    most = spark.range(0, 100, 1, max(1, cores - 1))
    assert _shuffles(_plan(spread(most))) == []


def test_scoring_deals_out_no_single_words_by_label(spark, folder):
    """One sum per class and question, instead of a row for each word and class."""
    q = inputs(spark, folder).corpus()
    plan = _plan(fit(labelled(q)).classify(unlabelled(q).repartition(4)))
    assert not [s for s in _shuffles(plan) if "label" in s]


def test_training_corpus_is_the_labelled_part_of_the_corpus(spark, folder):
    src = inputs(spark, folder)
    rows = {(r["question_id"], tuple(r["stems"]), r["label"]) for r in src.training_corpus(src.stop()).collect()}
    assert rows and rows == {(r["question_id"], tuple(r["stems"]), r["label"]) for r in labelled(src.corpus()).collect()}
