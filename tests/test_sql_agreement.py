"""Spark jobs against their DuckDB statements on the small and the odd-row tables."""

import datetime
import os

import duckdb
import pytest

from tagsift.plans import store_jobs, text_jobs

TABLES = ["question_pages", "feed_polls", "label_requests", "question_store", "stop_list"]
CASES = [
    (text_jobs.read_questions, text_jobs.READ_QUESTIONS_SQL),
    (text_jobs.validate_question_pages, text_jobs.VALIDATE_QUESTION_PAGES_SQL),
    (text_jobs.latest_question_versions, text_jobs.LATEST_QUESTION_VERSIONS_SQL),
    (text_jobs.current_labels, text_jobs.CURRENT_LABELS_SQL),
    (text_jobs.label_questions, text_jobs.LABEL_QUESTIONS_SQL),
    (text_jobs.feed_question_ids, text_jobs.FEED_QUESTION_IDS_SQL),
    (text_jobs.new_feed_ids, text_jobs.NEW_FEED_IDS_SQL),
    (text_jobs.scan_stop_words, text_jobs.SCAN_STOP_WORDS_SQL),
    (text_jobs.tag_stop_words, text_jobs.TAG_STOP_WORDS_SQL),
    (text_jobs.strip_markup, text_jobs.STRIP_MARKUP_SQL),
    (text_jobs.normalize_text, text_jobs.NORMALIZE_TEXT_SQL),
    (text_jobs.tokenize, text_jobs.TOKENIZE_SQL),
    (text_jobs.clean_tokens, text_jobs.CLEAN_TOKENS_SQL),
    (store_jobs.export_questions_text, store_jobs.EXPORT_QUESTIONS_TEXT_SQL),
    (store_jobs.import_questions_text, store_jobs.IMPORT_QUESTIONS_TEXT_SQL),
]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, workdir, folder_name, job, sql):
    folder = os.path.join(data_dir, folder_name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = job(spark, folder)
    want = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(want)
