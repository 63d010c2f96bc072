"""Jobs over the given tables against the plain-Python restatement, including the odd-row copy."""

import os

import pytest

from tagsift.operators.stopwords import default_stop_words
from tagsift.plans import model_jobs, text_jobs
from tests import brute_force as bf

FOLDERS = ["sf0.001", "odd"]


def _raw(spark, folder):
    def rows(name):
        return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    return rows("question_pages"), rows("label_requests"), [r["stopword"] for r in rows("stop_list")]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    pages, requests, stop_list = _raw(spark, folder)
    words = [r[0] for r in default_stop_words(spark).collect()]
    return folder, pages, requests, bf.corpus(pages, requests, stop_list, words)


def test_read_questions(spark, case):
    folder, pages, _, _ = case
    got = sorted((r["page_id"], r["position"], r["question_id"], r["title"], r["body"], tuple(r["tags"]))
                 for r in text_jobs.read_questions(spark, folder).collect())
    want = sorted((i["page_id"], i["position"], i["question_id"], i["title"], i["body"], tuple(i["tags"]))
                  for i in bf.parse_items(pages))
    assert got == want


def test_latest_versions(spark, case):
    folder, pages, _, _ = case
    got = {r["question_id"]: (r["page_id"], r["position"])
           for r in text_jobs.latest_question_versions(spark, folder).collect()}
    want = {q: (i["page_id"], i["position"]) for q, i in bf.latest(bf.parse_items(pages)).items()}
    assert got == want


def test_current_labels(spark, case):
    folder, _, requests, _ = case
    got = {r["question_id"]: r["label"] for r in text_jobs.current_labels(spark, folder).collect()}
    assert got == bf.current_labels(requests)


def test_preprocess_questions(spark, case):
    folder, _, _, corpus = case
    got = {r["question_id"]: (r["stems"], r["tags"], r["label"])
           for r in text_jobs.preprocess_questions(spark, folder).collect()}
    want = {q: (v["stems"], v["tags"], v["label"]) for q, v in corpus.items()}
    assert got == want


def test_classify_unlabelled(spark, case, workdir):
    folder, _, _, corpus = case
    docs = {q: (v["stems"], v["label"]) for q, v in corpus.items() if v["label"] is not None}
    cents, idf, _ = bf.fit(docs)
    got = {r["question_id"]: r for r in model_jobs.classify_unlabelled(spark, folder).collect()}
    unl = {q: v for q, v in corpus.items() if v["label"] is None}
    assert set(got) == set(unl)
    for q, v in unl.items():
        d = bf.distances(v["stems"], cents, idf)
        assert got[q]["distance_0"] == pytest.approx(d.get(0), rel=1e-6)
        assert got[q]["distance_1"] == pytest.approx(d.get(1), rel=1e-6)
        assert got[q]["prediction"] == bf.predict(d)


def test_holdout_accuracy(spark, case):
    folder, _, _, corpus = case
    train = {q: (v["stems"], v["label"]) for q, v in corpus.items() if v["label"] is not None and q % 5 != 0}
    test = {q: v for q, v in corpus.items() if v["label"] is not None and q % 5 == 0}
    cents, idf, sizes = bf.fit(train)
    correct = sum(1 for v in test.values() if bf.predict(bf.distances(v["stems"], cents, idf)) == v["label"])
    majority = max(sizes.items(), key=lambda kv: (kv[1], kv[0]))[0]
    got = model_jobs.holdout_accuracy(spark, folder).first()
    assert (got["held_out"], got["correct"], got["majority_correct"]) == (
        len(test), correct, sum(1 for v in test.values() if v["label"] == majority))


def _labelled_docs(corpus):
    return {q: (v["stems"], v["label"]) for q, v in corpus.items() if v["label"] is not None}


def test_term_statistics_jobs(spark, case):
    folder, _, _, corpus = case
    from collections import Counter
    docs = _labelled_docs(corpus)
    df = Counter(w for s, _ in docs.values() for w in set(s))
    assert dict(map(tuple, model_jobs.document_frequency(spark, folder).collect())) == dict(df)
    assert dict(map(tuple, model_jobs.frequent_terms(spark, folder).collect())) == {
        w: c for w, c in df.items() if c >= 2}
    tf = {(r["question_id"], r["word"]): r["tf"] for r in model_jobs.term_frequency(spark, folder).collect()}
    assert tf == {(q, w): c for q, v in corpus.items() for w, c in Counter(v["stems"]).items()}
    stats = model_jobs.corpus_statistics(spark, folder).first().asDict()
    assert stats == {
        "questions": len(corpus), "labelled": len(docs),
        "tokens": sum(len(v["stems"]) for v in corpus.values()),
        "term_rows": sum(len(set(v["stems"])) for v in corpus.values()),
        "dictionary_words": len(df), "vocabulary": sum(1 for c in df.values() if c >= 2),
        "label_0": sum(1 for _, lab in docs.values() if lab == 0),
        "label_1": sum(1 for _, lab in docs.values() if lab == 1)}


@pytest.mark.parametrize("integer", [False, True])
def test_tf_idf(spark, case, integer):
    import math
    from collections import Counter
    folder, _, _, corpus = case
    docs = _labelled_docs(corpus)
    n = len(docs)
    df = Counter(w for s, _ in docs.values() for w in set(s))
    job = model_jobs.tf_idf_integer if integer else model_jobs.tf_idf
    got = {(r["question_id"], r["word"]): r["weight"] for r in job(spark, folder).collect()}
    want = {(q, w): c * math.log(math.floor(n / df[w]) if integer else n / df[w])
            for q, v in corpus.items() for w, c in Counter(v["stems"]).items() if w in df}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)


def test_centroids_and_sums(spark, case, workdir):
    folder, _, _, corpus = case
    cents, idf, sizes = bf.fit(_labelled_docs(corpus))
    got = {(r["label"], r["word"]): r["weight"] for r in model_jobs.centroids(spark, folder).collect()}
    want = {(lab, w): v for lab, c in cents.items() for w, v in c.items()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)
    sums = {(r["label"], r["word"]): r["weight_sum"] for r in model_jobs.centroid_sums(spark, folder).collect()}
    assert all(sums[k] == pytest.approx(want[k] * sizes[k[0]], rel=1e-9, abs=1e-12) for k in want)


def test_stem_tokens_and_flags(spark, case):
    folder, _, _, _ = case
    for r in text_jobs.stem_tokens(spark, folder).collect():
        assert r["stem"] == bf.stem(r["token"])
    flags = {r["token"]: r["is_stop"] for r in text_jobs.flag_stop_words(spark, folder).collect()}
    kept = {t for r in text_jobs.remove_stop_words(spark, folder).collect() for t in r["tokens"]}
    assert all(not flags[t] for t in kept)


@pytest.mark.parametrize("ordered", [False, True])
def test_remove_stop_words(spark, case, ordered):
    folder, pages, _, _ = case
    words = {r[0] for r in default_stop_words(spark).collect()}
    stored = {r["stopword"] for r in spark.read.parquet(f"{folder}/stop_list.parquet").collect()}
    items = bf.parse_items(pages)
    first_seen = {}
    for it in items:
        for t in it["tags"]:
            if t is not None and (t not in first_seen or it["fetched_at"] < first_seen[t]):
                first_seen[t] = it["fetched_at"]

    def stops(token, at):
        if token in words or token in stored:
            return True
        if token not in first_seen:
            return False
        return (not ordered) or at >= first_seen[token]

    want = {(it["page_id"], it["position"]): [t for t in bf.clean_tokens(it["title"], it["body"])
                                              if not stops(t, it["fetched_at"])] for it in items}
    job = text_jobs.remove_stop_words_ordered if ordered else text_jobs.remove_stop_words
    got = {(r["page_id"], r["position"]): r["tokens"] for r in job(spark, folder).collect()}
    assert got == want


def test_small_model_queries(spark, case):
    import math
    from collections import Counter
    folder, _, _, corpus = case
    docs = _labelled_docs(corpus)
    assert model_jobs.corpus_size(spark, folder).first()["n"] == len(docs)
    assert dict(map(tuple, model_jobs.class_sizes(spark, folder).collect())) == dict(
        Counter(lab for _, lab in docs.values()))
    df = Counter(w for s, _ in docs.values() for w in set(s))
    unl_words = {w for v in corpus.values() if v["label"] is None for w in v["stems"]}
    assert dict(map(tuple, model_jobs.lookup_df(spark, folder).collect())) == {w: df.get(w, 0) for w in unl_words}
    wide = {r["id"]: r for r in model_jobs.question_wide_rows(spark, folder).collect()}
    assert set(wide) == set(docs)
    for q, (stems, lab) in docs.items():
        assert wide[q]["row_key"] == f"{lab}-{q}"
        assert wide[q]["body"] == dict(Counter(stems))
        assert wide[q]["tags"] == {t: 1 for t in corpus[q]["tags"] if t is not None}
    n = len(docs)
    vectors = {r["question_id"]: r["vector"] for r in model_jobs.question_vectors(spark, folder).collect()}
    assert set(vectors) == set(corpus)
    for q, v in corpus.items():
        want = {w: c * math.log(n / df[w]) for w, c in Counter(v["stems"]).items() if w in df}
        assert vectors[q].keys() == want.keys()
        assert all(vectors[q][w] == pytest.approx(want[w], rel=1e-9, abs=1e-12) for w in want)
