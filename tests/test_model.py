"""Nearest-centroid model on an eight-question corpus with known distances."""

import pytest
from pyspark.sql import functions as F

from tagsift.operators.corpus import preprocess
from tagsift.operators.features import document_frequency, term_frequency
from tagsift.operators.rocchio import fit, fit_statistics, term_statistics
from tagsift.operators.stopwords import default_stop_words, stop_set
from tests import brute_force as bf

QUESTIONS = [
    (1, "How to sort lists", "<p>Sorting a list in Java</p>", ["java"], 0, "how sort list sort list"),
    (2, "How to sort maps", "<p>Maps in Python <code>sorted(m)</code></p>", ["python"], 0, "how sort map map"),
    (3, "Error sorting", "<p>Java crashes with errors</p>", ["java"], 1, "error sort crash error"),
    (4, "Crash error", "<p>The list crashed</p>", ["java"], 1, "crash error list crash"),
    (5, "Build errors", "<p>Python error 42</p>", ["python"], 1, "build error error"),
    (6, "How to sort a list", "<p>Lists</p>", ["java"], None, "how sort list list"),
    (7, "Crashing", "<p>An error and a crash</p>", ["python"], None, "crash error crash"),
    (8, "Zebra", "<p>The</p>", ["java"], None, "zebra"),
]

# option -> {id: (distance_0, distance_1, prediction)}
EXPECTED = {
    "default": {6: (0.951223, 2.202767, 0), 7: (2.426025, 1.038193, 1), 8: (1.505423, 1.298734, 1)},
    "integer_idf": {6: (0.693147, 1.515090, 0), 7: (1.697857, 0.730641, 1), 8: (0.980258, 0.730641, 1)},
    "vocabulary_divisor": {6: (1.579034, 2.071245, 0), 7: (1.995471, 1.299852, 1), 8: (0.602169, 0.779241, 0)},
    "truncate": {6: (0, 2, 0), 7: (2, 1, 1), 8: (1, 1, 1)},
    "all": {6: (1, 1, 1), 7: (1, 0, 1), 8: (0, 0, 1)},
}
OPTIONS = {
    "default": {},
    "integer_idf": {"integer_idf": True},
    "vocabulary_divisor": {"vocabulary_divisor": True},
    "truncate": {"truncate": True},
    "all": {"integer_idf": True, "vocabulary_divisor": True, "truncate": True},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(q, s.split(), t, lab) for q, _, _, t, lab, s in QUESTIONS]
    return spark.createDataFrame(rows, "question_id bigint, stems array<string>, tags array<string>, label int")


def test_preprocess_gives_expected_stems(spark):
    latest = spark.createDataFrame([(q, ti, b, t) for q, ti, b, t, _, _ in QUESTIONS],
                                   "question_id bigint, title string, body string, tags array<string>")
    labels = spark.createDataFrame([(q, lab) for q, _, _, _, lab, _ in QUESTIONS if lab is not None],
                                   "question_id bigint, label int")
    tags = spark.createDataFrame([("java",), ("python",)], "tag string")
    stop = stop_set(spark, spark.createDataFrame([], "stopword string"), tags)
    got = {r["question_id"]: (r["stems"], r["label"]) for r in preprocess(latest, stop, labels).collect()}
    assert got == {q: (s.split(), lab) for q, _, _, _, lab, s in QUESTIONS}


def test_default_stop_words_keep_how(spark):
    words = {r[0] for r in default_stop_words(spark).collect()}
    assert "how" not in words and "the" in words and len(words) == 180


@pytest.mark.parametrize("option", list(OPTIONS))
def test_fixture_distances(spark, corpus, option):
    model = fit(corpus.where("label is not null"), **OPTIONS[option])
    got = {r["question_id"]: r for r in model.classify(corpus).collect()}
    for q, (d0, d1, pred) in EXPECTED[option].items():
        assert got[q]["distance_0"] == pytest.approx(d0, abs=1e-6)
        assert got[q]["distance_1"] == pytest.approx(d1, abs=1e-6)
        assert got[q]["prediction"] == pred


def test_centroids_and_idf(spark, corpus):
    model = fit(corpus.where("label is not null"))
    assert model.n == 5 and [c[:2] for c in model.classes] == [(0, 2), (1, 3)]
    cents = {(r["label"], r["word"]): r["weight"] for r in model.centroids().collect()}
    assert cents[(1, "crash")] == pytest.approx(0.916291, abs=1e-6)
    assert cents[(0, "sort")] == pytest.approx(0.766238, abs=1e-6)
    assert cents[(1, "list")] == pytest.approx(0.305430, abs=1e-6)
    assert (0, "crash") not in cents and not any(w in ("map", "build") for _, w in cents)


def test_statistics_path_equals_direct_fit(spark, corpus):
    lab = corpus.where("label is not null")
    direct = fit(lab)
    stats = fit_statistics(term_statistics(lab), [(0, 2), (1, 3)])
    a = {r["question_id"]: (r["distance_0"], r["distance_1"]) for r in direct.classify(corpus).collect()}
    b = {r["question_id"]: (r["distance_0"], r["distance_1"]) for r in stats.classify(corpus).collect()}
    for q in a:
        assert a[q] == pytest.approx(b[q], abs=1e-9)


def test_edge_cases(spark):
    # A stop-word-only labelled question counts in N; a word in every question has idf 0.
    rows = [(1, ["x", "y"], 0), (2, ["x", "y"], 1), (3, [], 1), (4, ["x"], None)]
    df = spark.createDataFrame(rows, "question_id bigint, stems array<string>, label int")
    model = fit(df.where("label is not null"))
    assert model.n == 3
    out = {r["question_id"]: r for r in model.classify(df).collect()}
    assert set(out) == {1, 2, 3, 4}
    docs = {q: (s, lab) for q, s, lab in rows if lab is not None}
    cents, idf, _ = bf.fit(docs)
    for q, s, _ in rows:
        d = bf.distances(s, cents, idf)
        assert out[q]["distance_0"] == pytest.approx(d[0], abs=1e-9)
        assert out[q]["prediction"] == bf.predict(d)


def test_single_class_and_empty_vocabulary(spark):
    df = spark.createDataFrame([(1, ["a"], 1), (2, ["b"], 1)], "question_id bigint, stems array<string>, label int")
    model = fit(df)
    assert model.vocabulary_size == 0
    out = model.classify(df).collect()
    assert all(r["prediction"] == 1 and r["distance_0"] is None and r["distance_1"] == 0.0 for r in out)


def test_term_frequency_sums_to_length(spark, corpus):
    tf = term_frequency(corpus).groupBy("question_id").agg(F.sum("tf").alias("n")).collect()
    lengths = {q: len(s.split()) for q, _, _, _, _, s in QUESTIONS}
    assert {r["question_id"]: r["n"] for r in tf} == lengths
    df = {r["word"]: r["df"] for r in document_frequency(corpus.where("label is not null")).collect()}
    assert df["sort"] == 3 and df["map"] == 1
