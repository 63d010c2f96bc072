"""Every pipeline stage on odd rows and on an empty table, and what each drops; all texts are made up."""

import random

import pytest

import corpus_pipeline

DICE = random.Random(8)
WORDS = ["".join(DICE.choices("abcdefgh", k=DICE.randint(2, 7))) for _ in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def prose(n):
    return " ".join(DICE.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which every fourth holds a toxic word, with labels for most."""
    path = str(tmp_path_factory.mktemp("corpus"))
    passage, toxic = prose(70), lambda k: k % 4 == 0
    rows = [(k, prose(40) + (" grobnik" * 3 if toxic(k) else ""), "en", f"h{k % 3}") for k in range(200)]
    rows += [(300, None, None, None), (301, "", "en", "h1"), (302, "short", "en", "h1"), (None, prose(40), "en", "h2"),
             (303, " ".join(w + "###" for w in WORDS[:40]), "en", "h1"), (304, prose(30) + " " + passage, "en", "h1"),
             (305, passage + " " + prose(30), "en", None), (306, rows[1][1], "en", "h1"), (306, rows[1][1], "en", "h1")]
    spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), None) for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(toxic(k))) for k in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_drop_what_they_should(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append({r.doc_id for r in docs.collect()})
        assert name == "packing" or docs.columns == columns
    clean = {k for k in range(200) if k % 4}
    assert left[0] == {None, 304, 305, 306, *range(200)}
    assert left[1] == clean | {None, 304, 305, 306}
    assert left[2] == left[3] == left[4] == clean | {None, 304, 305}
    cut = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/repeated passages").collect()}
    assert len(cut[304]) < 300 and len(cut[305]) < 300


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
