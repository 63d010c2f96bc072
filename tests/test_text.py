"""Golden cases for cleaning and tokenizing, default and literal."""

import pytest
from pyspark.sql import functions as F

from tagsift.functions import text
from tagsift.functions.porter import with_porter_stem
from tagsift.operators.corpus import stem_kept_tokens
from tagsift.operators.stopwords import default_stop_words, remove_stop_words
from tagsift.operators.store import QuestionStore
from tagsift.sources.pages import distinct_table_pages
from tests import brute_force as bf

# (body, default tokens, literal tokens); the title is empty.
CASES = [
    ("<p>Sort a List</p>", "sort a list", "sort a list"),
    ("a<code>x\ny</code>b", "a b", "a b"),
    ('<code class="k">x</code>', "x", "x"),
    ('see <a href="u">docs</a> now', "see docs now", "see docs now"),
    ('see <a href="u">docs</a> now<br/>end', "see docs now end", "see end"),
    ("x &amp; y &quot;z&quot; it&#39;s", "x amp y quot z quot it s", "x amp y quot z quot it s"),
    ("C# c++ node.js utf-8 a[0] my_var", "c c++ node js utf a my_var", "c c++ node js utf a my_var"),
    ("one\r\ntwo\tthree", "one two three", "one r two tthree"),
    ("C:\\new", "c new", "c ew"),
    ("123 ?!", "", ""),
    ("<CODE>kept</CODE> <script>s</script> a < b", "kept s a < b", "kept s a < b"),
]


def _tokens(spark, fn):
    df = spark.createDataFrame([("", b) for b, _, _ in CASES], "title string, body string")
    return [r[0] for r in df.select(fn(F.col("title"), F.col("body"))).collect()]


def test_default_tokens(spark):
    got = _tokens(spark, text.clean_tokens)
    assert got == [exp.split() for _, exp, _ in CASES]


def test_literal_tokens(spark):
    got = _tokens(spark, text.literal_tokens)
    assert got == [exp.split() for _, _, exp in CASES]


def test_brute_force_agrees_on_cases():
    for body, exp, lit in CASES:
        assert bf.clean_tokens("", body) == exp.split()
        assert bf.literal_tokens("", body) == lit.split()


def test_normalize_collapses_and_trims(spark):
    df = spark.createDataFrame([("  A--B  ",), ("",), ("x\u00a0y",)], "t string")
    got = [r[0] for r in df.select(text.normalize_text(F.col("t"))).collect()]
    assert got == ["a b", "", "x\u00a0y"]


@pytest.mark.parametrize("title,body", [(None, "<p>x</p>"), ("T", None)])
def test_null_text_counts_as_empty(spark, title, body):
    df = spark.createDataFrame([(title, body)], "title string, body string")
    assert df.select(text.clean_tokens("title", "body")).first()[0] == bf.clean_tokens(title, body)


def test_stop_words_leave_without_taking_arrays_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 5, ["a", "map", "b", "map", None]), (2, 1, ["map", "a", "b"]), (3, 9, []), (4, 9, None), (5, None, ["map", "a"])],
                                 "k int, at long, tokens array<string>").withColumn("at", F.timestamp_seconds("at"))
    stop = spark.createDataFrame([("a", None), ("map", 5)], "stopword string, since long").withColumn("since", F.timestamp_seconds("since"))
    want = {None: [(1, ["b"]), (2, ["b"]), (3, []), (4, []), (5, [])], "at": [(1, ["b"]), (2, ["map", "b"]), (3, []), (4, []), (5, ["map"])]}
    for order_col, expected in want.items():
        few = remove_stop_words(rows, stop, ["k"], order_col=order_col)
        plan = few._jdf.queryExecution().executedPlan().toString()
        assert "Generate" not in plan and "Exchange" not in plan
        with monkeypatch.context() as m:
            m.setattr("tagsift.operators.stopwords.LISTED_WORDS", 1)
            many = remove_stop_words(rows, stop, ["k"], order_col=order_col)
        for got in (few, many):
            assert sorted((r.k, r.tokens) for r in got.collect()) == expected


def test_each_distinct_token_is_stemmed_once(spark, monkeypatch):
    stemmed = []

    def counted(df, token, stem):
        stemmed.extend(r[token] for r in df.collect())
        return with_porter_stem(df, token, stem)

    monkeypatch.setattr("tagsift.operators.corpus.with_porter_stem", counted)
    items = spark.createDataFrame([(1, "the lists", "sorting the lists"), (2, "lists", "sorting"), (3, "the", None)], "k int, title string, body string")
    stop = spark.createDataFrame([("the",)], "stopword string")
    for store in (True, False):
        stemmed.clear()
        got = stem_kept_tokens(items, stop, ["k"], store_tokens=store)
        assert {r["k"]: r["stems"] for r in got.collect()} == {1: ["list", "sort", "list"], 2: ["list", "sort"], 3: []}
        assert sorted(stemmed) == ["lists", "sorting"]


def test_repeated_pages_are_dropped_by_their_keys(spark, monkeypatch):
    # Made-up landing ids: page 2 came three times.
    pages = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (2, "b")], "page_id long, payload string")
    whole = []
    monkeypatch.setattr("tagsift.sources.pages.distinct_pages", lambda df, key: whole.append(df.count()) or df.dropDuplicates([key]))
    assert sorted(map(tuple, distinct_table_pages(pages).collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert whole == [3]  # only the copies are compared as whole rows


def test_default_stop_words_and_empty_tables_start_no_python(spark, tmp_path):
    empty = QuestionStore(spark, str(tmp_path / "none")).read("stop_words")
    for df in (default_stop_words(spark), empty):
        assert "ExistingRDD" not in df._jdf.queryExecution().executedPlan().toString()
    assert empty.count() == 0 and default_stop_words(spark).where("stopword = 'the'").count() == 1
