"""Term statistics over a corpus of stemmed questions.

The working representation is the long table ``(question_id, word, tf)``:
sparse, partitioned like the corpus, and aggregated with Spark's partial
(map-side) aggregation, so a word used by a third of all questions is combined
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.operators.joins import broadcast_if_small, checkpointed

# Values that never count as a term.
NOT_TERMS = ("", " ", "\n")


def _is_term(c: Column, not_terms=NOT_TERMS) -> Column:
    return c.isNotNull() & ~c.isin(*not_terms)


def distinct_terms(q: DataFrame, id_col: str = "question_id", stems: str = "stems",
                   carry: list[str] | None = None) -> DataFrame:
    """One row per question and distinct stem (column ``word``)."""
    ex = q.select(F.col(id_col), *(carry or []), F.explode(F.array_distinct(F.col(stems))).alias("word"))
    return ex.where(_is_term(F.col("word")))


def term_frequency(q: DataFrame, id_col: str = "question_id", stems: str = "stems",
                   carry: list[str] | None = None) -> DataFrame:
    """Raw count ``tf`` of each stem in each question."""
    ex = q.select(F.col(id_col), *(carry or []), F.explode(F.col(stems)).alias("word"))
    return ex.where(_is_term(F.col("word"))).groupBy(id_col, *(carry or []), "word").agg(
        F.count(F.lit(1)).alias("tf"))


def document_frequency(q: DataFrame, id_col: str = "question_id", stems: str = "stems") -> DataFrame:
    """Number of documents of ``q`` containing each word (word, df)."""
    return distinct_terms(q, id_col, stems).groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def document_frequency_of_rows(docs: DataFrame, words: str = "body") -> DataFrame:
    """df over documents given as rows, each row counting once even when repeated.

    ``''`` and null are not words.
    """
    ex = docs.select(F.explode(F.array_distinct(F.col(words))).alias("word"))
    return ex.where(_is_term(F.col("word"), ("",))).groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def frequent_terms(dictionary: DataFrame, min_df: int = 2) -> DataFrame:
    """The vocabulary: words whose df is at least ``min_df``."""
    return dictionary.where(F.col("df") >= min_df)


def idf(n: Column | int, df: Column, integer: bool = False) -> Column:
    """``ln(N / df)``; with ``integer`` the quotient is truncated first."""
    ratio = F.lit(n) / df if isinstance(n, int) else n / df
    return F.log(F.floor(ratio)) if integer else F.log(ratio)


def tf_idf(tf: DataFrame, dictionary: DataFrame, n: int, integer: bool = False,
           id_col: str = "question_id") -> DataFrame:
    """``tf * idf`` for every term row whose word has a df (no smoothing, no cut)."""
    side = broadcast_if_small(checkpointed(dictionary.select("word", "df")))
    joined = tf.join(side, "word")
    return joined.select(id_col, "word", (F.col("tf") * idf(n, F.col("df"), integer)).alias("weight"))


def lookup_df(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """df of each given word, 0 when the dictionary lacks it."""
    distinct = words.select("word").distinct()
    joined = distinct.join(dictionary.select("word", "df"), "word", "left")
    return joined.select("word", F.coalesce(F.col("df"), F.lit(0).cast("bigint")).alias("df"))


def vectors(q: DataFrame, weights: DataFrame, id_col: str = "question_id") -> DataFrame:
    """One sparse map word -> weight per question; an empty map when it has none."""
    per = weights.groupBy(id_col).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("word", "weight")))).alias("vector"))
    joined = q.select(id_col).join(per, id_col, "left")
    empty = F.create_map().cast("map<string,double>")
    return joined.select(id_col, F.coalesce(F.col("vector"), empty).alias("vector"))


def wide_rows(q: DataFrame, id_col: str = "question_id", stems: str = "stems") -> DataFrame:
    """Keyed wide rows: ``label-id`` key, stem-to-count map and tag-to-1 map."""
    tf = term_frequency(q.select(id_col, stems), id_col, stems)
    body = tf.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("word", "tf"))).alias("body"))
    base = q.select(id_col, "label", "tags")
    joined = base.join(body, id_col, "left")
    distinct_tags = F.filter(F.array_distinct(F.col("tags")), lambda t: t.isNotNull())
    tags = F.map_from_arrays(distinct_tags, F.transform(distinct_tags, lambda _: F.lit(1)))
    return joined.select(
        F.concat_ws("-", F.col("label").cast("string"), F.col(id_col).cast("string")).alias("row_key"),
        F.col(id_col).alias("id"), "label",
        F.coalesce(F.col("body"), F.create_map().cast("map<string,bigint>")).alias("body"),
        tags.alias("tags"))
