"""Pairs of neighbouring words that occur together far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.operators.joins import checkpointed

# Least log-likelihood ratio of a phrase: significant at 0.1%.
SIGNIFICANT = 10.83


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """O ln(O / E) of a cell of the table of counts, with E as expected by chance."""
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def phrases(q: DataFrame, min_questions: int = 2, least: float = SIGNIFICANT, id_col: str = "question_id",
            stems: str = "stems") -> DataFrame:
    """``first``, ``second``, ``occurrences``, ``questions`` and ``score`` of each phrase.

    The score is Dunning's log-likelihood ratio, over all places where two words are neighbours.
    Pairs are counted within their question first, so those that a third of all questions hold stay cheap.
    """
    words = F.col(stems)
    places = F.arrays_zip(F.slice(words, 1, F.size(words) - 1).alias("first"), F.slice(words, 2, F.size(words) - 1).alias("second"))
    own = q.where(F.size(words) > 1).select(id_col, F.inline(places)).groupBy(id_col, "first", "second").agg(F.count("*").alias("k"))
    pairs = checkpointed(own.groupBy("first", "second").agg(F.sum("k").alias("occurrences"), F.count("*").alias("questions")))
    total = F.lit(float(pairs.agg(F.sum("occurrences")).first()[0] or 0))
    starts = pairs.groupBy("first").agg(F.sum("occurrences").cast("double").alias("a"))
    ends = pairs.groupBy("second").agg(F.sum("occurrences").cast("double").alias("b"))
    k, a, b = F.col("occurrences").cast("double"), F.col("a"), F.col("b")
    score = 2 * (_cell(k, a, b, total) + _cell(a - k, a, total - b, total) + _cell(b - k, total - a, b, total)
                 + _cell(total - a - b + k, total - a, total - b, total))
    known = pairs.where(F.col("questions") >= min_questions).join(starts, "first").join(ends, "second")
    return known.where(k * total > a * b).select("first", "second", "occurrences", "questions", score.alias("score")).where(
        F.col("score") >= least)
