"""Vocabulary words that rare words may be misspellings of.

Two words are one edit apart if one becomes the other by inserting, deleting or replacing a character, or by
swapping two neighbours.  Then both share a form with at most one character left out, and long ones also share
their beginning or their end.  Words are joined by these forms, so only likely pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 4

# From this length on, words are found by their halves: their forms would take space that grows with the square of the length.
LONG = 40


def _shortened(word: Column) -> Column:
    """The word, and the word without each of its characters."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(word)),
                           lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) <= LONG + 1, F.array_distinct(F.concat(F.array(word), left_out))).otherwise(F.array().cast("array<string>"))


def _halves(word: Column, length: Column) -> Column:
    """Beginning and end of a word of which an edit leaves one alone, if the word that is edited has ``length`` characters."""
    half = F.floor(length / 2).cast("int")
    return F.array(F.concat_ws(" ", F.lit("begins"), length, F.substring(word, F.lit(1), half - 1)),
                   F.concat_ws(" ", F.lit("ends"), length, F.right(word, length - half)))


def _if_long(word: Column, halves: Column) -> Column:
    return F.when(F.length(word) >= LONG, halves).otherwise(F.array().cast("array<string>"))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two words are exactly one edit apart."""
    letters = [F.regexp_extract_all(w, F.lit("(?s)."), F.lit(0)) for w in (a, b)]
    differ = F.filter(F.transform(letters[0], lambda x, i: F.struct(i.alias("i"), x.alias("x"), F.get(letters[1], i).alias("y"))),
                      lambda p: p["x"] != p["y"])
    one, two = F.get(differ, 0), F.get(differ, 1)
    swapped = (F.length(a) == F.length(b)) & (F.size(differ) == 2) & (two["i"] == one["i"] + 1) & (one["x"] == two["y"]) & (one["y"] == two["x"])
    apart = F.levenshtein(a, b, 2)
    return (apart == 1) | ((apart == 2) & swapped)


def spellings(dictionary: DataFrame, min_df: int = 2, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word``, ``suggestion``, its ``df`` and the number of ``candidates`` of each rare word that has one.

    ``dictionary`` has columns word and df.  Words in fewer than ``min_df`` questions are rare, the others candidates.  The
    suggestion is the most frequent candidate; of equally frequent ones, the first in order.
    """
    word, length = F.col("word"), F.length("word")
    rare = dictionary.where((F.col("df") < min_df) & (length >= min_length)).select(
        word, F.explode(F.concat(_shortened(word), _if_long(word, _halves(word, length)))).alias("form"))
    near = F.flatten(F.array(*[_halves(word, length + k) for k in (-1, 0, 1)]))
    known = dictionary.where((F.col("df") >= min_df) & (length >= min_length - 1)).select(
        word.alias("candidate"), "df", F.explode(F.concat(_shortened(word), _if_long(word, near))).alias("form"))
    pairs = rare.join(known, "form").select("word", "candidate", "df").distinct().where(_one_edit(F.col("word"), F.col("candidate")))
    best = F.min(F.struct((-F.col("df")).alias("n"), "candidate"))
    return pairs.groupBy("word").agg(best.alias("best"), F.count("*").alias("candidates")).select(
        "word", F.col("best.candidate").alias("suggestion"), (-F.col("best.n")).alias("df"), "candidates")
