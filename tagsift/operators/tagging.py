"""Further tags for questions: those whose centroids lie nearest.

The model is that of ``rocchio`` with tags as its classes.  A question counts in the class of each of its tags, but
once in N and df.  There can be very many tags, so centroids are rows (word, tag, weight), and a question is compared only
with tags that share a word with it.  To all others its distance is ``sqrt(|c|^2 + |q|^2)``, so of these only the
few with the shortest centroids can be near.

Questions and tags that share a word are far more than either, so their products are never shuffled: the centroids go to
the questions, in as many parts as their size needs, and of each part only a question's nearest tags are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.operators.features import idf, term_frequency
from tagsift.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, checkpointed, checkpointed_by

# Distances that are equal when rounded to so many decimals are ties.
DECIMALS = 6

# Rows of centroids that are sent to all tasks at once.
PART_ROWS = BROADCAST_MAX_ROWS

SHARED = "array<struct<tag:string,norm_sq:double,dot:double>>"


def _own_tags(tags: Column) -> Column:
    """The distinct tags of a question; null is none."""
    return F.array_distinct(F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda t: t.isNotNull()))


def _shortest(lengths: DataFrame, n: int, longest_question: float) -> Column:
    """The ``n`` tags with the shortest centroids, and those that may tie with them, as an array of (tag, norm_sq, dot = 0)."""
    rows = lengths.orderBy("norm_sq", "tag").limit(n).collect()
    if rows:
        last = rows[-1]["norm_sq"]
        margin = 4 * 10.0 ** -DECIMALS * (1 + (last + longest_question) ** 0.5)
        rows = lengths.where(F.col("norm_sq") <= last + margin).collect()
    entries = [F.struct(F.lit(r["tag"]).alias("tag"), F.lit(r["norm_sq"]).alias("norm_sq"), F.lit(0.0).alias("dot")) for r in rows]
    return F.array(*entries).cast(SHARED)


def _place(c: Column) -> Column:
    """What tags are ranked by, smallest first; takes the question's ``length_sq`` from the row."""
    distance = F.sqrt(F.greatest(F.lit(0.0), c["norm_sq"] + F.col("length_sq") - 2 * c["dot"]))
    return F.struct(F.round(distance, DECIMALS).alias("rounded"), c["tag"].alias("tag"), distance.alias("distance"), c.alias("c"))


def _nearest(tags: Column, k: int) -> Column:
    """The ``k`` nearest of ``tags`` that aren't among the question's ``own``."""
    others = F.filter(tags, lambda c: ~F.array_contains(F.col("own"), c["tag"]))
    return F.slice(F.array_sort(F.transform(others, _place)), 1, k)


def nearest_tags(q: DataFrame, k: int = 5, min_df: int = 2) -> DataFrame:
    """``question_id``, ``rank`` from 1, ``tag`` and ``distance`` of the ``k`` nearest tags that a question doesn't have.

    ``q`` has one row per question_id, with ``stems`` and ``tags``, and is best stored by question_id.  Of tied tags the first in
    order comes first.  Questions without any word of the model get the tags with the shortest centroids.
    """
    questions = q.select("question_id", _own_tags(F.col("tags")).alias("own"))
    sizes = checkpointed(questions.select(F.explode("own").alias("tag")).groupBy("tag").agg(F.count("*").alias("questions")))
    seen = questions.agg(F.count(F.when(F.size("own") > 0, 1)).alias("n"), F.max(F.size("own")).alias("most")).first()

    tf = term_frequency(q.select("question_id", "stems", _own_tags(F.col("tags")).alias("own")), carry=["own"])
    df = tf.where(F.size("own") > 0).groupBy("word").agg(F.count("*").alias("df")).where(F.col("df") >= min_df)
    words = broadcast_if_small(checkpointed(df.select("word", idf(seen["n"], F.col("df")).alias("idf"))))
    terms = checkpointed_by(tf.join(words, "word").select("question_id", "own", "word", (F.col("tf") * F.col("idf")).alias("weight")),
                            "question_id")

    sums = terms.select("word", "weight", F.explode("own").alias("tag")).groupBy("tag", "word").agg(F.sum("weight").alias("total"))
    centroids = checkpointed(sums.join(broadcast_if_small(sizes), "tag").select(
        "tag", "word", (F.col("total") / F.col("questions")).alias("part")))
    norms = centroids.groupBy("tag").agg(F.sum(F.col("part") ** 2).alias("norm_sq"))
    lengths = checkpointed(sizes.join(norms, "tag", "left").select("tag", F.coalesce("norm_sq", F.lit(0.0)).alias("norm_sq")))
    norm_of = terms.groupBy("question_id").agg(F.sum(F.col("weight") ** 2).alias("length_sq"))
    shortest = _shortest(lengths, k + (seen["most"] or 0), norm_of.agg(F.max("length_sq")).first()[0] or 0.0)
    sized = questions.join(norm_of, "question_id", "left").withColumn("length_sq", F.coalesce("length_sq", F.lit(0.0)))

    parts = max(1, -(-centroids.count() // PART_ROWS))

    def shared(part: int) -> DataFrame:
        """The nearest tags of one part of all tags, for the questions that share a word with them."""
        chosen = F.pmod(F.hash("tag"), F.lit(parts)) == part
        side = centroids.where(chosen).groupBy("word").agg(F.collect_list(F.struct("tag", "part")).alias("c"))
        products = terms.join(F.broadcast(side), "word").select("question_id", "weight", F.inline("c"))
        dots = products.groupBy("question_id", "tag").agg(F.sum(F.col("weight") * F.col("part")).alias("dot"))
        met = dots.join(F.broadcast(lengths.where(chosen)), "tag").groupBy("question_id").agg(
            F.collect_list(F.struct("tag", "norm_sq", "dot")).alias("shared"))
        near = sized.join(met, "question_id").select("question_id", _nearest(F.col("shared"), k).alias("near"))
        return near.select("question_id", F.transform("near", lambda n: n["c"]).alias("shared"))

    found = reduce(DataFrame.unionByName, map(shared, range(parts)))
    if parts > 1:
        found = found.groupBy("question_id").agg(F.flatten(F.collect_list("shared")).alias("shared"))
    near = sized.join(found, "question_id", "left").select(
        "question_id", "own", "length_sq", F.coalesce("shared", F.array().cast(SHARED)).alias("shared"), shortest.alias("shortest"))
    # Sharing words only brings a tag nearer.  So one that was left out above for k nearer ones stays behind them here.
    listed = near.withColumn("listed", F.transform("shared", lambda c: c["tag"]))
    rest = F.filter("shortest", lambda c: ~F.array_contains(F.col("listed"), c["tag"]))
    best = listed.select("question_id", "own", "length_sq", F.concat("shared", rest).alias("tags")).select(
        "question_id", F.posexplode(_nearest(F.col("tags"), k)).alias("place", "near"))
    return best.select("question_id", (F.col("place") + 1).alias("rank"), "near.tag", "near.distance")
