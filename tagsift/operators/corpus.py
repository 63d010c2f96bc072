"""The question corpus: newest version of each question, as stems, with its label.

This is the table every model and dictionary job starts from.  The newest
versions are cleaned and tokenized in native expressions.  Their distinct tokens,
without stop words, are stemmed once each; the occurrences get their stems through a
(size-checked) broadcast join and are collected back in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.porter import with_porter_stem
from tagsift.functions.text import clean_tokens
from tagsift.operators.joins import broadcast_if_small, checkpointed, checkpointed_by
from tagsift.operators.stopwords import explode_tokens, prepared_stop_side, regroup_tokens


def tokens_of(items: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Clean tokens of each item's title and body (column ``tokens``)."""
    return items.select(*keys, *(carry or []), clean_tokens("title", "body").alias("tokens"))


def stem_kept_tokens(items: DataFrame, stop: DataFrame, keys: list[str],
                     carry: list[str] | None = None, order_col: str | None = None,
                     side: DataFrame | None = None, store_tokens: bool = True, store_by: str | None = None) -> DataFrame:
    """Tokens of each item without stop words, replaced by their stems (column ``stems``).

    Each distinct token is stemmed once.  As tokens are read twice for that, they are stored in between, unless
    ``store_tokens`` is false; then ``items`` is computed twice and the result keeps its partitioning.
    A row for each word takes many times the room of stored tokens.  So large tables are best stored by one of their
    ``keys``, ``store_by``: each task then holds the words of one bucket instead of a whole file, and none are shuffled.
    ``side`` is a stop side already prepared with ``prepared_stop_side``; a
    stream passes it to avoid preparing the same stop set in every batch.
    """
    side_cols = ["stopword"] + (["since"] if order_col else [])
    if side is None:
        side = prepared_stop_side(stop.select(*side_cols))
    carry_all = (carry or []) + ([order_col] if order_col else [])
    toks = tokens_of(items, keys, carry_all)
    if store_tokens:
        toks = checkpointed_by(toks, store_by) if store_by else checkpointed(toks)
    stems = broadcast_if_small(checkpointed(stems_of_tokens(toks, side, order_col)))
    exploded = explode_tokens(toks, keys, "tokens", carry_all)
    kept = exploded.join(stems, exploded["token"] == stems["_token"], "left")
    if order_col:
        kept = kept.withColumn("stem", F.when(F.col("until").isNull() | (F.col(order_col) < F.col("until")), F.col("stem")))
    return regroup_tokens(kept, keys, "stem", "stems", carry)


def stems_of_tokens(toks: DataFrame, side: DataFrame, order_col: str | None = None) -> DataFrame:
    """Each distinct token that isn't a stop word, once, with its stem (columns ``_token``, ``stem``).

    With ``order_col`` a token that becomes a stop word at some time is there too, with that time as ``until``.
    """
    distinct = toks.select(F.explode("tokens").alias("_token")).distinct()
    known = distinct.join(side, distinct["_token"] == side["_stop"], "left")
    kept = F.col("_stop").isNull() | F.col("since").isNotNull() if order_col else F.col("_stop").isNull()
    until = [F.col("since").alias("until")] if order_col else []
    return with_porter_stem(known.where(kept).select("_token", *until), "_token", "stem")


def preprocess(latest: DataFrame, stop: DataFrame, labels: DataFrame | None = None, store_tokens: bool = False) -> DataFrame:
    """The corpus Q: question_id, stems, tags, label (null when unlabelled).

    ``latest`` is one row per question (see ``latest_versions``), ``stop`` the
    stop set (column ``stopword``) and ``labels`` the labels in force
    (question_id, label).  ``store_tokens`` is that of :func:`stem_kept_tokens`.
    """
    q = stem_kept_tokens(latest, stop, ["question_id"], carry=["tags"], store_tokens=store_tokens)
    if labels is None:
        return q.withColumn("label", F.lit(None).cast("int"))
    return q.join(labels.select("question_id", "label"), "question_id", "left")


def labelled(q: DataFrame) -> DataFrame:
    """Rows of the corpus that carry a label."""
    return q.where(F.col("label").isNotNull())


def unlabelled(q: DataFrame) -> DataFrame:
    """Rows of the corpus without a label."""
    return q.where(F.col("label").isNull())
