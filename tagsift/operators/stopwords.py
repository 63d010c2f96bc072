"""Stop words: the default list, learned tags, membership and removal.

A token is dropped when it equals a stop word exactly (case-sensitive, before
stemming).  The stop set is the default English list, the stored stop table
and every tag seen, so a tag such as ``list`` removes ``list`` but not
``lists``, and tags such as ``c#`` never match a cleaned token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators.joins import broadcast_if_small, checkpointed

# The seed list is Spark's own English list with one word taken out, so that
# "how" questions keep that word.
KEPT_FROM_DEFAULT = ("how",)

# Up to so many stop words are named in the filter itself, so that tokens stay in their arrays.
LISTED_WORDS = 5000


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Spark's built-in English stop words without ``how`` (column ``stopword``)."""
    from pyspark.ml.feature import StopWordsRemover

    words = [w for w in StopWordsRemover.loadDefaultStopWords("english") if w not in KEPT_FROM_DEFAULT]
    # As literals, so that no Python worker has to start for them.
    return spark.range(1).select(F.explode(F.array(*map(F.lit, words))).alias("stopword"))


def stop_set(spark: SparkSession, stop_list: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Distinct union of the default list, the stored stop table and ``tags`` (column ``tag``)."""
    parts = default_stop_words(spark).unionByName(stop_list.select("stopword"))
    if tags is not None:
        parts = parts.unionByName(tags.select(F.col("tag").alias("stopword")))
    return parts.where(F.col("stopword").isNotNull()).distinct()


def ordered_stop_set(spark: SparkSession, stop_list: DataFrame, tagged: DataFrame) -> DataFrame:
    """Stop words with the time from which each applies (column ``since``).

    ``tagged`` has columns tag and at (the time of a row carrying the tag).
    Default and stored words apply always (``since`` null); a tag applies from
    its first appearance, unless it is also a stored or default word.
    """
    always = (default_stop_words(spark).unionByName(stop_list.select("stopword"))
              .select("stopword", F.lit(None).cast("timestamp").alias("since"), F.lit(True).alias("always")))
    learned = tagged.select(F.col("tag").alias("stopword"), F.col("at").alias("since"), F.lit(False).alias("always"))
    merged = always.unionByName(learned).where(F.col("stopword").isNotNull())
    agg = merged.groupBy("stopword").agg(F.max("always").alias("always"), F.min("since").alias("since"))
    return agg.select("stopword", F.when(F.col("always"), F.lit(None).cast("timestamp"))
                      .otherwise(F.col("since")).alias("since"))


def prepared_stop_side(stop: DataFrame) -> DataFrame:
    """Materialize a stop set once and broadcast it when its size allows."""
    renamed = stop.withColumnRenamed("stopword", "_stop")
    return broadcast_if_small(checkpointed(renamed))


def flag_stop_words(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """For each distinct token (column ``token``), whether it is a stop word."""
    side = prepared_stop_side(stop.select("stopword"))
    distinct = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    joined = distinct.join(side, distinct["token"] == side["_stop"], "left")
    return joined.select("token", F.col("_stop").isNotNull().alias("is_stop"))


def explode_tokens(df: DataFrame, keys: list[str], tokens: str = "tokens",
                   carry: list[str] | None = None) -> DataFrame:
    """One row per token occurrence (``pos``, ``token``); a row with no token keeps one row with nulls."""
    cols = [F.col(k) for k in keys + (carry or [])]
    return df.select(*cols, F.posexplode_outer(F.col(tokens)).alias("pos", "token"))


def mark_stop_tokens(exploded: DataFrame, stop_side: DataFrame, order_col: str | None = None) -> DataFrame:
    """Left-join token occurrences to a prepared stop side; adds boolean ``is_stop``.

    With ``order_col`` the stop side must carry ``since``: a word stops a row
    only when ``since`` is null or not after the row's ``order_col``.
    """
    cond = exploded["token"] == stop_side["_stop"]
    if order_col is not None:
        cond = cond & (stop_side["since"].isNull() | (exploded[order_col] >= stop_side["since"]))
    joined = exploded.join(stop_side, cond, "left")
    return joined.withColumn("is_stop", F.col("_stop").isNotNull()).drop("_stop", *(["since"] if order_col else []))


def regroup_tokens(marked: DataFrame, keys: list[str], value: str, out: str,
                   carry: list[str] | None = None) -> DataFrame:
    """Collect the kept values back into one ordered array per key.

    Rows whose ``value`` is null (stop words, or a row with no token) are left
    out of the array but keep their key, so a row with nothing left gets an
    empty array.  Each group is one document, bounded by its length.
    """
    kept = F.when(F.col(value).isNotNull(), F.struct(F.col("pos"), F.col(value).alias("v")))
    aggs = [F.first(c).alias(c) for c in (carry or [])]
    grouped = marked.groupBy(*keys).agg(*aggs, F.array_sort(F.collect_list(kept)).alias("_kept"))
    return grouped.select(*keys, *(carry or []), F.transform(F.col("_kept"), lambda x: x["v"]).alias(out))


def _without(tokens: str, words: list, order_col: str | None) -> Column:
    """``tokens`` without the listed stop words; with ``order_col`` a word that has a ``since`` counts from then on."""
    always = [r["stopword"] for r in words if r["since"] is None]
    later = {r["stopword"]: r["since"] for r in words if r["since"] is not None}
    since = F.create_map(*[F.lit(x) for entry in later.items() for x in entry])

    def kept(token: Column) -> Column:
        stopped = token.isin(always)
        if later:
            in_time = F.unix_micros(F.col(order_col).cast("timestamp")) >= F.try_element_at(since, token)
            stopped = stopped | (token.isin(list(later)) & F.coalesce(in_time, F.lit(False)))
        return token.isNotNull() & ~stopped

    return F.coalesce(F.filter(tokens, kept), F.array().cast("array<string>"))


def remove_stop_words(df: DataFrame, stop: DataFrame, keys: list[str], tokens: str = "tokens",
                      carry: list[str] | None = None, order_col: str | None = None) -> DataFrame:
    """Drop every stop word from ``tokens``, keeping order and repeats.

    ``stop`` has column ``stopword`` (and ``since`` when ``order_col`` is
    given).  Returns keys, carried columns and the filtered ``tokens``.

    A stop set of usual size is applied to each array as it is.  Only a very large one is joined to the single tokens, which
    then have to be sorted back into their arrays.
    """
    side_cols = ["stopword"] + (["since"] if order_col else [])
    stop = checkpointed(stop.select(*side_cols))
    since = F.unix_micros("since") if order_col else F.lit(None).cast("long")
    words = stop.where("stopword is not null").select("stopword", since.alias("since")).limit(LISTED_WORDS + 1).collect()
    if len(words) <= LISTED_WORDS:
        return df.select(*keys, *(carry or []), _without(tokens, words, order_col).alias(tokens))
    side = broadcast_if_small(stop.withColumnRenamed("stopword", "_stop"))
    carry_all = (carry or []) + ([order_col] if order_col and order_col not in (carry or []) else [])
    exploded = explode_tokens(df, keys, tokens, carry_all)
    marked = mark_stop_tokens(exploded, side, order_col)
    marked = marked.withColumn("token", F.when(~F.col("is_stop"), F.col("token")))
    return regroup_tokens(marked, keys, "token", tokens, carry)
