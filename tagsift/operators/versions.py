"""Newest version of each question."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.operators.timeline import with_greatest_so_far

VERSION_COLUMNS = ["page_id", "position", "fetched_at", "title", "body", "tags",
                   "creation_date", "last_activity_date"]


def latest_versions(items: DataFrame, keys: Sequence[str] = ("question_id",)) -> DataFrame:
    """Keep, per question (or per ``keys``), the item with the latest activity.

    Order: greatest last_activity_date (null is oldest), then later fetched_at,
    then greater page_id, then smaller position.  A late-landed row competes on
    its own values.  Repeated deliveries of a page give equal candidates, so
    the input needs no de-duplication.

    One aggregation keyed by question_id; its map-side partial aggregation
    collapses a hot question to one row per task before the shuffle.
    """
    newest = F.max(F.struct(
        F.col("last_activity_date").alias("_lad"),
        F.col("fetched_at").alias("_fetched"),
        F.col("page_id").alias("_page"),
        (-F.col("position")).alias("_neg_position"),
        *[F.col(c) for c in VERSION_COLUMNS],
    ))
    agg = items.groupBy(*keys).agg(newest.alias("v"))
    return agg.select(*keys, *[F.col("v." + c).alias(c) for c in VERSION_COLUMNS])


def versions_as_of(items: DataFrame, moments: DataFrame) -> DataFrame:
    """The newest version of a question that had been fetched before each moment.

    ``moments`` has columns question_id and ``at``; the result adds page_id and position of the version, null if there was none yet.
    Versions and moments are put in order of time and the newest version so far is carried along, so no
    range of times is joined.
    """
    order = F.struct("last_activity_date", "fetched_at", "page_id", (-F.col("position")).alias("p"))
    fetched = items.select("question_id", F.col("fetched_at").alias("at"), F.lit(1).alias("fetched"), order.alias("v"),
                           *[F.lit(None).alias(c) for c in moments.columns if c not in ("question_id", "at")])
    asked = moments.withColumn("fetched", F.lit(0)).withColumn("v", F.lit(None))
    # A version fetched at the very moment comes after it.
    placed = with_greatest_so_far(fetched.unionByName(asked), "question_id", ["at", "fetched"], "v", "seen").where("fetched = 0")
    return placed.select(*moments.columns, F.col("seen.page_id").alias("page_id"), (-F.col("seen.p")).alias("position"))
