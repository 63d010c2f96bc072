"""Bursts of activity: stretches of time in which a question is active again within a day.

Polls land in any order.  A late one can lengthen a burst or join two, so no watermark closes them.  Instead a
micro-batch counts again from the first burst on that its new activities touch: the last burst of a question as a
rule, and earlier ones only when a poll is late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagsift.operators.joins import checkpointed
from tagsift.operators.store import QuestionStore
from tagsift.operators.timeline import with_greatest_so_far
from tagsift.sources.pages import feed_items
from tagsift.streaming.feed import read_polls, run_batches
from tagsift.streaming.lookup import rows_of


GAP_SECONDS = 24 * 3600

ACTIVITIES = "question_id long, at timestamp, poll_id long"
BURSTS = "question_id long, started_at timestamp, ended_at timestamp, activities long, polls long, step long"


def _gap() -> Column:
    """Activities this far apart belong to different bursts."""
    return F.make_dt_interval(secs=F.lit(GAP_SECONDS))


def bursts_of(activities: DataFrame) -> DataFrame:
    """The bursts of a table of activities (question_id, at) and the polls (poll_id) that report them."""
    times = activities.select("question_id", "at").distinct()
    after = with_greatest_so_far(times, "question_id", ["at"], "at", "last", own=False)
    opened = after.withColumn("opened", F.when(F.col("last").isNull() | (F.col("at") >= F.col("last") + _gap()), F.col("at")))
    placed = with_greatest_so_far(opened, "question_id", ["at"], "opened", "started_at").select("question_id", "at", "started_at")
    return activities.join(placed, ["question_id", "at"]).groupBy("question_id", "started_at").agg(
        F.max("at").alias("ended_at"), F.count_distinct("at").alias("activities"), F.count_distinct("poll_id").alias("polls"))


@dataclass
class BurstStream:
    """Keep the bursts of every question in the feed up to date in ``store``."""

    spark: SparkSession
    store: QuestionStore

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.store.read(table, T.StructType.fromDDL(schema))

    @staticmethod
    def _newest(bursts: DataFrame) -> DataFrame:
        """Bursts as they stand; one that became part of another has a last row without activities."""
        last = F.max_by(F.struct("ended_at", "activities", "polls"), "step").alias("b")
        return bursts.groupBy("question_id", "started_at").agg(last).select("question_id", "started_at", "b.*").where("activities is not null")

    def process(self, polls: DataFrame, batch_id: int = 0) -> None:
        items = feed_items(polls, dedupe=False).where("last_activity_date is not null").select(
            "question_id", F.col("last_activity_date").alias("at"), "poll_id")
        reported = checkpointed(items.distinct())
        known = rows_of(self._read("activities", ACTIVITIES), reported)
        new = checkpointed(reported.join(known, ["question_id", "at", "poll_id"], "left_anti"))
        first = new.groupBy("question_id").agg(F.min("at").alias("first"))
        bursts = self._read("bursts", BURSTS)
        touched = checkpointed(self._newest(rows_of(bursts, new)).join(first, "question_id").where(F.col("ended_at") > F.col("first") - _gap()))
        opened = touched.groupBy("question_id").agg(F.min("started_at").alias("opened"))
        since = checkpointed(first.join(opened, "question_id", "left").select("question_id", F.least("first", "opened").alias("since")))
        again = known.join(since, "question_id").where("at >= since").drop("since").unionByName(new)
        found = checkpointed(bursts_of(checkpointed(again)))
        gone = touched.join(found, ["question_id", "started_at"], "left_anti").select(
            "question_id", "started_at", *[F.lit(None).cast(t).alias(c) for c, t in (("ended_at", "timestamp"), ("activities", "long"), ("polls", "long"))])
        step = (bursts.agg(F.max("step")).first()[0] or 0) + 1
        self.store.commit(added={"activities": new, "bursts": found.unionByName(gone).withColumn("step", F.lit(step).cast("long"))})

    def start(self, polls_path: str, checkpoint: str, max_files_per_trigger: int = 1, **trigger) -> StreamingQuery:
        return run_batches(read_polls(self.spark, polls_path, max_files_per_trigger), self.process, checkpoint, **trigger)

    def result(self) -> DataFrame:
        """question_id, started_at, ended_at, activities and polls of every burst."""
        return self._newest(self._read("bursts", BURSTS))
