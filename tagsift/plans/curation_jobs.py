"""Jobs that tell people what to look at: questions to fetch, labels to check, and how the model did over time."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsift.operators.corpus import labelled, stem_kept_tokens
from tagsift.operators.joins import broadcast_if_small, checkpointed, checkpointed_by
from tagsift.operators.rocchio import fit, fit_statistics, term_statistics
from tagsift.operators.versions import latest_versions, versions_as_of
from tagsift.plans.inputs import inputs
from tagsift.plans.model_jobs import corpus
from tagsift.sources.pages import feed_items, question_items
from tagsift.sources.requests import current_labels, valid_requests

FOLDS = 5


def fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Questions to fetch next: named by the feed or a curator, and never fetched or active since.

    Each table is reduced to one row per question before the joins, so a
    question that is in most polls or pages costs no more than any other.
    """
    src = inputs(spark, folder)
    # Neither a maximum nor a distinct count changes with repeated deliveries.
    feed = feed_items(src.polls, dedupe=False).groupBy("question_id").agg(
        F.max("last_activity_date").alias("last_active_at"), F.count_distinct("poll_id").alias("polls"))
    fetched = question_items(src.pages, dedupe=False).groupBy("question_id").agg(
        F.max("fetched_at").alias("last_fetched_at"))
    asked = src.labels().select("question_id", F.lit(True).alias("asked"))
    named = feed.join(asked, "question_id", "full").join(fetched, "question_id", "left")
    due = F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < F.col("last_active_at"))
    return named.where(due).select(
        "question_id", "last_fetched_at", "last_active_at", F.coalesce("polls", F.lit(0)).cast("bigint").alias("polls"),
        F.coalesce("asked", F.lit(False)).alias("label_requested"))


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled questions that a model trained without them labels otherwise.

    Questions form five folds by id, and each fold is scored by a model of the other four, which adds up their word
    statistics, so the words of the corpus are counted once.
    ``requests_for_prediction`` tells how many requests had asked for the predicted label.
    """
    fold = F.pmod(F.col("question_id"), F.lit(FOLDS)).cast("int")
    rows = labelled(corpus(spark, folder)).withColumn("fold", fold)
    counted = checkpointed(term_statistics(rows, by=["fold"]))
    sizes = rows.groupBy("fold", "label").count().collect()  # at most one row per fold and label
    scored = []
    for k in range(FOLDS):
        others = Counter()
        for r in sizes:
            others[r["label"]] += r["count"] if r["fold"] != k else 0
        model = fit_statistics(counted.where(F.col("fold") != k), sorted((+others).items()), materialize=True)
        if model.classes:
            scored.append(model.classify(rows.where(F.col("fold") == k)))
    if not scored:  # no labelled question, or all in one fold
        scored = [fit(rows).classify(rows.limit(0))]
    wrong = (reduce(DataFrame.unionByName, scored).join(rows.select("question_id", "label"), "question_id")
             .where("prediction <> label"))
    asked = valid_requests(inputs(spark, folder).requests).groupBy("question_id", F.col("label").alias("prediction")).agg(
        F.count("*").alias("requests"))
    return wrong.join(asked, ["question_id", "prediction"], "left").select(
        "question_id", "label", "prediction", "distance_0", "distance_1",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests_for_prediction"))


def _utc_month(time: Column) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def _with_next_month(versions: DataFrame, order: Column) -> DataFrame:
    """The versions that were a question's newest by ``order`` after their month, with the month of the one that replaced them.

    ``versions`` has at most one row for each question and month; those without a month are left out.
    """
    months = Window.partitionBy("question_id").orderBy("month")
    newest = F.max_by("month", order).over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (versions.where("month is not null").withColumn("newest", newest).where("newest = month")
            .select("question_id", "month", F.lead("month").over(months).alias("next_month"), "stems"))


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How well the model as of each month's start labels the questions first labelled in that month.

    Pages and requests count only from when they arrived; stop words are those of today.  Pages
    are parsed and stemmed once, for each question's newest version of each month.  Each version is stored with the
    month that replaced it, so the corpus at any month's start is a filter of these.
    """
    src = inputs(spark, folder)
    requests = checkpointed(valid_requests(src.requests).withColumn("month", _utc_month(F.col("requested_at"))))
    first = checkpointed(requests.groupBy("question_id").agg(F.min("month").alias("first_month")))
    items = question_items(src.pages, dedupe=False).withColumn("month", _utc_month(F.col("fetched_at")))
    # Texts of other questions are dropped before the newest versions are sorted out.
    asked = items.join(broadcast_if_small(first.select("question_id")), "question_id", "left_semi")
    newest = latest_versions(asked, ["question_id", "month"])
    order = ["last_activity_date", "fetched_at", "page_id", "position"]
    stemmed = stem_kept_tokens(newest, src.stop(), ["question_id", "month"], carry=order, store_by="question_id")
    versions = checkpointed_by(_with_next_month(stemmed, F.struct(*order[:3], -F.col("position"))), "question_id")

    def as_of(month) -> DataFrame:
        known = versions.where((F.col("month") < F.lit(month)) & (F.col("next_month").isNull() | (F.col("next_month") >= F.lit(month))))
        return known.select("question_id", "stems").join(current_labels(requests.where(F.col("month") < F.lit(month))), "question_id")

    months = first.select(F.col("first_month").alias("month"), F.add_months("first_month", 1).alias("next")).distinct()
    results = []
    for month, after in sorted(months.collect()):  # one row per calendar month
        model = fit(as_of(month))
        if not model.classes:
            continue
        test = as_of(after).join(first.where(F.col("first_month") == F.lit(month)), "question_id", "left_semi")
        usual = max(model.classes, key=lambda c: (c[1], c[0]))[0]
        hits = model.classify(test).join(test.select("question_id", "label"), "question_id")
        results.append(hits.agg(F.count("*").alias("scored"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
                                F.count_if(F.col("label") == usual).alias("majority_correct"))
                       .select(F.lit(month).alias("month"), F.lit(model.n).cast("bigint").alias("training"), "*"))
    if not results:
        return spark.createDataFrame([], "month date, training bigint, scored bigint, correct bigint, majority_correct bigint")
    return reduce(DataFrame.unionByName, results).where("scored > 0")


def labels_as_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each label request with the text its curator could see, and whether title or body was edited since.

    Only pages of requested questions are kept, and texts are looked up once the versions are known.
    """
    src = inputs(spark, folder)
    requests = checkpointed(valid_requests(src.requests))
    items = checkpointed(question_items(src.pages, dedupe=False).join(
        requests.select("question_id").distinct(), "question_id", "left_semi"))
    seen = checkpointed(versions_as_of(items, requests.withColumnRenamed("requested_at", "at")))
    key = ["question_id", "page_id", "position"]
    texts = items.join(seen.select(*key).distinct(), key, "left_semi").dropDuplicates(key).select(*key, "title", "body", "tags")
    now = latest_versions(items).select("question_id", F.struct("title", "body").alias("now"))
    return seen.join(texts, key, "left").join(now, "question_id", "left").select(
        "request_id", "question_id", "label", F.col("at").alias("requested_at"), "page_id", "title", "body", "tags",
        F.when(F.col("page_id").isNotNull(), F.struct("title", "body") != F.col("now")).alias("edited_since"))
