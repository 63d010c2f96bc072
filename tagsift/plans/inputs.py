"""Loading the input tables and building the shared corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagsift.operators.corpus import preprocess
from tagsift.operators.joins import broadcast_if_small, checkpointed, checkpointed_by
from tagsift.operators.stopwords import stop_set
from tagsift.operators.versions import latest_versions
from tagsift.sources.pages import all_tags, distinct_table_pages, question_items, read_table, spread
from tagsift.sources.requests import current_labels


@dataclass
class Inputs:
    spark: SparkSession
    folder: str

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", columns)

    @property
    def pages(self) -> DataFrame:
        return spread(self.table("question_pages", ["page_id", "requested_id", "fetched_at", "payload"]))

    @property
    def polls(self) -> DataFrame:
        return self.table("feed_polls", ["poll_id", "polled_at", "payload"])

    @property
    def requests(self) -> DataFrame:
        return self.table("label_requests", ["request_id", "question_id", "label", "requested_at", "curator"])

    @property
    def store(self) -> DataFrame:
        return self.table("question_store", ["id", "body", "tags", "label"])

    @property
    def stop_list(self) -> DataFrame:
        return self.table("stop_list", ["stopword"])

    # ----- derived tables -----------------------------------------------------------------
    def items(self) -> DataFrame:
        """Every distinct page item."""
        return question_items(distinct_table_pages(self.pages), dedupe=False)

    def latest(self) -> DataFrame:
        """Newest version of each question; copies of a page need no de-duplication here."""
        return latest_versions(question_items(self.pages, dedupe=False))

    def stop(self) -> DataFrame:
        """The stop set: default words, the stored stop list and every tag seen."""
        return stop_set(self.spark, self.stop_list, all_tags(self.pages))

    def labels(self) -> DataFrame:
        return current_labels(self.requests)

    def corpus(self) -> DataFrame:
        """The corpus Q: question_id, stems, tags, label."""
        return preprocess(self.latest(), self.stop(), self.labels())

    def stored_corpus(self) -> DataFrame:
        """The corpus, computed once and stored bucketed by question_id, for jobs that read it several times."""
        return checkpointed_by(preprocess(self.latest(), self.stop(), self.labels(), store_tokens=True), "question_id")

    def training_corpus(self, stop: DataFrame) -> DataFrame:
        """The labelled questions of :meth:`stored_corpus` only, for jobs that fit a model and need no other; ``stop`` is the stop set."""
        labels = checkpointed(self.labels())
        wanted = broadcast_if_small(labels.select("question_id"))
        newest = latest_versions(question_items(self.pages, dedupe=False).join(wanted, "question_id", "left_semi"))
        return checkpointed_by(preprocess(newest, stop, labels, store_tokens=True), "question_id")


def inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder.rstrip("/"))
