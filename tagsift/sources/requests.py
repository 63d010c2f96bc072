"""Curator label requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_LABELS = (0, 1)


def valid_requests(requests: DataFrame, valid_labels=VALID_LABELS) -> DataFrame:
    """Each distinct request for one of ``valid_labels``."""
    return (requests.where(F.col("label").isin(*valid_labels))
            .select("question_id", "request_id", "requested_at", "label")
            .dropDuplicates(["request_id"]))


def current_labels(requests: DataFrame, valid_labels=VALID_LABELS) -> DataFrame:
    """The label in force for each question: its latest valid request wins.

    Repeated deliveries of a request count once; labels outside
    ``valid_labels`` (and nulls) are ignored.  The latest request is the one
    with the greatest ``requested_at``, ties going to the greater request id.
    Columns: question_id, label, request_id, requests (distinct valid requests).
    """
    valid = valid_requests(requests, valid_labels)
    latest = F.max(F.struct("requested_at", "request_id", "label"))
    agg = valid.groupBy("question_id").agg(latest.alias("m"), F.count("*").alias("requests"))
    return agg.select("question_id", F.col("m.label").cast("int").alias("label"),
                      F.col("m.request_id").alias("request_id"), "requests")
