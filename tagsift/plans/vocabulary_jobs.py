"""Jobs that look after the vocabulary: phrases to add as terms, and words that may be misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsift.operators.joins import checkpointed
from tagsift.operators.phrases import phrases
from tagsift.operators.spelling import spellings
from tagsift.plans.inputs import inputs
from tagsift.plans.model_jobs import document_frequency


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of neighbouring stems that occur together far more often than chance, over all questions."""
    return phrases(inputs(spark, folder).corpus())


def suggest_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary word that each stem too rare for the model may be a misspelling of."""
    return spellings(checkpointed(document_frequency(spark, folder)))
