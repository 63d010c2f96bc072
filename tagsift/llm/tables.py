"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators.joins import checkpointed

__all__ = ["checkpointed", "documents", "finite", "let", "row_and", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Python workers that start in another folder look for this package where it was found here.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it.

    The optimizer may copy an expression to every place that names it, even
    into a lambda that runs per array element.  A lambda's own variable is
    bound to the finished value instead.
    """
    return F.transform(F.array(value), body)[0]


def row_and(df: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside the whole input row, packed as struct ``row``.

    New columns then never clash with those of the input, and ``row.*``
    gives the input back unchanged.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     *[c.alias(name) for name, c in columns.items()])


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
