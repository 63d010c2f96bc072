"""Values carried along in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_greatest_so_far(rows: DataFrame, key: str, order: list[str], value: str, out: str, own: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the same ``key`` up to each row; with ``own`` false, before it.

    The first column of ``order`` is a time.  Values are carried along within each day first and then from day to day,
    so a key with very many rows is dealt out by its days.  Nulls don't count.
    """
    last = 0 if own else -1
    dated = rows.withColumn("_day", F.to_date(order[0]))
    today = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = dated.groupBy(key, "_day").agg(F.max(value).alias("_most")).select(
        key, "_day", F.max("_most").over(earlier).alias("_before"))
    return (dated.withColumn("_today", F.max(value).over(today)).join(daily, [key, "_day"])
            .withColumn(out, F.greatest("_today", "_before")).drop("_day", "_today", "_before"))
