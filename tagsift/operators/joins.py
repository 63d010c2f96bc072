"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.session import checkpoint_dir

# A side with at most this many rows is shipped to every task instead of
# shuffling the large side.  Stop words, tags and vocabularies stay far below
# it; beyond it the join falls back to a shuffle join, where adaptive query
# execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000

# Catalog database holding the bucketed tables that cut lineage; its files live
# in the checkpoint folder, apart from the user's own databases.
WORK_DATABASE = "tagsift_work"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a Parquet table in the checkpoint folder.

    One job writes the table and later reads prune columns and push filters
    into it.  (``Dataset.checkpoint`` would run the plan a second time to
    write its files unless the data were cached first.)  The folder is the
    shared one the session names, so the table survives losing an executor.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tagsift-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed_by(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """As :func:`checkpointed`, stored as a table bucketed by ``key``.

    Reading it back keeps the hash partitioning on ``key``, so aggregations
    and joins keyed by it (per-question term counts, per-question scores)
    run without another shuffle.  ``buckets`` defaults to the session's
    shuffle partitions.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = f"{checkpoint_dir(spark).rstrip('/')}/tagsift-tables"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{root}'")
    name = f"{WORK_DATABASE}.t_{uuid.uuid4().hex}"
    df.write.bucketBy(n, key).option("path", f"{root}/{name.split('.')[1]}").saveAsTable(name)
    return spark.table(name)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count runs on ``df`` as given, so pass a materialized (checkpointed)
    side to avoid computing it twice.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
