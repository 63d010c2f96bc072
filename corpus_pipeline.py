"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table with the columns of
``documents``, and is written out before the next one starts, so that a run can be
inspected, and an executor's loss costs no more than its own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.llm import host_rules, packing, repeats, simhash, toxicity
from tagsift.llm.queries import vocabulary
from tagsift.llm.tables import checkpointed, documents, row_and, table
from tagsift.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return host_rules.host_rules(docs, tuple(docs.columns)).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a lexicon learned from those with labels."""
    lexicon = toxicity.learn(docs, table(spark, folder, "labels"))
    scored = row_and(docs, score=toxicity.toxicity(docs["text"], lexicon))
    return scored.where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or without an id if none has any.

    Rows are numbered and grouped by number, so that rows that repeat an id or have none are copies like any other.
    """
    rows = checkpointed(row_and(docs, number=F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select("number", "row.text"), doc_id="number").select(
        F.col("doc_id").alias("number"), F.col("component_id").alias("group"))
    members = checkpointed(groups.join(rows.select("number", "row.doc_id"), "number"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))["number"]
    # Written out like ``members``, so that Spark can split a group with very many copies.
    kept = checkpointed(members.groupBy("group").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1"))
    copies = members.join(kept, "group").where("number <> kept").select("number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere too; characters cut in part go as a whole, and so do documents with nothing left."""
    cut = repeats.without_repeats(docs, readable=True).where("kept <> '' or size(removed) = 0")
    columns = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return cut.select(*[columns[c].alias(c) if c in columns else F.col(f"row.`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and give each piece its place in a training sequence."""
    return packing.pack(packing.pieces(docs, vocabulary(packing.TOKENIZER_FILE)).drop("ids"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packing plan."""
    docs = documents(spark, folder)
    out = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
