"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.llm import (exact_search, host_rules, licenses, neighbours, packing, repeats, resampling, sentence_pieces,
                         simhash, token_counts, toxicity, whitening)
from tagsift.llm.tables import documents, table

# Documents whose label is kept from the lexicon, to test it on.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, judged with the record of its source."""
    judged = host_rules.host_rules(documents(spark, folder), ("doc_id",))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_broke")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels that aren't held out."""
    docs = documents(spark, folder)
    lexicon = toxicity.learn(docs, table(spark, folder, "labels").where(f"not {HELD_OUT}"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte strings that occur elsewhere too."""
    cut = repeats.without_repeats(documents(spark, folder).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return cut.select("row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return sentence_pieces.encoded(documents(spark, folder), vocabulary(sentence_pieces.MODEL_FILE))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    cut = packing.pieces(documents(spark, folder), vocabulary(packing.TOKENIZER_FILE))
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    counted = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), vocabulary(token_counts.TOKENIZER_FILE)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that are licence notices."""
    return licenses.license_notices(documents(spark, folder))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents, drawn by how much they read like those labelled as good."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return resampling.resampled(documents(spark, folder), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first four principal components, with variance 1 on each."""
    rows = whitening.whitened(table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def best_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings with the highest scores for every hundredth one, exactly."""
    vectors = table(spark, folder, "embeddings")
    return exact_search.top_scores(vectors, vectors.where("vec_id % 100 = 0"))
