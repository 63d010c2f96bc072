"""Nearest-centroid (Rocchio) classification over TF-IDF vectors.

Model, with the default options:

* N is the number of labelled questions and df(w) the number of them that
  contain w; the vocabulary V is every word with df >= 2.
* A question's weight for w is ``q(w) = tf(w) * ln(N / df(w))``.
* The centroid of label l is the mean of q over the label's questions, with
  absent words as 0; only words of V count.
* The distance to a centroid is Euclidean over V, computed sparsely as
  ``sqrt(max(0, |c|^2 + |q|^2 - 2 q.c))``, so a question with no word of V lies
  at distance ``|c|``.
* The prediction is the label with the smallest distance; a tie goes to the
  higher label.

Options reproduce older arithmetic for comparison: ``integer_idf`` truncates
``N / df`` before the logarithm, ``vocabulary_divisor`` divides the centroid
sums by the size of V instead of the class size, and ``truncate`` floors the
distances to whole numbers before comparing them.

Fitting is one aggregation keyed by word over the sparse term rows (df and the
per-label tf sums together), checkpointed.  Only per-label scalars (class
size, centroid norm) and N reach the driver; their number is the number of
classes.  Scoring joins the question's term rows to the per-word model table,
broadcast when its checked size allows, and aggregates per question without
ever forming a documents x vocabulary product.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators.features import idf as idf_expr
from tagsift.operators.features import term_frequency
from tagsift.operators.joins import BROADCAST_MAX_ROWS, checkpointed


@dataclass
class RocchioModel:
    """A fitted model: per-word table plus per-class scalars.

    ``terms`` has one row per vocabulary word: word, df, idf, ``weights``, an
    array of (label, weight) for the labels whose questions use the word, and
    ``sums``, the same entries before dividing (label, weight_sum).
    ``classes`` lists (label, questions, norm_sq) in label order.
    """

    terms: DataFrame
    classes: list[tuple[int, int, float]]
    n: int
    vocabulary_size: int
    options: dict = field(default_factory=dict)

    # ----- views -----------------------------------------------------------------
    def centroids(self) -> DataFrame:
        """label, word, weight for each word a label uses."""
        ex = self.terms.select("word", F.explode("weights").alias("c"))
        return ex.select(F.col("c.label").alias("label"), "word", F.col("c.weight").alias("weight"))

    def centroid_sums(self) -> DataFrame:
        """label, word, weight_sum: the sum of tf * idf over the label's questions."""
        ex = self.terms.select("word", F.explode("sums").alias("c"))
        return ex.select(F.col("c.label").alias("label"), "word", F.col("c.weight_sum").alias("weight_sum"))

    def vocabulary(self) -> DataFrame:
        """word, df of every vocabulary word."""
        return self.terms.select("word", "df")

    def class_sizes(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(lab, cnt) for lab, cnt, _ in self.classes], "label int, questions bigint")

    # ----- scoring -----------------------------------------------------------------
    def distances(self, questions: DataFrame, id_col: str = "question_id", stems: str = "stems") -> DataFrame:
        """id and ``distances``: array of (label, distance) in label order, one per class."""
        tf = term_frequency(questions.select(id_col, stems), id_col, stems)
        weight_of = F.map_from_entries("weights")
        side = self.terms.select("word", "idf", *[F.try_element_at(weight_of, F.lit(label)).alias(f"weight_{i}")
                                                  for i, (label, _, _) in enumerate(self.classes)])
        if self.vocabulary_size <= BROADCAST_MAX_ROWS:
            side = F.broadcast(side)
        joined = tf.join(side, "word")
        q = F.col("tf") * F.col("idf")
        dots = [F.sum(q * F.col(f"weight_{i}")).alias(f"dot_{i}") for i in range(len(self.classes))]
        stats = joined.groupBy(id_col).agg(F.sum(q * q).alias("qq"), *dots)
        base = questions.select(id_col).join(stats, id_col, "left")
        qq = F.coalesce(F.col("qq"), F.lit(0.0))
        per_class = []
        for i, (label, _, norm_sq) in enumerate(self.classes):
            dot = F.coalesce(F.col(f"dot_{i}"), F.lit(0.0))
            d = F.sqrt(F.greatest(F.lit(0.0), F.lit(float(norm_sq)) + qq - F.lit(2.0) * dot))
            if self.options.get("truncate"):
                d = F.floor(d).cast("bigint")
            per_class.append(F.struct(F.lit(label).alias("label"), d.alias("distance")))
        arr = F.array(*per_class) if per_class else F.array().cast(
            "array<struct<label:int,distance:double>>")
        return base.select(id_col, arr.alias("distances"))

    def classify(self, questions: DataFrame, id_col: str = "question_id", stems: str = "stems",
                 labels=(0, 1)) -> DataFrame:
        """id, distance_<l> for each label in ``labels`` (null when the class is absent), prediction."""
        d = self.distances(questions, id_col, stems)
        as_map = F.map_from_entries(F.col("distances"))
        nearest = F.array_min(F.transform(F.col("distances"),
                                          lambda x: F.struct(x["distance"].alias("d"), (-x["label"]).alias("nl"))))
        return d.select(
            id_col,
            *[F.try_element_at(as_map, F.lit(lab)).alias(f"distance_{lab}") for lab in labels],
            (-nearest["nl"]).cast("int").alias("prediction"))

    # ----- persistence -----------------------------------------------------------------
    def save(self, path: str) -> None:
        """Write the model: terms, centroids, vocabulary, classes and corpus scalars."""
        spark = self.terms.sparkSession
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        self.centroids().write.mode("overwrite").parquet(f"{path}/centroids")
        self.vocabulary().write.mode("overwrite").parquet(f"{path}/vocabulary")
        spark.createDataFrame(self.classes, "label int, questions bigint, norm_sq double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/classes")
        meta = json.dumps({"n": self.n, "vocabulary_size": self.vocabulary_size, "options": self.options})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RocchioModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        classes = [(r["label"], r["questions"], r["norm_sq"])
                   for r in spark.read.parquet(f"{path}/classes").orderBy("label").collect()]
        return RocchioModel(spark.read.parquet(f"{path}/terms"), classes, meta["n"],
                            meta["vocabulary_size"], meta["options"])


def term_statistics(labelled: DataFrame, id_col: str = "question_id", stems: str = "stems",
                    label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Sufficient statistics of a labelled corpus: word, label, docs, tf_sum; kept apart for the columns ``by``.

    ``docs`` counts the label's questions containing the word and ``tf_sum``
    sums its counts over them.  Statistics of two corpora add up, so a model
    can grow batch by batch without rescanning the corpus.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(id_col, stems, F.col(label).cast("int").alias("label"), *by)
    tf = term_frequency(rows, id_col, stems, carry=["label", *by])
    return tf.groupBy("word", "label", *by).agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").alias("tf_sum"))


def add_statistics(stats: DataFrame, delta: DataFrame) -> DataFrame:
    """Sum two statistics tables."""
    return stats.unionByName(delta).groupBy("word", "label").agg(
        F.sum("docs").cast("bigint").alias("docs"), F.sum("tf_sum").cast("bigint").alias("tf_sum"))


def class_sizes_of(labelled: DataFrame, label: str = "label") -> list[tuple[int, int]]:
    """(label, questions) in label order; the list is as long as the number of classes."""
    rows = labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias("label")) \
        .agg(F.count(F.lit(1)).alias("questions")).collect()
    return sorted((r["label"], r["questions"]) for r in rows)


def _build(by_word: DataFrame, sizes: list[tuple[int, int]], integer_idf: bool, vocabulary_divisor: bool,
           truncate: bool, min_df: int, materialize: bool = True) -> RocchioModel:
    """Model from a per-word table with columns word, df and tf_<i> (tf sum of the i-th class).

    One aggregation gives the vocabulary size and the centroid norms.  With
    ``materialize`` the vocabulary is checkpointed first, for inputs that are
    costly to recompute.
    """
    n = sum(c for _, c in sizes)
    vocab = by_word.where(F.col("df") >= min_df).withColumn("idf", idf_expr(n, F.col("df"), integer_idf))
    if materialize:
        vocab = checkpointed(vocab)
    raw_norms = [F.sum(F.coalesce((F.col(f"tf_{i}") * F.col("idf")) ** 2, F.lit(0.0))).alias(f"n_{i}")
                 for i in range(len(sizes))]
    summary = vocab.agg(F.count(F.lit(1)).alias("v"), *raw_norms).first()
    vocabulary_size = int(summary["v"])
    entries, sums, classes = [], [], []
    for i, (lab, size) in enumerate(sizes):
        divisor = float(vocabulary_size if vocabulary_divisor else size)
        weight_sum = F.col(f"tf_{i}") * F.col("idf")
        present = F.col(f"tf_{i}").isNotNull()
        sums.append(F.when(present, F.struct(F.lit(lab).alias("label"), weight_sum.alias("weight_sum"))))
        entries.append(F.when(present, F.struct(F.lit(lab).alias("label"),
                                                (weight_sum / F.lit(divisor)).alias("weight"))))
        norm_sq = float(summary[f"n_{i}"] or 0.0) / (divisor * divisor) if divisor else 0.0
        classes.append((lab, size, norm_sq))
    empty_w = F.array().cast("array<struct<label:int,weight:double>>")
    empty_s = F.array().cast("array<struct<label:int,weight_sum:double>>")
    weights = F.filter(F.array(*entries), lambda e: e.isNotNull()) if entries else empty_w
    weight_sums = F.filter(F.array(*sums), lambda e: e.isNotNull()) if sums else empty_s
    terms = vocab.select("word", "df", "idf", weights.alias("weights"), weight_sums.alias("sums"))
    options = {"integer_idf": integer_idf, "vocabulary_divisor": vocabulary_divisor, "truncate": truncate,
               "min_df": min_df}
    return RocchioModel(terms, classes, n, vocabulary_size, options)


def fit(labelled: DataFrame, id_col: str = "question_id", stems: str = "stems", label: str = "label",
        integer_idf: bool = False, vocabulary_divisor: bool = False, truncate: bool = False,
        min_df: int = 2) -> RocchioModel:
    """Fit centroids on labelled questions (rows with a non-null ``label``).

    Questions with no stem still count in N and in their class size.  df and
    the per-label tf sums come from one aggregation keyed by word.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(id_col, stems, F.col(label).cast("int").alias("label"))
    sizes = class_sizes_of(rows)
    tf = term_frequency(rows, id_col, stems, carry=["label"])
    per_label = [F.sum(F.when(F.col("label") == F.lit(lab), F.col("tf"))).alias(f"tf_{i}")
                 for i, (lab, _) in enumerate(sizes)]
    by_word = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"), *per_label)
    return _build(by_word, sizes, integer_idf, vocabulary_divisor, truncate, min_df)


def fit_statistics(stats: DataFrame, sizes: list[tuple[int, int]], integer_idf: bool = False,
                   vocabulary_divisor: bool = False, truncate: bool = False, min_df: int = 2,
                   materialize: bool = False) -> RocchioModel:
    """The model of a corpus given by its term statistics and class sizes."""
    per_label = [F.sum(F.when(F.col("label") == F.lit(lab), F.col("tf_sum"))).alias(f"tf_{i}")
                 for i, (lab, _) in enumerate(sizes)]
    by_word = stats.groupBy("word").agg(F.sum("docs").cast("bigint").alias("df"), *per_label)
    return _build(by_word, sizes, integer_idf, vocabulary_divisor, truncate, min_df, materialize)


def with_truncation(model: RocchioModel, truncate: bool = True) -> RocchioModel:
    """The same model, scoring with distances floored to whole numbers."""
    return RocchioModel(model.terms, model.classes, model.n, model.vocabulary_size,
                        {**model.options, "truncate": truncate})
