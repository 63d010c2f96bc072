"""Jobs over the corpus: term statistics, TF-IDF, centroids and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators import features
from tagsift.operators.corpus import labelled, unlabelled
from tagsift.operators.joins import checkpointed, checkpointed_by
from tagsift.operators.rocchio import RocchioModel, fit, term_statistics
from tagsift.operators.store import QuestionStore
from tagsift.operators.tagging import nearest_tags
from tagsift.plans.inputs import inputs
from tagsift.session import new_run_folder


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus, computed once and stored bucketed by question_id, for jobs that read it several times."""
    return inputs(spark, folder).stored_corpus()


def _n(q: DataFrame) -> int:
    return labelled(q).count()


def distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each question's distinct stems."""
    return features.distinct_terms(inputs(spark, folder).corpus())


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Raw count of each stem in each question."""
    return features.term_frequency(inputs(spark, folder).corpus())


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency of every stem over the labelled questions."""
    return features.document_frequency(labelled(inputs(spark, folder).corpus()))


def frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary: stems in more than one labelled question."""
    return features.frequent_terms(document_frequency(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """N, the number of labelled questions."""
    return labelled(inputs(spark, folder).corpus()).agg(F.count(F.lit(1)).alias("n"))


def class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of labelled questions per label."""
    q = labelled(inputs(spark, folder).corpus())
    return q.groupBy("label").agg(F.count(F.lit(1)).alias("questions"))


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the corpus and model in one row."""
    q = corpus(spark, folder)
    terms = features.distinct_terms(q)
    dictionary = features.document_frequency(labelled(q))
    base = q.agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("label").alias("labelled"),
        F.coalesce(F.sum(F.size("stems")), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.when(F.col("label") == 0, 1)).alias("label_0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("label_1"))
    term_rows = terms.agg(F.count(F.lit(1)).alias("term_rows"))
    dict_stats = dictionary.agg(F.count(F.lit(1)).alias("dictionary_words"),
                                F.count(F.when(F.col("df") >= 2, 1)).alias("vocabulary"))
    # Three one-row aggregates side by side.
    row = base.first().asDict()
    row.update(term_rows.first().asDict())
    row.update(dict_stats.first().asDict())
    cols = ["questions", "labelled", "tokens", "term_rows", "dictionary_words", "vocabulary", "label_0", "label_1"]
    return spark.createDataFrame([tuple(int(row[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def lookup_df(spark: SparkSession, folder: str) -> DataFrame:
    """df of the stems of unlabelled questions, 0 when no labelled question has them."""
    q = corpus(spark, folder)
    words = features.distinct_terms(unlabelled(q))
    return features.lookup_df(words, features.document_frequency(labelled(q)))


def _tf_idf(spark: SparkSession, folder: str, integer: bool) -> DataFrame:
    q = corpus(spark, folder)
    dictionary = features.document_frequency(labelled(q))
    return features.tf_idf(features.term_frequency(q), dictionary, _n(q), integer)


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """tf * ln(N / df) for every stem of every question whose df is at least 1."""
    return _tf_idf(spark, folder, False)


def tf_idf_integer(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF with N / df truncated to an integer before the logarithm."""
    return _tf_idf(spark, folder, True)


def question_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse stem-to-weight map per question."""
    q = corpus(spark, folder)
    dictionary = features.document_frequency(labelled(q))
    weights = features.tf_idf(features.term_frequency(q), dictionary, _n(q))
    return features.vectors(q, weights)


def question_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed wide rows (label-id, stem counts, tag set) of the labelled questions."""
    return features.wide_rows(labelled(inputs(spark, folder).corpus()))


def question_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and label: labelled questions containing the word, and its summed count.

    These statistics add up across corpora, which is how the self-training
    stream grows its model poll by poll.
    """
    return term_statistics(labelled(inputs(spark, folder).corpus()))


def _model(q: DataFrame, **options) -> RocchioModel:
    return fit(labelled(q), **options)


def centroid_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, the summed TF-IDF of each vocabulary word over the label's questions."""
    return _model(corpus(spark, folder)).centroid_sums()


def centroids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each label's mean TF-IDF vector over the vocabulary; written as the centroid table."""
    model = _model(corpus(spark, folder))
    store = QuestionStore(spark, out or new_run_folder(spark, "centroids"))
    return store.write("centroids", model.centroids())


def centroids_vocabulary_divisor(spark: SparkSession, folder: str) -> DataFrame:
    """Centroid sums divided by the vocabulary size instead of the class size."""
    return _model(corpus(spark, folder), vocabulary_divisor=True).centroids()


def _distance_rows(spark: SparkSession, folder: str, truncate: bool) -> DataFrame:
    q = corpus(spark, folder)
    d = _model(q, truncate=truncate).distances(q)
    ex = d.select("question_id", F.explode("distances").alias("d"))
    return ex.select("question_id", F.col("d.label").alias("label"), F.col("d.distance").alias("distance"))


def centroid_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance from every question to every label's centroid."""
    return _distance_rows(spark, folder, False)


def centroid_distance_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Distances floored to whole numbers."""
    return _distance_rows(spark, folder, True)


def _classify(spark: SparkSession, folder: str, **options) -> DataFrame:
    q = corpus(spark, folder)
    return _model(q, **options).classify(q)


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-centroid label of every question; a tie goes to the higher label."""
    return _classify(spark, folder)


def classify_integer_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-centroid labels with idf from the truncated quotient."""
    return _classify(spark, folder, integer_idf=True)


def classify_vocabulary_divisor(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-centroid labels with centroids divided by the vocabulary size."""
    return _classify(spark, folder, vocabulary_divisor=True)


def classify_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-centroid labels comparing distances floored to whole numbers."""
    return _classify(spark, folder, truncate=True)


def classify_legacy_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Integer idf, vocabulary divisor and floored distances together."""
    return _classify(spark, folder, integer_idf=True, vocabulary_divisor=True, truncate=True)


def classify_unlabelled(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train on the labelled questions and label every unlabelled one; writes the predictions table."""
    q = corpus(spark, folder)
    predictions = _model(q).classify(unlabelled(q))
    store = QuestionStore(spark, out or new_run_folder(spark, "classify"))
    return store.write("predictions", predictions)


def train_centroids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the model and store it (centroids, vocabulary with df, N and class sizes)."""
    model = _model(corpus(spark, folder))
    path = (out or new_run_folder(spark, "model")) + "/model"
    model.save(path)
    return RocchioModel.load(spark, path).centroids()


def classify_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Label the stored questions with the saved model, beside the labels they were stored with.

    The model is fitted and saved once, and scoring uses what was saved.  Every stored row gets a
    row, copies included; stems count as they are stored.
    """
    out = out or new_run_folder(spark, "model")
    train_centroids(spark, folder, out)
    stored = checkpointed(inputs(spark, folder).store.withColumn("row", F.monotonically_increasing_id()))
    stems = F.filter(F.coalesce("body", F.array().cast("array<string>")), lambda w: w.isNotNull() & (w != ""))
    scored = RocchioModel.load(spark, f"{out}/model").classify(stored.select("row", stems.alias("stems")), "row")
    return stored.join(scored, "row").select(
        "id", F.col("label").alias("stored_label"), "distance_0", "distance_1", "prediction")


def suggest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five further tags for every question: those whose centroids lie nearest to it."""
    return nearest_tags(corpus(spark, folder))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Train without the labelled questions whose id is divisible by 5, then score those."""
    q = corpus(spark, folder)
    rows = labelled(q)
    held = F.pmod(F.col("question_id"), F.lit(5)) == 0
    model = fit(rows.where(~held))
    majority = max(model.classes, key=lambda c: (c[1], c[0]))[0] if model.classes else None
    test = rows.where(held)
    scored = model.classify(test).join(test.select("question_id", "label"), "question_id")
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
        F.count(F.when(F.col("label") == F.lit(majority), 1)).alias("majority_correct"))
