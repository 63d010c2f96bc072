"""A model that learns from its own labels, poll by poll.

The model of the corpus as it stands labels a poll's new questions, which then join the corpus
with their predicted labels and are saved in the question store.

The model is never refitted.  Its word statistics lie in a log of changes, to which a poll adds the
words of its own questions only.  A centroid's length needs the whole vocabulary, so it follows from
three running sums per class over the vocabulary's words,

    |c|^2 = (ln^2 N * sum S^2 - 2 ln N * sum S^2 ln df + sum S^2 ln^2 df) / n^2,

where S is the word's summed count in the class, df its document frequency, N the size of
the corpus and n that of the class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagsift.operators.features import NOT_TERMS, document_frequency_of_rows
from tagsift.operators.joins import checkpointed
from tagsift.operators.rocchio import term_statistics
from tagsift.operators.store import QuestionStore, stop_words_set
from tagsift.streaming.feed import first_polls, read_polls, run_batches
from tagsift.streaming.lookup import finder

# Polls, and about how many new questions of theirs, that one task goes through in order.  Every step costs several
# Spark jobs, whatever it holds, so it is as large as a task's memory easily allows.
POLLS_PER_STEP = 20_000
QUESTIONS_PER_STEP = 40_000

MIN_DF = 2

POLLS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("poll_id", T.LongType())])

# One row per question labelled, per word and label changed, or (with neither) per class.
STEP_ROWS = """batch long, poll_id long, question_id long, distance_0 double, distance_1 double, prediction int,
               word string, label int, questions long, occurrences long, sums array<double>"""
PREDICTIONS = ["question_id", "poll_id", "distance_0", "distance_1", "prediction"]
STATISTICS = ["batch", "poll_id", "word", "label", "questions", "occurrences"]
CLASSES = ["batch", "label", "questions", "sums"]


class GrowingModel:
    """The part of the model that some questions need; grows as they are added.

    ``docs`` and ``occurrences`` have a row per word and a column per label, ``sizes`` the questions of each label and
    ``sums`` its three running sums.
    """

    def __init__(self, docs: np.ndarray, occurrences: np.ndarray, sizes: np.ndarray, sums: np.ndarray):
        self.docs, self.occurrences, self.sizes, self.sums = docs, occurrences, sizes, sums

    def distances(self, words: np.ndarray, counts: np.ndarray, of: np.ndarray, questions: int) -> np.ndarray:
        """Distance from each question to each centroid; question ``of[i]`` has ``words[i]`` so many times."""
        df = self.docs[words].sum(1)
        known = df >= MIN_DF
        words, counts, of, df = words[known], counts[known], of[known], df[known]
        total = self.sizes.sum()
        idf, log = np.log(total / df), np.log(total)
        own = counts * idf
        centroids = (log * log * self.sums[:, 0] - 2 * log * self.sums[:, 1] + self.sums[:, 2]) / self.sizes ** 2
        dots = np.stack([np.bincount(of, own * idf * seen, questions) for seen in self.occurrences[words].T], 1) / self.sizes
        return np.sqrt(np.maximum(0.0, centroids + np.bincount(of, own * own, questions)[:, None] - 2 * dots))

    def _weight(self, words: np.ndarray) -> np.ndarray:
        """What the words add to the running sums."""
        df = self.docs[words].sum(1)
        squares, log = self.occurrences[words[df >= MIN_DF]].astype(float) ** 2, np.log(df[df >= MIN_DF])[:, None]
        return np.stack([squares.sum(0), (squares * log).sum(0), (squares * log * log).sum(0)], 1)

    def add(self, own: np.ndarray, counts: np.ndarray, of: np.ndarray, labels: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Add questions, given as for ``distances`` with the column of each one's label; gives the words that change, by column."""
        words, at = np.unique(own), labels[of]
        self.sums -= self._weight(words)
        np.add.at(self.sizes, labels, 1)
        np.add.at(self.docs, (own, at), 1)
        np.add.at(self.occurrences, (own, at), counts)
        self.sums += self._weight(words)
        return [(k, np.unique(own[at == k])) for k in np.unique(labels).tolist()]


def _word_counts(stems: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the questions, and for each question's distinct words, in order: the question, the word's place and its count."""
    rows, values = pc.list_parent_indices(stems), pc.list_flatten(stems)
    terms = pc.and_(pc.is_valid(values), pc.invert(pc.is_in(values, pa.array(NOT_TERMS, values.type))))
    coded = values.filter(terms).dictionary_encode()
    n = max(1, len(coded.dictionary))
    pairs, counts = np.unique(rows.filter(terms).to_numpy().astype(np.int64) * n + coded.indices.to_numpy(), return_counts=True)
    return coded.dictionary, pairs // n, pairs % n, counts


def _train(questions: pa.Table, statistics: pa.Table, classes: dict[int, tuple[int, list[float]]], numbers: dict[int, int]) -> pa.Table:
    """Go through the polls in order: label the questions of each, then learn from them."""
    questions = questions.sort_by("first_poll_id")
    words, of, own, counts = _word_counts(questions["stems"].combine_chunks())
    labels = sorted(classes)
    docs, occurrences = (np.zeros((len(words), len(labels)), np.int64) for _ in range(2))
    if len(statistics):
        at = (pc.index_in(statistics["word"], words).to_numpy(), np.searchsorted(labels, statistics["label"].to_numpy()))
        docs[at], occurrences[at] = statistics["questions"].to_numpy(), statistics["occurrences"].to_numpy()
    model = GrowingModel(docs, occurrences, np.array([classes[k][0] for k in labels], np.int64),
                         np.array([classes[k][1] for k in labels], float).reshape(-1, 3))
    far = np.zeros((len(questions), len(labels)))
    nearest = np.zeros(len(questions), np.int64)
    changes = []
    polls, starts = np.unique(questions["first_poll_id"].to_numpy(), return_index=True)
    ends = [*starts[1:], len(questions)]
    for poll, start, end, low, high in zip(polls.tolist(), starts, ends, *np.searchsorted(of, [starts, ends])) if labels else ():
        part = own[low:high], counts[low:high], of[low:high] - start
        far[start:end] = model.distances(*part, end - start)
        # The nearest class; of equally near ones the higher label.
        nearest[start:end] = len(labels) - 1 - far[start:end, ::-1].argmin(1)
        for k, changed in model.add(*part, nearest[start:end]):
            changes.append((poll, labels[k], changed, model.docs[changed, k], model.occurrences[changed, k]))

    def each(values: list, kind: pa.DataType) -> pa.Array:
        """One value per changed word, from one per poll and label."""
        return pa.array(np.repeat(np.array(values, np.int64), [len(c[2]) for c in changes]), kind)

    def joined(column: int) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(c[column] for c in changes)])

    at = questions["first_poll_id"]
    distance = {f"distance_{k}": pa.array(far[:, labels.index(k)]) if k in labels else pa.nulls(len(questions), pa.float64()) for k in (0, 1)}
    parts = [
        {"batch": pa.array([numbers[p] for p in at.to_pylist()], pa.int64()), "poll_id": at, "question_id": questions["question_id"], **distance,
         "prediction": pa.array(np.array(labels)[nearest], pa.int32()) if labels else pa.nulls(len(questions), pa.int32())},
        {"batch": each([numbers[c[0]] for c in changes], pa.int64()), "poll_id": each([c[0] for c in changes], pa.int64()),
         "word": words.take(pa.array(joined(2))), "label": each([c[1] for c in changes], pa.int32()),
         "questions": pa.array(joined(3)), "occurrences": pa.array(joined(4))},
        {"batch": pa.array([max(numbers.values())] * len(labels), pa.int64()), "label": pa.array(labels, pa.int32()),
         "questions": pa.array(model.sizes), "sums": pa.array(model.sums.tolist(), pa.list_(pa.float64()))}]
    return pa.concat_tables(map(pa.table, parts), promote_options="default").select([field.split()[0] for field in STEP_ROWS.split(",")])


def _steps(order: list[int], questions: dict[int, int]) -> list[list[int]]:
    """Cut the polls, each with so many new questions, into steps of bounded size."""
    steps, held = [], 0
    for poll in order:
        held += questions.get(poll, 0)
        if not steps or len(steps[-1]) >= POLLS_PER_STEP or held > QUESTIONS_PER_STEP:
            steps.append([])
            held = questions.get(poll, 0)
        steps[-1].append(poll)
    return steps


def _running_sums(statistics: DataFrame) -> DataFrame:
    """Per label, the sums over the vocabulary that the centroids' lengths follow from."""
    df = F.sum("docs").over(Window.partitionBy("word"))
    frequent = statistics.withColumn("df", df).where(F.col("df") >= MIN_DF)
    square, log = F.col("tf_sum").cast("double") ** 2, F.log("df")
    return frequent.groupBy("label").agg(F.array(F.sum(square), F.sum(square * log), F.sum(square * log * log)).alias("sums"))


@dataclass
class SelfTrainingStream:
    """Label each poll's new questions with the model of the earlier polls, then add them to the corpus and the store.

    ``corpus`` holds all preprocessed questions (question_id, stems, tags), ``labelled`` those that the
    model starts from (with ``label``).  Polls are handled one at a time in ascending poll_id, however they are grouped
    into micro-batches.  ``store`` keeps the questions saved earlier, and gets those of the stream with the dictionary, the stop words,
    the model's statistics and a ledger of polls, in one commit per step.  A poll in the ledger changes nothing when it comes again.
    """

    spark: SparkSession
    corpus: DataFrame
    labelled: DataFrame
    store: QuestionStore

    def bootstrap(self) -> None:
        """Write the statistics of the starting corpus as batch 0, once."""
        if self.store.exists("statistics"):
            return
        own = checkpointed(term_statistics(self.labelled))
        sizes = self.labelled.where("label is not null").groupBy(F.col("label").cast("int").alias("label")).agg(F.count("*").alias("questions"))
        none = F.array(*[F.lit(0.0)] * 3)
        self.store.commit(replaced={
            "statistics": own.select(F.lit(0).cast("long").alias("batch"), F.lit(None).cast("long").alias("poll_id"), "word", "label",
                                     F.col("docs").alias("questions"), F.col("tf_sum").alias("occurrences")),
            "classes": sizes.join(_running_sums(own), "label", "left").select(
                F.lit(0).cast("long").alias("batch"), "label", "questions", F.coalesce("sums", none).alias("sums")),
            "labelled": self.store.read("labelled", T.StructType.fromDDL(STEP_ROWS)).select(*PREDICTIONS),
            "stop_words": stop_words_set(self.store.read("stop_words"), self.store.read("stop_words").limit(0))})

    def _classes(self) -> dict[int, tuple[int, list[float]]]:
        """Size and running sums of each class, as they stand."""
        newest = self.store.read("classes").groupBy("label").agg(F.max_by(F.struct("questions", "sums"), "batch").alias("c"))
        return {r["label"]: (r["c"]["questions"], list(r["c"]["sums"])) for r in newest.collect()}

    def step(self, rows: DataFrame | None, numbers: dict[int, int]) -> None:
        """Handle the polls in ``numbers`` (poll_id and its place in the order), whose new questions are ``rows``, or None."""
        # From Arrow, so that no Python worker has to start.
        ledger = self.spark.createDataFrame(pa.table([pa.array(numbers.values(), pa.int64()), pa.array(numbers, pa.int64())], POLLS.names), POLLS)
        if rows is None:
            self.store.commit(added={"polls": ledger})
            return
        words = rows.select(F.explode("stems").alias("word")).distinct()
        newest = self.store.read("statistics").join(words, "word", "left_semi").groupBy("word", "label").agg(
            F.max_by(F.struct("questions", "occurrences"), "batch").alias("s")).select("word", "label", "s.*")
        classes = self._classes()

        def train(questions: pa.Table, statistics: pa.Table) -> pa.Table:
            return _train(questions, statistics, classes, numbers)

        one = F.lit(0)
        known = rows.select("question_id", "first_poll_id", "stems")
        done = checkpointed(known.groupBy(one.alias("k")).cogroup(newest.groupBy(one.alias("k"))).applyInArrow(train, STEP_ROWS))
        labelled = done.where("question_id is not null").select(*PREDICTIONS)
        # One task made all these labels, so they are few enough for every other.
        saved = rows.join(F.broadcast(labelled), "question_id").select(
            F.col("question_id").alias("id"), F.col("stems").alias("body"), "tags", F.col("prediction").alias("label"))
        tags = saved.select(F.explode("tags").alias("stopword")).where("stopword is not null").distinct()
        self.store.commit(added={
            "polls": ledger, "labelled": labelled, "questions": saved,
            "statistics": done.where("word is not null").select(*STATISTICS),
            "classes": done.where("sums is not null").select(*CLASSES),
            "dictionary": document_frequency_of_rows(saved),
            "stop_words": tags.join(self.store.read("stop_words"), "stopword", "left_anti")})

    def process(self, batch: DataFrame, batch_id: int = 0) -> None:
        seen = self.store.read("polls", POLLS)
        polls = checkpointed(batch.dropDuplicates(["poll_id"]).join(seen, "poll_id", "left_anti"))
        # The ids of one micro-batch's polls: at most as many as its files hold.
        order = sorted((r["poll_id"] for r in polls.select("poll_id").collect()), key=lambda p: (p is not None, p))
        if not order:
            return
        last = seen.agg(F.max("batch")).first()[0] or 0
        named = checkpointed(first_polls(polls))
        among_named = finder(named)
        stored = among_named(self.store.read("questions").select(F.col("id").alias("question_id")))
        curated = among_named(self.labelled.select("question_id"))
        fresh = named.join(stored.unionByName(curated), "question_id", "left_anti")
        rows = checkpointed(fresh.join(among_named(self.corpus).select("question_id", "stems", "tags"), "question_id"))
        found = {r["first_poll_id"]: r["count"] for r in rows.groupBy("first_poll_id").count().collect()}
        for some in _steps(order, found):
            new = rows.where(F.col("first_poll_id").between(some[0], some[-1])) if any(p in found for p in some) else None
            self.step(new, {poll: last + i for i, poll in enumerate(some, 1)})
            last += len(some)

    def start(self, polls_path: str, checkpoint: str, max_files_per_trigger: int = 1, **trigger) -> StreamingQuery:
        self.bootstrap()
        return run_batches(read_polls(self.spark, polls_path, max_files_per_trigger), self.process, checkpoint, **trigger)

    def result(self) -> DataFrame:
        """The questions labelled so far."""
        return self.store.read("labelled")

    def statistics(self) -> DataFrame:
        """Word statistics after each poll; a word's newest row holds its present values."""
        return self.store.read("statistics")
