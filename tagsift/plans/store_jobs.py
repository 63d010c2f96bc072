"""Jobs that write the question store: appends, upserts, dictionary, stop table, ingest, text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.operators import features
from tagsift.operators import store as ops
from tagsift.operators.corpus import labelled
from tagsift.operators.joins import checkpointed
from tagsift.operators.store import QuestionStore
from tagsift.plans.inputs import Inputs, inputs
from tagsift.session import new_run_folder
from tagsift.sources import schemas
from tagsift.sources.delimited import parse_lines, split_exportable
from tagsift.sources.pages import distinct_pages, items_of, parsed_pages, status_of, tags_of
from tagsift.operators.versions import latest_versions
from tagsift.operators.corpus import preprocess
from tagsift.operators.stopwords import stop_set

# Times at which one arrival of landed pages ends and the next begins.
ARRIVAL_BOUNDS = ("2026-06-01T00:00:00Z",)


def open_store(src: Inputs, root: str | None, name: str) -> QuestionStore:
    """A store under ``root`` (a fresh run folder when None), created from the given tables if new."""
    store = QuestionStore(src.spark, root or new_run_folder(src.spark, name))
    return store.create({"questions": src.store, "stop_words": src.stop_list})


def new_rows(q: DataFrame) -> DataFrame:
    """Labelled corpus rows in store layout (id, body = stems, tags, label)."""
    return labelled(q).select(F.col("question_id").alias("id"), F.col("stems").alias("body"), "tags", "label")


def append_questions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the labelled corpus rows to the stored questions, keeping every row."""
    src = inputs(spark, folder)
    store = open_store(src, out, "append")
    return store.append("questions", new_rows(src.corpus()))


def _upsert(spark: SparkSession, folder: str, out: str | None, key: tuple[str, ...]) -> DataFrame:
    src = inputs(spark, folder)
    store = open_store(src, out, "upsert")
    fresh = checkpointed(new_rows(src.corpus()))
    return store.write("questions", ops.upsert_questions(store.read("questions"), fresh, key))


def upsert_questions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace every stored row of each labelled question's id with its new row."""
    return _upsert(spark, folder, out, ("id",))


def upsert_questions_label_key(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert keyed on (label, id): a relabelled question gains a row and keeps the old ones."""
    return _upsert(spark, folder, out, ("label", "id"))


def document_frequency_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored document frequencies plus those of the new labelled questions."""
    src = inputs(spark, folder)
    store = open_store(src, out, "dictionary")
    stored = features.document_frequency_of_rows(store.read("questions"))
    delta = features.document_frequency_of_rows(new_rows(src.corpus()))
    return store.write("dictionary", ops.merge_document_frequency(stored, delta))


def dictionary_change(replaced: DataFrame, added: DataFrame) -> DataFrame:
    """What an upsert changes in df: the replaced rows' words taken away, the new rows' words added."""
    minus = features.document_frequency_of_rows(replaced).select("word", (-F.col("df")).alias("df"))
    return ops.merge_document_frequency(minus, features.document_frequency_of_rows(added)).where(F.col("df") != 0)


def dictionary_after_upsert(stored_df: DataFrame, replaced: DataFrame, added: DataFrame) -> DataFrame:
    """The stored df after an upsert."""
    return ops.merge_document_frequency(stored_df, dictionary_change(replaced, added)).where(F.col("df") > 0)


def _replaced_rows(stored: DataFrame, added: DataFrame) -> DataFrame:
    ids = added.select("id").where(F.col("id").isNotNull()).distinct()
    return stored.join(ids, "id", "left_semi")


def document_frequency_after_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Document frequencies after upserting by id; replaced rows no longer count."""
    src = inputs(spark, folder)
    store = open_store(src, out, "dictionary")
    stored = store.read("questions")
    stored_df = features.document_frequency_of_rows(stored)
    added = checkpointed(new_rows(src.corpus()))
    return store.write("dictionary", dictionary_after_upsert(stored_df, _replaced_rows(stored, added), added))


def extend_dictionary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stems of new labelled questions missing from the stored dictionary; appended to it."""
    src = inputs(spark, folder)
    store = QuestionStore(spark, out or new_run_folder(spark, "words"))
    if not store.exists("words"):
        store.write("words", ops.words_of(src.store))
    fresh = checkpointed(ops.extend_dictionary(store.read("words", None),
                                               ops.words_of(new_rows(src.corpus()))))
    store.append("words", fresh)
    return fresh


def scan_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the dictionary after ingest: stored words and new labelled stems."""
    src = inputs(spark, folder)
    return ops.words_of(src.store.select("body").unionByName(new_rows(src.corpus()).select("body")))


def _ingested_tags(src: Inputs) -> DataFrame:
    version = src.latest().join(src.labels(), "question_id")
    return version.select(F.explode("tags").alias("stopword")).where(F.col("stopword").isNotNull()).distinct()


def save_stop_words_append(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the tags of ingested questions not yet stored to the stop table."""
    src = inputs(spark, folder)
    store = open_store(src, out, "stop")
    fresh = checkpointed(_ingested_tags(src).join(store.read("stop_words").distinct(), "stopword", "left_anti"))
    return store.append("stop_words", fresh)


def save_stop_words_set(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the stop table as the set of stored words and ingested tags."""
    src = inputs(spark, folder)
    store = open_store(src, out, "stop")
    return store.write("stop_words", ops.stop_words_set(store.read("stop_words"), _ingested_tags(src)))


def ingest(src: Inputs, store: QuestionStore) -> DataFrame:
    """Batch ingest of landed pages and label requests into ``store``.

    Unusable pages go to the quarantine table; the labelled questions are
    upserted by id, the dictionary is updated for the replaced and added rows,
    and the stop table becomes the set of stored words and ingested tags.
    Each payload is parsed once.
    All tables change in one commit: running it twice on the same input, or
    again after it was stopped midway, gives the same tables.
    """
    parsed = checkpointed(parsed_pages(src.pages))
    stop = stop_set(src.spark, src.stop_list, tags_of(parsed))
    added = checkpointed(new_rows(preprocess(latest_versions(items_of(parsed)), stop, src.labels())))
    stored = store.read("questions")
    tags = added.select(F.explode("tags").alias("stopword"))
    store.commit(
        replaced={"quarantine": _unusable(parsed),
                  "stop_words": ops.stop_words_set(store.read("stop_words"), tags),
                  "questions": ops.upsert_questions(stored, added)},
        added={"dictionary": dictionary_change(_replaced_rows(stored, added), added)})
    return store.read("questions")


def _unusable(parsed: DataFrame) -> DataFrame:
    """Parsed pages that give no question, each once."""
    return distinct_pages(status_of(parsed).where(F.col("status") != "ok"))


def ingest_labelled_questions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Batch ingest into a store created from the given tables; returns the question table written."""
    src = inputs(spark, folder)
    return ingest(src, open_store(src, out, "ingest"))


def ingest_arrival(store: QuestionStore, arrival: str, pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add one arrival of landed pages to ``store``, without any page of earlier ones.

    The labelled questions on these pages (``labels`` as of ``current_labels``) replace the
    stored rows of their ids.  Tags stop words from their own arrival on, so the stop table
    collects the tags of all pages, and stems stored earlier stay.  The store keeps a ledger
    of arrivals, written in the same commit; one that is in it is left alone.
    """
    ledger = store.read("arrivals", schemas.ARRIVALS)
    if ledger.where(F.col("arrival") == arrival).head(1):
        return store.read("questions")
    parsed = checkpointed(parsed_pages(pages))
    tags = checkpointed(tags_of(parsed))
    stored, stop_words = store.read("questions"), store.read("stop_words")
    latest = latest_versions(items_of(parsed)).join(labels.select("question_id"), "question_id", "left_semi")
    added = checkpointed(new_rows(preprocess(latest, stop_set(store.spark, stop_words, tags), labels)))
    entry = (arrival, parsed.select("page_id").distinct().count(), added.count())
    store.commit(
        replaced={"questions": ops.upsert_questions(stored, added),
                  "stop_words": ops.stop_words_set(stop_words, tags.select(F.col("tag").alias("stopword")))},
        added={"dictionary": dictionary_change(_replaced_rows(stored, added), added),
               "quarantine": _unusable(parsed),
               "arrivals": store.spark.createDataFrame([entry], schemas.ARRIVALS)})
    return store.read("questions")


def ingest_incremental(spark: SparkSession, folder: str, out: str | None = None,
                       bounds: tuple[str, ...] = ARRIVAL_BOUNDS) -> DataFrame:
    """Ingest landed pages arrival by arrival, each split off by its time of fetching; returns the question table.

    Only the pages of an arrival that isn't in the store's ledger yet are read.
    """
    src = inputs(spark, folder)
    store = open_store(src, out, "arrivals")
    labels = checkpointed(src.labels())
    for since, until in zip((None, *bounds), (*bounds, None)):
        pages = src.pages
        if since:
            pages = pages.where(F.col("fetched_at") >= F.lit(since).cast("timestamp"))
        if until:
            pages = pages.where(F.col("fetched_at") < F.lit(until).cast("timestamp"))
        ingest_arrival(store, f"from {since or 'the start'} until {until or 'now'}", pages, labels)
    return store.read("questions")


def deleted_questions(parsed: DataFrame) -> DataFrame:
    """Ids (column ``id``) that the forum answered with no item after it last gave their question, or ever since.

    ``parsed`` holds responses as of ``parsed_pages``.  A question that came with content at the same time is there.
    """
    gone = status_of(parsed).where("status = 'empty'").select(
        F.col("requested_id").alias("id"), F.col("fetched_at").alias("gone_at"), F.lit(None).cast("timestamp").alias("seen_at"))
    seen = items_of(parsed).select(
        F.col("question_id").alias("id"), F.lit(None).cast("timestamp").alias("gone_at"), F.col("fetched_at").alias("seen_at"))
    last = gone.unionByName(seen).groupBy("id").agg(F.max("gone_at").alias("gone_at"), F.max("seen_at").alias("seen_at"))
    return last.where("id is not null and gone_at is not null and (seen_at is null or gone_at > seen_at)").select("id")


def remove_deleted(store: QuestionStore, pages: DataFrame) -> DataFrame:
    """Remove every stored row of questions that ``pages`` show to be deleted, and recount the dictionary.

    Both tables change in one commit, and running it again changes nothing.
    """
    deleted = deleted_questions(checkpointed(parsed_pages(pages)))
    kept = checkpointed(store.read("questions").join(deleted, "id", "left_anti").select("id", "body", "tags", "label"))
    store.write_all({"questions": kept, "dictionary": features.document_frequency_of_rows(kept)})
    return store.read("questions")


def remove_deleted_questions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Remove deleted questions from a store created from the given tables; returns the question table written."""
    src = inputs(spark, folder)
    return remove_deleted(open_store(src, out, "deleted"), src.pages)


def export_questions_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write stored questions as delimited lines; rows with a delimiter inside go to rejects."""
    src = inputs(spark, folder)
    root = out or new_run_folder(spark, "export")
    lines, rejects = split_exportable(src.store)
    lines.write.mode("errorifexists").text(f"{root}/questions_text")
    rejects.write.mode("errorifexists").parquet(f"{root}/rejects")
    return spark.read.text(f"{root}/questions_text").select(F.col("value").alias("line"))


def import_questions_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the stored questions as text, then read the lines back into typed rows."""
    root = out or new_run_folder(spark, "import")
    lines = export_questions_text(spark, folder, root)
    rows, rejects = parse_lines(lines)
    rejects.write.mode("errorifexists").parquet(f"{root}/import_rejects")
    return rows


# DuckDB statements of the text export and its round trip, over a view of
# the stored questions named question_store.

EXPORT_QUESTIONS_TEXT_SQL = r"""
SELECT concat_ws(',', CAST(id AS VARCHAR), array_to_string(body, '-'), array_to_string(tags, '-'),
                 coalesce(CAST(label AS VARCHAR), '')) AS line
FROM question_store
WHERE NOT coalesce(list_bool_or(list_transform(body || tags,
          lambda x: contains(coalesce(x, ''), ',') OR contains(coalesce(x, ''), '-'))), false)
"""

IMPORT_QUESTIONS_TEXT_SQL = r"""
WITH parts AS (SELECT string_split(line, ',') AS f FROM (""" + EXPORT_QUESTIONS_TEXT_SQL + r"""))
SELECT CAST(f[1] AS BIGINT) AS id,
       CASE WHEN f[2] = '' THEN []::VARCHAR[] ELSE string_split(f[2], '-') END AS body,
       CASE WHEN f[3] = '' THEN []::VARCHAR[] ELSE string_split(f[3], '-') END AS tags,
       CAST(nullif(f[4], '') AS INTEGER) AS label
FROM parts WHERE len(f) = 4
"""
