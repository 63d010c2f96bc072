"""Jobs over landed pages: parsing, validation, cleaning, stop words and stems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions import text
from tagsift.functions.porter import with_porter_stem
from tagsift.operators.joins import checkpointed
from tagsift.operators.stopwords import flag_stop_words as flag_tokens
from tagsift.operators.stopwords import ordered_stop_set
from tagsift.operators.stopwords import remove_stop_words as drop_stop_words
from tagsift.operators.store import QuestionStore
from tagsift.plans.inputs import inputs
from tagsift.session import new_run_folder
from tagsift.sources.pages import all_tags
from tagsift.sources.pages import feed_question_ids as feed_ids
from tagsift.sources.pages import question_items, validate_pages

ITEM_KEYS = ["page_id", "position"]


def read_questions(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per question item of every distinct landed response."""
    return inputs(spark, folder).items()


def validate_question_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Status and item counts of each landed response; unusable ones go to a quarantine table."""
    status = checkpointed(validate_pages(inputs(spark, folder).pages))
    store = QuestionStore(spark, out or new_run_folder(spark, "validate"))
    store.write("quarantine", status.where(F.col("status") != "ok"))
    return status


def latest_question_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest fetched version of each question."""
    return inputs(spark, folder).latest()


def current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label in force for each question."""
    return inputs(spark, folder).labels()


def label_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested label attached to the newest version of its question."""
    src = inputs(spark, folder)
    joined = src.latest().join(src.labels(), "question_id")
    return joined.select("question_id", "title", "body", "tags", "label")


def feed_question_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Question ids of each distinct feed poll, in feed order."""
    return feed_ids(inputs(spark, folder).polls)


def new_feed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Feed ids not stored and not labelled yet, each once, with their first poll."""
    src = inputs(spark, folder)
    # A minimum and a distinct count per question do not change with repeated polls.
    ids = feed_ids(src.polls, dedupe=False)
    known = src.store.select(F.col("id").alias("question_id")).unionByName(src.labels().select("question_id"))
    fresh = ids.join(known, "question_id", "left_anti")
    first = F.min(F.struct("poll_id", "polled_at"))
    agg = fresh.groupBy("question_id").agg(first.alias("f"), F.count_distinct("poll_id").alias("polls"))
    return agg.select("question_id", F.col("f.poll_id").alias("first_poll_id"),
                      F.col("f.polled_at").alias("first_polled_at"), "polls")


def strip_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Title and body joined, with anchors, code blocks and tags blanked."""
    items = inputs(spark, folder).items()
    return items.select(*ITEM_KEYS, text.strip_markup(text.join_title_body("title", "body")).alias("text"))


def strip_markup_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Markup removal on the JSON-encoded title and body, for comparison runs."""
    items = inputs(spark, folder).items()
    return items.select(*ITEM_KEYS, text.strip_markup_literal("title", "body").alias("text"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text with breaks, digits and punctuation as single spaces, lower case."""
    items = inputs(spark, folder).items()
    cleaned = text.normalize_text(text.strip_markup(text.join_title_body("title", "body")))
    return items.select(*ITEM_KEYS, cleaned.alias("text"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every item."""
    items = inputs(spark, folder).items()
    return items.select(*ITEM_KEYS, text.clean_tokens("title", "body").alias("tokens"))


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the newest version of each question."""
    latest = inputs(spark, folder).latest()
    return latest.select("question_id", text.clean_tokens("title", "body").alias("tokens"))


def clean_tokens_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the newest versions as literal cleaning of escaped text gives them."""
    latest = inputs(spark, folder).latest()
    return latest.select("question_id", text.literal_tokens("title", "body").alias("tokens"))


def scan_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The stored stop list as it is, duplicates kept."""
    return inputs(spark, folder).stop_list


def tag_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Stored stop words plus every tag seen, verbatim, as a set."""
    src = inputs(spark, folder)
    tags = all_tags(src.pages).select(F.col("tag").alias("stopword"))
    return src.stop_list.unionByName(tags).where(F.col("stopword").isNotNull()).distinct()


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every item without stop words, order and repeats kept."""
    src = inputs(spark, folder)
    toks = src.items().select(*ITEM_KEYS, text.clean_tokens("title", "body").alias("tokens"))
    return drop_stop_words(toks, src.stop(), ITEM_KEYS)


def remove_stop_words_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """As remove_stop_words, but a tag stops words only from its first fetch on."""
    src = inputs(spark, folder)
    items = src.items()
    # A minimum does not change with repeated pages.
    tagged = question_items(src.pages, dedupe=False).select(F.explode("tags").alias("tag"), F.col("fetched_at").alias("at")) \
        .where(F.col("tag").isNotNull()).groupBy("tag").agg(F.min("at").alias("at"))
    stop = ordered_stop_set(spark, src.stop_list, tagged)
    toks = items.select(*ITEM_KEYS, "fetched_at", text.clean_tokens("title", "body").alias("tokens"))
    return drop_stop_words(toks, stop, ITEM_KEYS, order_col="fetched_at")


def flag_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distinct token of any item is a stop word."""
    src = inputs(spark, folder)
    toks = src.items().select(F.explode(text.clean_tokens("title", "body")).alias("token"))
    return flag_tokens(toks, src.stop())


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct token kept after stop-word removal, with its Porter stem."""
    src = inputs(spark, folder)
    # Distinct tokens do not change with repeated pages.
    toks = question_items(src.pages, dedupe=False).select(*ITEM_KEYS, text.clean_tokens("title", "body").alias("tokens"))
    kept = drop_stop_words(toks, src.stop(), ITEM_KEYS)
    distinct = kept.select(F.explode("tokens").alias("token")).distinct()
    return with_porter_stem(distinct, "token", "stem")


def preprocess_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: newest version of each question as stems, with tags and label in force."""
    return inputs(spark, folder).corpus().select("question_id", "stems", "tags", "label")


# DuckDB statements of what some of these jobs return, over views named like
# the input tables.  Timestamps come out as UTC wall-clock values, as Spark
# gives them with a UTC session.  The tests run them beside the jobs and compare.

READ_QUESTIONS_SQL = r"""
WITH pages AS (
  SELECT page_id, timezone('UTC', any_value(fetched_at)) AS fetched_at, any_value(payload) AS payload
  FROM question_pages GROUP BY page_id
), arrays AS (
  SELECT page_id, fetched_at, json_extract(payload, '$.items') AS items
  FROM pages
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.items') = 'ARRAY' ELSE false END
), numbered AS (
  SELECT page_id, fetched_at, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i FROM arrays
), items AS (
  SELECT page_id, fetched_at, i AS position, json_extract(items, '$[' || i || ']') AS item FROM numbered
)
SELECT page_id, CAST(position AS INTEGER) AS position, fetched_at,
       CAST(item->>'$.question_id' AS BIGINT) AS question_id,
       coalesce(item->>'$.title', '') AS title,
       coalesce(item->>'$.body', '') AS body,
       coalesce(CASE WHEN json_type(item, '$.tags') = 'ARRAY'
                     THEN json_extract_string(item, '$.tags[*]') END, []::VARCHAR[]) AS tags,
       timezone('UTC', to_timestamp(CAST(item->>'$.creation_date' AS BIGINT))) AS creation_date,
       timezone('UTC', to_timestamp(CAST(item->>'$.last_activity_date' AS BIGINT))) AS last_activity_date
FROM items
WHERE item->>'$.question_id' IS NOT NULL
"""

VALIDATE_QUESTION_PAGES_SQL = r"""
WITH pages AS (
  SELECT page_id, any_value(requested_id) AS requested_id, timezone('UTC', any_value(fetched_at)) AS fetched_at,
         any_value(payload) AS payload
  FROM question_pages GROUP BY page_id
), typed AS (
  SELECT *,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_type(payload, '$.items') END AS items_kind
  FROM pages
), s AS (
  SELECT *,
         CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
              WHEN items_kind IS DISTINCT FROM 'ARRAY' THEN 'error'
              WHEN json_array_length(payload, '$.items') = 0 THEN 'empty'
              ELSE 'ok' END AS status
  FROM typed
)
SELECT page_id, requested_id, fetched_at, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(payload, '$.items') ELSE 0 END AS INTEGER) AS items,
       CAST(CASE WHEN status = 'ok' THEN
            list_count(list_filter(json_extract(payload, '$.items[*]'),
                                   lambda x: (x->>'$.title') IS NULL OR (x->>'$.body') IS NULL))
            ELSE 0 END AS INTEGER) AS missing_text
FROM s
"""

LATEST_QUESTION_VERSIONS_SQL = r"""
WITH items AS (""" + READ_QUESTIONS_SQL + r"""), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id
      ORDER BY last_activity_date DESC NULLS LAST, fetched_at DESC, page_id DESC, position ASC) AS rn
  FROM items
)
SELECT question_id, page_id, position, fetched_at, title, body, tags, creation_date, last_activity_date
FROM ranked WHERE rn = 1
"""

CURRENT_LABELS_SQL = r"""
WITH r AS (
  SELECT request_id, any_value(question_id) AS question_id, any_value(label) AS label,
         any_value(requested_at) AS requested_at
  FROM label_requests WHERE label IN (0, 1) GROUP BY request_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY requested_at DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY question_id) AS requests
  FROM r
)
SELECT question_id, CAST(label AS INTEGER) AS label, request_id, requests FROM ranked WHERE rn = 1
"""

LABEL_QUESTIONS_SQL = r"""
SELECT v.question_id, v.title, v.body, v.tags, l.label
FROM (""" + LATEST_QUESTION_VERSIONS_SQL + r""") v JOIN (""" + CURRENT_LABELS_SQL + r""") l USING (question_id)
"""

FEED_QUESTION_IDS_SQL = r"""
WITH polls AS (
  SELECT poll_id, timezone('UTC', any_value(polled_at)) AS polled_at, any_value(payload) AS payload
  FROM feed_polls GROUP BY poll_id
), arrays AS (
  SELECT poll_id, polled_at, json_extract(payload, '$.items') AS items
  FROM polls
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$.items') = 'ARRAY' ELSE false END
), numbered AS (
  SELECT poll_id, polled_at, items, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS i FROM arrays
)
SELECT poll_id, polled_at, CAST(i AS INTEGER) AS position,
       CAST(json_extract(items, '$[' || i || ']')->>'$.question_id' AS BIGINT) AS question_id
FROM numbered
WHERE json_extract(items, '$[' || i || ']')->>'$.question_id' IS NOT NULL
"""

NEW_FEED_IDS_SQL = r"""
WITH ids AS (""" + FEED_QUESTION_IDS_SQL + r"""),
known AS (
  SELECT id AS question_id FROM question_store
  UNION SELECT question_id FROM (""" + CURRENT_LABELS_SQL + r""")
), fresh AS (
  SELECT * FROM ids WHERE question_id NOT IN (SELECT question_id FROM known WHERE question_id IS NOT NULL)
)
SELECT question_id, min(poll_id) AS first_poll_id, arg_min(polled_at, poll_id) AS first_polled_at,
       count(DISTINCT poll_id) AS polls
FROM fresh GROUP BY question_id
"""

SCAN_STOP_WORDS_SQL = "SELECT stopword FROM stop_list"

TAG_STOP_WORDS_SQL = r"""
SELECT DISTINCT stopword FROM (
  SELECT stopword FROM stop_list
  UNION ALL SELECT unnest(tags) AS stopword FROM (""" + READ_QUESTIONS_SQL + r""")
) WHERE stopword IS NOT NULL
"""

STRIP_MARKUP_SQL = r"""
SELECT page_id, position,
       regexp_replace(regexp_replace(regexp_replace(title || ' ' || body,
           '<a [^>]*/>', ' ', 'g'), '(?s)<code>.*?</code>', ' ', 'g'), '<[^>]*>', ' ', 'g') AS text
FROM (""" + READ_QUESTIONS_SQL + r""")
"""

NORMALIZE_TEXT_SQL = r"""
SELECT page_id, position,
       regexp_replace(regexp_replace(lower(regexp_replace(text,
           '[\n\r\t0-9"/&\\#\-''=()?:!.,;{}*\[\]]', ' ', 'g')), ' {2,}', ' ', 'g'), '^ | $', '', 'g') AS text
FROM (""" + STRIP_MARKUP_SQL + r""")
"""

TOKENIZE_SQL = r"""
SELECT page_id, position, list_filter(string_split(text, ' '), lambda x: x <> '') AS tokens
FROM (""" + NORMALIZE_TEXT_SQL + r""")
"""

CLEAN_TOKENS_SQL = r"""
WITH v AS (""" + LATEST_QUESTION_VERSIONS_SQL + r""")
SELECT question_id,
       list_filter(string_split(regexp_replace(regexp_replace(lower(regexp_replace(
           regexp_replace(regexp_replace(regexp_replace(title || ' ' || body,
               '<a [^>]*/>', ' ', 'g'), '(?s)<code>.*?</code>', ' ', 'g'), '<[^>]*>', ' ', 'g'),
           '[\n\r\t0-9"/&\\#\-''=()?:!.,;{}*\[\]]', ' ', 'g')), ' {2,}', ' ', 'g'), '^ | $', '', 'g'), ' '),
           lambda x: x <> '') AS tokens
FROM v
"""
