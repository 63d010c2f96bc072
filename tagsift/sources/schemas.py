"""Declared schemas for everything the library reads.  JSON is never inferred."""

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("creation_date", T.LongType()),
    T.StructField("last_activity_date", T.LongType()),
])

# One API response: only the fields the library uses are declared.
PAGE = T.StructType([T.StructField("items", T.ArrayType(ITEM))])

# The same response read for its tags only; the text fields are never built.
PAGE_TAGS = T.StructType([T.StructField("items", T.ArrayType(T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])))])

FEED_ITEM = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("last_activity_date", T.LongType()),
    T.StructField("score", T.LongType()),
])
FEED = T.StructType([T.StructField("items", T.ArrayType(FEED_ITEM))])

QUESTION_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("requested_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

FEED_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("body", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("label", T.IntegerType()),
])

STOP_WORDS = T.StructType([T.StructField("stopword", T.StringType())])

DICTIONARY = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("df", T.LongType()),
])

# Ledger of the landed pages that a store has taken in.
ARRIVALS = T.StructType([
    T.StructField("arrival", T.StringType()),
    T.StructField("pages", T.LongType()),
    T.StructField("questions", T.LongType()),
])
