"""Landed API responses: parsing, validation and the recent-activity feed.

A landed row holds one raw response line.  Rows can be delivered twice (same
landing id), payloads can be truncated, empty or an error object, and items
can lack their text.  Parsing uses declared schemas; a payload that does not
parse yields no question and is reported by :func:`validate_pages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.operators.joins import BROADCAST_MAX_ROWS, checkpointed
from tagsift.sources import schemas


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that came back in fewer than half as many partitions as the cluster has cores.

    A large table arrives in many splits and is left alone; a small file
    written as a single row group would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table, projecting the named columns at the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def parse_payload(payload: Column, schema=schemas.PAGE) -> Column:
    """Parse a response line with a declared schema; null unless the whole line is one JSON object.

    The parser stops at the end of the first value, so the line is read as an array in which a mark follows it.  A second
    value behind the object then makes the array longer, and a bracket that closes it too early cuts off the mark, which is
    the line's own hash.
    """
    mark = F.xxhash64(payload)
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_mark", T.LongType())]))
    read = F.from_json(F.concat(F.lit("["), payload, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")), marked)
    whole = F.filter(F.array(read), lambda a: (F.size(a) == 2) & (F.get(a, 1)["_mark"] == mark))
    return F.get(F.get(whole, 0), 0)


def distinct_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Drop repeated deliveries of the same landed row (exact copies share the key)."""
    return pages.dropDuplicates([key])


def distinct_table_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """As :func:`distinct_pages`, for a large table in which few rows come twice.

    Only the keys are shuffled, to find the repeated ones, and then the rows that have these; all others stay where they are.
    """
    repeated = checkpointed(pages.groupBy(key).count().where("count > 1").select(F.col(key).alias("_repeated")))
    if repeated.count() > BROADCAST_MAX_ROWS:
        return distinct_pages(pages, key)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    once, copies = (pages.join(F.broadcast(repeated), same, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(distinct_pages(copies, key))


def question_items(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per question item of each landed response.

    Columns: page_id, position (0-based index in ``items``), fetched_at,
    question_id, title, body, tags, creation_date, last_activity_date.  Null
    or missing text becomes the empty string and missing tags an empty array.
    Items without a question id give no row; so do payloads that are not a
    JSON object or carry no items.

    With ``dedupe`` repeated deliveries of a landed row count once; callers
    whose result does not change with copies (such as the newest version of
    each question) can skip that shuffle.
    """
    return items_of(parsed_pages(distinct_pages(pages) if dedupe else pages))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Landed responses with their payload parsed into ``p``, for jobs that read it several times."""
    return pages.select("page_id", "requested_id", "fetched_at", parse_payload(F.col("payload")).alias("p"))


def items_of(parsed: DataFrame) -> DataFrame:
    """Rows as of :func:`question_items`, from responses that are parsed already."""
    # An outer explode, as Spark checks the array of an inner one beforehand and parses every line again for that.
    items = parsed.select("page_id", "fetched_at", F.posexplode_outer(F.col("p.items")).alias("position", "item"))
    return (items
            .where(F.col("item.question_id").isNotNull())
            .select(
                "page_id",
                F.col("position").cast("int").alias("position"),
                "fetched_at",
                F.col("item.question_id").alias("question_id"),
                F.coalesce(F.col("item.title"), F.lit("")).alias("title"),
                F.coalesce(F.col("item.body"), F.lit("")).alias("body"),
                F.coalesce(F.col("item.tags"), F.array().cast("array<string>")).alias("tags"),
                F.timestamp_seconds(F.col("item.creation_date")).alias("creation_date"),
                F.timestamp_seconds(F.col("item.last_activity_date")).alias("last_activity_date"),
            ))


def tags_of(parsed: DataFrame) -> DataFrame:
    """Distinct tags over every item of parsed responses, verbatim (column ``tag``)."""
    items = parsed.select(F.explode_outer(F.col("p.items")).alias("item")).where(F.col("item.question_id").isNotNull())
    return items.select(F.explode_outer(F.col("item.tags")).alias("tag")).where(F.col("tag").isNotNull()).distinct()


def all_tags(pages: DataFrame) -> DataFrame:
    """Distinct tags over every item of every landed response, verbatim (column ``tag``)."""
    return tags_of(pages.select(parse_payload(F.col("payload"), schemas.PAGE_TAGS).alias("p")))


def validate_pages(pages: DataFrame) -> DataFrame:
    """Status of every distinct landed response.

    ``status`` is ``malformed`` (not a JSON object), ``error`` (no items
    array), ``empty`` (no items) or ``ok``.  ``items`` counts the items and
    ``missing_text`` those whose title or body is null or missing; both are 0
    unless the status is ok.
    """
    return status_of(parsed_pages(distinct_pages(pages)))


def status_of(parsed: DataFrame) -> DataFrame:
    """Rows as of :func:`validate_pages`, one for each parsed response."""
    items = F.col("p.items")
    status = (F.when(F.col("p").isNull(), F.lit("malformed"))
              .when(items.isNull(), F.lit("error"))
              .when(F.size(items) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    ok = status == F.lit("ok")
    missing = F.size(F.filter(items, lambda i: i["title"].isNull() | i["body"].isNull()))
    return parsed.select(
        "page_id", "requested_id", "fetched_at",
        status.alias("status"),
        F.when(ok, F.size(items)).otherwise(F.lit(0)).cast("int").alias("items"),
        F.when(ok, missing).otherwise(F.lit(0)).cast("int").alias("missing_text"),
    )


def feed_items(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Items of each distinct feed poll (poll_id, polled_at, position, question_id, last_activity_date).

    Callers whose result does not change with repeated polls (a minimum or a
    distinct count per question) pass ``dedupe=False`` to skip that shuffle.
    """
    src = distinct_pages(polls, "poll_id") if dedupe else polls
    parsed = src.select(
        "poll_id", "polled_at", parse_payload(F.col("payload"), schemas.FEED).alias("p"))
    items = parsed.select("poll_id", "polled_at", F.posexplode_outer(F.col("p.items")).alias("position", "item"))
    return (items.where(F.col("item.question_id").isNotNull())
            .select("poll_id", "polled_at", F.col("position").cast("int").alias("position"),
                    F.col("item.question_id").alias("question_id"),
                    F.timestamp_seconds(F.col("item.last_activity_date")).alias("last_activity_date")))


def feed_question_ids(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Question ids of each distinct feed poll in feed order; columns and ``dedupe`` as in :func:`feed_items`."""
    return feed_items(polls, dedupe).drop("last_activity_date")


def write_landed_files(pages: DataFrame, path: str) -> None:
    """Write each distinct landed payload as one line of gzip-compressed text files."""
    (distinct_pages(pages).select(F.col("payload").alias("value"))
     .write.mode("overwrite").option("compression", "gzip").text(path))


def read_landed_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read gzipped JSON response lines with a declared schema.

    Returns ``(items, quarantine)``: items has one row per question item
    (question_id, title, body, tags, with null text as ''); quarantine holds
    every line that is not a well-formed JSON object (column ``line``).
    """
    lines = spark.read.text(path)
    checked = lines.select(F.col("value").alias("line"), parse_payload(F.col("value")).isNotNull().alias("ok"))
    parsed = checked.where("ok").select(parse_payload(F.col("line")).alias("p"))
    items = parsed.select(F.explode(F.col("p.items")).alias("item")).where(F.col("item.question_id").isNotNull())
    out = items.select(
        F.col("item.question_id").alias("question_id"),
        F.coalesce(F.col("item.title"), F.lit("")).alias("title"),
        F.coalesce(F.col("item.body"), F.lit("")).alias("body"),
        F.coalesce(F.col("item.tags"), F.array().cast("array<string>")).alias("tags"),
    )
    return out, checked.where(~F.col("ok")).select("line")
