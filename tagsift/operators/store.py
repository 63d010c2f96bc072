"""A question store on plain Parquet with one atomic commit for all its tables.

Tables: ``questions`` (id, body, tags, label), ``dictionary`` (word, df),
``stop_words`` (stopword), plus any job output such as ``quarantine`` or
``predictions``.  Data go to folders of their own, named at random.  A manifest then
names the folders that make up each table, and only the newest manifest counts.  So a
job never overwrites its own input, several tables change together or not at
all, and what a failed job has written is never read and never in the way.
A stream that looks up what it has stored before it adds to it therefore counts nothing
twice, wherever it stops.  The store assumes one writer.

Counts in the dictionary add up over its folders, so a job adds what has changed
instead of writing all words again.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.operators.features import document_frequency_of_rows
from tagsift.sources import schemas

SCHEMAS = {
    "questions": schemas.QUESTIONS,
    "dictionary": schemas.DICTIONARY,
    "stop_words": schemas.STOP_WORDS,
}


# A table gets this many folders before they are merged.
MAX_FOLDERS = 200


class QuestionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file_system(self):
        """The Hadoop file system of the store, and its class of paths."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _newest_manifest(self) -> int:
        fs, path = self._file_system()
        folder = path(f"{self.root}/manifests")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n) for n in names if n.isdigit()), default=-1)

    def tables(self) -> dict[str, list[str]]:
        """The folders of each table."""
        newest = self._newest_manifest()
        if newest < 0:
            return {}
        # Read as a file, as a Spark job for each look at the manifest would take longer than many of the tables do.
        fs, path = self._file_system()
        file = fs.open(path(f"{self.root}/manifests/{newest}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def _publish(self, tables: dict[str, list[str]]) -> None:
        """Renaming the manifest makes it visible as a whole."""
        fs, path = self._file_system()
        draft = path(f"{self.root}/manifests/draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(tables).encode()))
        out.close()
        if not fs.rename(draft, path(f"{self.root}/manifests/{self._newest_manifest() + 1}")):
            raise OSError(f"the manifest of {self.root} can't be published")

    def _put(self, table: str, df: DataFrame) -> str:
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def _put_all(self, tables: list[tuple[str, DataFrame]]) -> list[str]:
        """Write the tables at the same time, since most are too small to keep a cluster busy."""
        if not tables:
            return []
        with ThreadPoolExecutor(len(tables)) as pool:
            started = [pool.submit(inheritable_thread_target(self.spark)(self._put), name, df) for name, df in tables]
        return [s.result() for s in started]

    def exists(self, table: str) -> bool:
        return table in self.tables()

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of ``table``; an empty frame with ``schema`` when absent."""
        folders = self.tables().get(table)
        schema = schema or SCHEMAS.get(table)
        if folders is None:
            if schema is None:
                raise ValueError(f"table {table} does not exist and has no declared schema")
            # Without a list of rows, no Python worker has to start.
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        df = self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])
        if table == "dictionary" and len(folders) > 1:
            df = df.groupBy("word").agg(F.sum("df").alias("df")).where("df > 0")
        return df.select(*[f.name for f in schema.fields]) if schema is not None else df

    def commit(self, replaced: dict[str, DataFrame] | None = None, added: dict[str, DataFrame] | None = None) -> None:
        """Replace some tables and add rows to others, all at once.

        What a table has in ``MAX_FOLDERS`` folders is written again as one.
        """
        old = self.tables()
        names, frames = list(replaced or {}), list((replaced or {}).values())
        before = {name: [] for name in names}
        for name, df in (added or {}).items():
            schema = SCHEMAS.get(name)
            before[name] = old.get(name, [])
            if len(before[name]) >= MAX_FOLDERS:
                before[name] = [self._put(name, self.read(name))]
            names.append(name)
            frames.append(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema else df)
        folders = {name: [*before[name], folder] for name, folder in zip(names, self._put_all(list(zip(names, frames))))}
        self._publish(old | folders)

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables in one commit."""
        self.commit(replaced=tables)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Replace ``table`` by ``df`` and return the stored table."""
        self.commit(replaced={table: df})
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``table``."""
        self.commit(added={table: df})
        return self.read(table)

    def create(self, seed: dict[str, DataFrame] | None = None) -> "QuestionStore":
        """Create the question, dictionary and stop-word tables when missing.

        ``seed`` gives initial rows per table; without a dictionary seed the
        dictionary is counted from the seeded questions, so it always matches
        the stored questions.  Tables that exist are left as they are, so
        creating twice changes nothing.
        """
        seed = dict(seed or {})
        if "dictionary" not in seed and seed.get("questions") is not None:
            seed["dictionary"] = document_frequency_of_rows(seed["questions"])
        present = self.tables()
        missing = {}
        for table, schema in SCHEMAS.items():
            if table not in present:
                rows = seed.get(table)
                if rows is None:
                    rows = self.spark.createDataFrame([], schema)
                missing[table] = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if missing:
            self.write_all(missing)
        return self


def append_questions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """All stored rows, duplicates kept, followed by the new rows."""
    cols = ["id", "body", "tags", "label"]
    return stored.select(*cols).unionByName(new.select(*cols))


def upsert_questions(stored: DataFrame, new: DataFrame, key: tuple[str, ...] = ("id",)) -> DataFrame:
    """Replace every stored row whose key occurs among the new rows.

    With ``key=("label", "id")`` a relabelled question keeps its rows under
    the old label; stored rows with a null label are then always kept.
    """
    cols = ["id", "body", "tags", "label"]
    keys = list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    new_keys = new.select(*keys).where(present).distinct()
    kept = stored.join(new_keys, keys, "left_anti")
    return kept.select(*cols).unionByName(new.select(*cols))


def words_of(questions: DataFrame, body: str = "body") -> DataFrame:
    """Distinct non-empty words of the given question bodies (column ``word``)."""
    ex = questions.select(F.explode(F.col(body)).alias("word"))
    return ex.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def extend_dictionary(known_words: DataFrame, new_words: DataFrame) -> DataFrame:
    """New words not yet known, once each."""
    return new_words.select("word").distinct().join(known_words.select("word"), "word", "left_anti")


def merge_document_frequency(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add document-frequency deltas to stored counts (both word, df)."""
    return stored.unionByName(delta.select("word", "df")).groupBy("word").agg(F.sum("df").cast("bigint").alias("df"))


def stop_words_append(stored: DataFrame, new_words: DataFrame) -> DataFrame:
    """The stored stop rows as they are, plus new words not already stored, once each."""
    fresh = new_words.select("stopword").where(F.col("stopword").isNotNull()).distinct() \
        .join(stored.select("stopword").distinct(), "stopword", "left_anti")
    return stored.select("stopword").unionByName(fresh)


def stop_words_set(stored: DataFrame, new_words: DataFrame) -> DataFrame:
    """The stored stop words and the new ones as a set."""
    return stored.select("stopword").unionByName(new_words.select("stopword")) \
        .where(F.col("stopword").isNotNull()).distinct()
