"""Questions as delimited text lines: ``id,body-items,tag-items,label``.

The format cannot escape its delimiters or line breaks, so a question whose stems
or tags contain one is refused (returned as a reject) instead of being written wrongly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_DELIMITER = ","
ITEM_DELIMITER = "-"


def split_exportable(questions: DataFrame, field: str = FIELD_DELIMITER,
                     item: str = ITEM_DELIMITER) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects): one ``line`` per question whose items hold no delimiter or line break; the others as rows."""
    def clean(arr: Column) -> Column:
        return ~F.exists(F.coalesce(arr, F.array().cast("array<string>")), lambda x: F.coalesce(
            x.contains(field) | x.contains(item) | x.contains("\n") | x.contains("\r"), F.lit(False)))

    ok = clean(F.col("body")) & clean(F.col("tags"))
    line = F.concat_ws(field,
                       F.col("id").cast("string"),
                       F.array_join(F.coalesce(F.col("body"), F.array().cast("array<string>")), item),
                       F.array_join(F.coalesce(F.col("tags"), F.array().cast("array<string>")), item),
                       F.coalesce(F.col("label").cast("string"), F.lit("")))
    flagged = questions.select("id", "body", "tags", "label", ok.alias("_ok"), line.alias("line"))
    return flagged.where("_ok").select("line"), flagged.where(~F.col("_ok")).drop("_ok", "line")


def parse_lines(lines: DataFrame, field: str = FIELD_DELIMITER,
                item: str = ITEM_DELIMITER) -> tuple[DataFrame, DataFrame]:
    """(questions, rejects): typed rows from lines with exactly four fields; other lines rejected."""
    parts = F.split(F.col("line"), re.escape(field), -1)
    with_parts = lines.select("line", parts.alias("f"))
    good = with_parts.where(F.size("f") == 4)

    def items(c: Column) -> Column:
        return F.when(c == "", F.array().cast("array<string>")).otherwise(
            F.split(c, re.escape(item), -1))

    rows = good.select(
        F.col("f")[0].try_cast("bigint").alias("id"),
        items(F.col("f")[1]).alias("body"),
        items(F.col("f")[2]).alias("tags"),
        F.when(F.col("f")[3] == "", F.lit(None)).otherwise(F.col("f")[3]).try_cast("int").alias("label"))
    return rows, with_parts.where(F.size("f") != 4).select("line")
