"""The provider's title list: comma-separated ``<film id>,<year>,<title>``
lines, no header and no quoting.

Parsing follows a plain three-field split: an unquoted comma inside a title
cuts it (``North, South: Season 1`` becomes ``North``) unless ``commas="keep"``
asks for the whole rest of the line, and an id or year that
is not exactly an integer (``NULL``, ``nineteen``) becomes NULL. The rule is a
native expression over the line, so the table form and raw files parse alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.numbers import strict_int


def _fields(line: Column, commas: str) -> list[Column]:
    if commas not in ("cut", "keep"):
        raise ValueError(f"commas must be 'cut' or 'keep', not {commas!r}")
    parts = F.split(line, ",", 3 if commas == "keep" else -1)
    title = F.get(parts, 2)
    return [
        strict_int(F.get(parts, 0), "bigint").alias("movie_id"),
        strict_int(F.get(parts, 1), "int").alias("year"),
        F.when(title != F.lit(""), title).alias("title"),
    ]


def title_list(lines: DataFrame, with_position: bool = False, commas: str = "cut") -> DataFrame:
    """``movie_id, year, title`` for every non-empty line of a
    ``(file_name, line_no, line)`` table (plus the position when asked)."""
    extra = ["file_name", "line_no"] if with_position else []
    return lines.where(F.col("line") != F.lit("")).select(*_fields(F.col("line"), commas), *extra)


# What windows-1252 holds where ISO-8859-1 has control characters.
_HIGH = [(chr(n), bytes([n]).decode("cp1252")) for n in range(0x80, 0xA0) if n not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)]


def _windows_1252(value: Column) -> Column:
    text = F.decode(value, "ISO-8859-1")
    return F.translate(text, "".join(a for a, _ in _HIGH), "".join(b for _, b in _HIGH))


def read_title_files(
    spark: SparkSession, paths: str | list[str], commas: str = "cut", encoding: str = "UTF-8"
) -> DataFrame:
    """Title list text files to ``movie_id, year, title``. Older files may need
    another ``encoding``, such as ``ISO-8859-1``, for accented titles.

    With ``encoding="detect"`` each file is read in its own: UTF-8 if all of its lines are
    valid in it, else windows-1252."""
    rows = spark.read.text(paths).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"))
    if encoding == "detect":
        # One row per file that isn't UTF-8.
        older = rows.groupBy("path").agg(F.bool_and(F.is_valid_utf8(F.col("value").cast("string"))).alias("utf8")).where("not utf8")
        text = F.when(F.col("utf8").isNull(), F.col("value").cast("string")).otherwise(_windows_1252(F.col("value")))
        lines = rows.join(older, "path", "left").select(text.alias("line"))
    else:
        lines = rows.select(F.decode("value", encoding).alias("line"))
    return lines.where(F.col("line") != F.lit("")).select(*_fields(F.col("line"), commas))
