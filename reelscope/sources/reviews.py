"""Review rows: tab-separated files with a header, every column text.

A review becomes a source rating of company ``amazon``: the star rating read
leniently (``' 4'`` and ``'5.0'`` are read, ``five`` and ``6`` are not), the
release year read from the first parenthesised number of the raw product
title, and the raw title kept unchanged for keying later.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions.numbers import in_range, lenient_int
from reelscope.functions.titles import release_year

REVIEW_COMPANY = "amazon"


def star_rating(col: Column | str = "star_rating") -> Column:
    """Star rating 1..5 of a review, NULL when unreadable or out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return in_range(lenient_int(c, "int"), 1, 5)


def review_ratings(reviews: DataFrame, company: str = REVIEW_COMPANY, carry: Sequence[Column] = ()) -> DataFrame:
    """``rating, year, title, company`` for every review row, repeats kept, then ``carry``."""
    return reviews.select(
        star_rating().alias("rating"),
        release_year(F.col("product_title")).alias("year"),
        F.col("product_title").alias("title"),
        F.lit(company).alias("company"),
        *carry,
    )


def read_review_files(spark: SparkSession, paths: str | list[str], quote: str = "") -> DataFrame:
    """Read review TSV files (plain or ``.gz``; Spark picks the codec from the
    extension) with a header, all columns as text, plus the source file path.

    Quoting is off by default: a title with an unclosed leading quote would
    otherwise swallow the following fields. A file whose header names other
    columns, or the same ones in another order, ends the job; such files are read by
    :func:`read_review_files_by_header`."""
    schema = schemas.REVIEWS
    text_schema = type(schema)([f for f in schema.fields if f.name != "file_name"])
    df = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", quote)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .schema(text_schema)
        .csv(paths)
    )
    return df.select(F.col("_metadata.file_path").alias("file_name"), *schemas.REVIEW_COLUMNS)


def read_review_files_by_header(spark: SparkSession, paths: str | list[str], quote: str = "") -> DataFrame:
    """Like :func:`read_review_files`, for files whose headers list the columns in
    different orders: every column is found by its name in the file's own header.

    Columns that a header lacks are NULL, and unknown ones are left out. A first pass takes
    the header line of each file. Files with equal headers are then read together, each
    with the columns it needs."""
    rows = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value", F.monotonically_increasing_id().alias("at")
    )
    headers = rows.where("start = 0").groupBy("path").agg(F.min_by("value", "at").alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for header, files in layouts:
        columns = header.rstrip("\r").split("\t")
        if len(set(columns)) < len(columns):
            raise ValueError(f"{unquote(files[0])} names a column twice: {header!r}")
        part = (
            spark.read.option("sep", "\t").option("header", True).option("quote", quote)
            .schema(", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
            # Paths come back encoded, and are read as patterns.
            .csv([re.sub(r"([][{}*?\\])", r"\\\1", unquote(f)) for f in files])
        )
        parts.append(part.select(
            F.col("_metadata.file_path").alias("file_name"),
            *(F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in schemas.REVIEW_COLUMNS),
        ))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.REVIEWS)


def write_review_files(reviews: DataFrame, path: str) -> str:
    """Write review rows as gzip tab-separated files with a header, one file
    per ``file_name`` (a folder per file name holds it); quoting off, NULL as
    the empty field. Rows of one file name go to one task."""
    (
        reviews.repartition("file_name")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .csv(path)
    )
    return path


def read_written_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_review_files` back, every column
    as text, with the file name restored from the folder."""
    schema = schemas.REVIEWS
    text_schema = type(schema)([f for f in schema.fields if f.name != "file_name"] + [schema["file_name"]])
    df = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    return df.select("file_name", *schemas.REVIEW_COLUMNS)
