"""The block-structured rating dump: header lines ``<film id>:`` each followed
by detail lines ``<user id>,<rating>,<YYYY-MM-DD>``.

The dump arrives either as a line table ``(file_name, line_no, line)`` or as
raw text files. Both go through the same chunked block fill
(:mod:`reelscope.operators.blocks`); every rule below is a native column
expression, so no line passes through Python.

Rules: lines are ordered by file name, then line number, across all files. A
line containing ':' is a header; every other line is a detail split on ','.
A detail takes the film id of the nearest header above it; details before the
first header, under a header whose id is not an integer, or whose user id or
rating cannot be read, or whose rating lies outside 1..5, yield no rating and
are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.numbers import in_range, lenient_int
from reelscope.operators.blocks import (
    DEFAULT_CHUNK_LINES,
    assign_blocks,
    header_id,
    is_blank,
    is_header,
    numbered_lines,
)

# Quarantine reasons, in the order they are tested.
REJECT_REASONS = ["blank", "orphan", "bad_header", "bad_user", "bad_rating", "rating_range"]


def _with_fields(lines: DataFrame) -> DataFrame:
    """Detail fields of every line. Applied inside the block fill, after its
    shuffle and before its carry join, so the regular expressions run once
    per line in parallel over chunks, and a later filter on the fields
    cannot be pushed back into a second evaluation."""
    fields = F.col("_fields")
    detail = ~is_header(F.col("line"))
    # A column of its own, so that a line is split once and not for each field.
    return lines.withColumn("_fields", F.split(F.col("line"), ",", -1)).select(
        *lines.columns,
        F.when(detail, lenient_int(F.get(fields, 0), "bigint")).alias("user_id"),
        F.when(detail, lenient_int(F.get(fields, 1), "int")).alias("rating"),
        F.when(detail, F.trim(F.get(fields, 2))).alias("rating_date"),
        (detail & is_blank(F.col("line"))).alias("_blank"),
    )


def _parsed(assigned: DataFrame) -> DataFrame:
    """The rejection reason of every line (NULL for headers and for lines
    that yield a rating)."""
    reason = (
        F.when(F.col("is_header"), F.lit(None))
        .when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("has_header"), F.lit("orphan"))
        .when(F.col("movie_id").isNull(), F.lit("bad_header"))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
        .when(in_range(F.col("rating"), 1, 5).isNull(), F.lit("rating_range"))
    )
    return assigned.select("*", reason.alias("reason")).drop("_blank")


def parse_dump(
    lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, entering: DataFrame | None = None
) -> DataFrame:
    """Every line of a ``(file_name, line_no, line)`` table with its block
    assignment, detail fields and rejection reason.

    ``entering`` (``file_name, enter_hdr``) gives the header entering each
    file when files are parsed apart from the ones before them; ``enter_hdr``
    is a ``struct(p, id)`` or NULL when no header precedes the file."""
    if entering is not None:
        entering = entering.select(F.col("file_name").alias("_file"), F.col("enter_hdr").alias("_enter_hdr"))
    return _parsed(assign_blocks(numbered_lines(lines, chunk_lines), entering, per_line=_with_fields))


def ratings_of(parsed: DataFrame, with_position: bool = False) -> DataFrame:
    """Valid ratings of a parsed dump: ``movie_id, user_id, rating,
    rating_date`` (plus ``file_name, line_no`` when asked)."""
    cols = ["movie_id", "user_id", "rating", "rating_date"]
    if with_position:
        cols += ["file_name", "line_no"]
    return parsed.where(~F.col("is_header") & F.col("reason").isNull()).select(*cols)


def rejected_of(parsed: DataFrame) -> DataFrame:
    """Quarantined lines of a parsed dump: ``file_name, line_no, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def block_ratings(
    lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, on_error: str = "drop"
) -> DataFrame:
    """One row per valid rating of the dump, carrying its block's film id.
    Malformed lines are dropped, or end the job with ``on_error="fail"``; blank
    lines never do."""
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    parsed = parse_dump(lines, chunk_lines)
    if on_error == "fail":
        place = F.concat_ws(" ", F.col("reason"), F.lit("in"), "file_name", F.lit("line"), F.col("line_no").cast("string"))
        malformed = ~F.col("is_header") & F.col("reason").isNotNull() & (F.col("reason") != "blank")
        parsed = parsed.where(F.when(malformed, F.raise_error(place).cast("boolean")).otherwise(F.lit(True)))
    return ratings_of(parsed)


def rejected_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per non-header line that yields no rating, with the first
    reason that applies."""
    return rejected_of(parse_dump(lines, chunk_lines))


def block_headers(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every line with the film id and number of the block it belongs to."""
    return assign_blocks(numbered_lines(lines, chunk_lines)).select(
        "file_name", "line_no", "is_header", "movie_id", "block_no"
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per dump file: whether it has a header, and its last header as
    ``struct(p, id)`` (the header's line number and film id)."""
    hdr = F.when(
        is_header(F.col("line")), F.struct(F.col("line_no").alias("p"), header_id(F.col("line")).alias("id"))
    )
    return lines.groupBy("file_name").agg(F.max(hdr).alias("last_hdr"))


def file_metrics(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per dump file: lines, headers, ratings kept and rejections by reason."""
    parsed = parse_dump(lines, chunk_lines)
    kept = ~F.col("is_header") & F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_header")).alias("headers"),
        F.count_if(kept).alias("kept"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw dump text files as an ordered line table ready for
    :func:`assign_blocks`: each input split is one chunk, and lines are ordered
    inside it by a scan-time id (never compared across splits)."""
    df = spark.read.text(paths)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_chunk"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def parse_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like :func:`parse_dump` for raw text files; ``line_no`` is the 1-based
    line number inside each file."""
    assigned = assign_blocks(text_lines(spark, paths), per_line=_with_fields).withColumn("line_no", F.col("line_index"))
    return _parsed(assigned)


def block_text(ratings_with_position: DataFrame) -> DataFrame:
    """Ratings as block-structured ``line`` rows in write order (``_o``):
    each film's ratings follow one header line ``<movie_id>:``; a NULL date
    is written as a line with two fields.

    The first rating of each film is found with an aggregation (no window
    over the hot film); the caller sorts by ``_o`` and writes, so a block may
    continue across the end of one output file into the next."""
    keyed = ratings_with_position.select(
        "movie_id", "user_id", "rating", "rating_date",
        F.struct("file_name", "line_no").alias("_pos"),
    )
    firsts = keyed.groupBy("movie_id").agg(F.min("_pos").alias("_first"))
    detail = F.concat_ws(
        ",", F.col("user_id").cast("string"), F.col("rating").cast("string"), F.col("rating_date")
    )
    lines = keyed.join(firsts, "movie_id").select(
        "movie_id",
        "_pos",
        F.explode(
            F.when(
                F.col("_pos") == F.col("_first"),
                F.array(
                    F.struct(F.lit(0).alias("k"), F.concat(F.col("movie_id").cast("string"), F.lit(":")).alias("line")),
                    F.struct(F.lit(1).alias("k"), detail.alias("line")),
                ),
            ).otherwise(F.array(F.struct(F.lit(1).alias("k"), detail.alias("line"))))
        ).alias("_l"),
    )
    return lines.select(F.struct("movie_id", "_pos", "_l.k").alias("_o"), F.col("_l.line").alias("line"))


def write_block_text(ratings_with_position: DataFrame, path: str, files: int | None = None) -> str:
    """Write ratings as block-structured text files, globally ordered by film so
    part-file name order is block order. Without ``files``, their number follows
    the data: adaptive execution merges small ranges."""
    lines = block_text(ratings_with_position)
    ranged = lines.repartitionByRange(files, "_o") if files else lines.repartitionByRange("_o")
    (
        ranged.sortWithinPartitions("_o")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
    return path


def write_outcomes(parsed: DataFrame, path: str) -> tuple[str, str]:
    """Write a parsed dump's ratings and its quarantine in one pass, as
    ``<path>/outcome=rating`` and ``<path>/outcome=rejected`` (replacing
    earlier output); returns the two folders. Headers are not written, and the text of a
    line is kept only where it yields no rating."""
    outcome = F.when(F.col("reason").isNull(), F.lit("rating")).otherwise(F.lit("rejected"))
    rows = parsed.where(~F.col("is_header")).select(
        "movie_id", "user_id", "rating", "rating_date", "file_name", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason",
        outcome.alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=rating", f"{path}/outcome=rejected"


def read_outcome_ratings(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    cols = ["movie_id", "user_id", "rating", "rating_date"] + (["file_name", "line_no"] if with_position else [])
    return spark.read.parquet(folder).select(*cols)
