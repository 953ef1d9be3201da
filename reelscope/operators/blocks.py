"""Block assignment for header/detail text: every line learns the header above it.

A block-structured dump is a sequence of lines in which a header line
(``<film id>:``) is followed by its detail lines, and a block may continue
across the end of a file into the next one. Attaching each detail to its
header is a forward fill over the global line order.

A single ordered window over the whole dump would pull every line into one
task. Instead the order is cut into *chunks* of bounded size (a range of line
numbers of one file, or one input split of a text file):

1. One aggregation pass reduces each chunk to its last header, its header
   count and its line count. This table has one row per chunk, so it is tiny.
   It is written out, so that its later uses don't read the lines again.
2. A window over the chunks of each file, and one over the files, turn that
   table into the header entering each chunk, the number of headers before it
   and the number of lines before it.
3. A window partitioned by chunk fills headers inside each chunk; the carried
   values are joined back on the same chunk key, so the joined side reuses the
   window's partitioning and the big side is shuffled once.

Chunks have a fixed maximum size, so a hot film holding a tenth of all lines
spreads over many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numbers import WS, trimmed_int
from reelscope.session import written

# Lines per chunk when the order comes from explicit line numbers.
DEFAULT_CHUNK_LINES = 1 << 15


def header_id(line: Column) -> Column:
    """Film id of a header line: the text before the first ':' with outer
    whitespace removed, as a 64-bit integer; NULL if it is not an integer."""
    return trimmed_int(F.substring_index(line, ":", 1), "bigint")


def is_header(line: Column) -> Column:
    """A line containing ':' is a header."""
    return line.contains(":")


def is_blank(line: Column) -> Column:
    """Empty after removing whitespace."""
    return line.rlike(f"^{WS}*$")


def _chunk_carry(base: DataFrame, entering: DataFrame | None = None) -> DataFrame:
    """Per (file, chunk): the last header before the chunk, headers before it
    and lines before it, over the global (file, chunk, pos) order.

    With ``entering`` (``_file, _enter_hdr``), the header entering each file
    is taken from it instead of from the files before it in ``base``."""
    # Primitive aggregates (hash aggregation); the struct is rebuilt after.
    hdr_pos = F.when(F.col("_hdr").isNotNull(), F.col("_pos"))
    per_chunk = base.groupBy("_file", "_chunk").agg(
        F.max(hdr_pos).alias("_lp"),
        F.max_by(F.col("_hdr.id"), hdr_pos).alias("_lid"),
        F.count("_hdr").alias("_n_hdr"),
        F.count(F.lit(1)).alias("_n_lines"),
    )
    per_chunk = written(per_chunk, "block_chunks").select(
        "_file", "_chunk", "_n_hdr", "_n_lines",
        F.when(F.col("_lp").isNotNull(), F.struct(F.col("_lp").alias("p"), F.col("_lid").alias("id"))).alias(
            "_last_hdr"
        ),
    )
    earlier = Window.unboundedPreceding, -1
    in_file = Window.partitionBy("_file").orderBy("_chunk").rowsBetween(*earlier)
    per_chunk = per_chunk.select(
        "_file",
        "_chunk",
        "_last_hdr",
        "_n_hdr",
        "_n_lines",
        F.last("_last_hdr", ignorenulls=True).over(in_file).alias("_hdr_in_file"),
        F.coalesce(F.sum("_n_hdr").over(in_file), F.lit(0)).alias("_hdr_before_in_file"),
        F.coalesce(F.sum("_n_lines").over(in_file), F.lit(0)).alias("_lines_before_in_file"),
    )
    if entering is None:
        # One row per file: small, so a single ordered window over files is cheap.
        per_file = per_chunk.groupBy("_file").agg(
            F.max("_last_hdr.p").alias("_fp"),
            F.max_by(F.col("_last_hdr.id"), F.col("_last_hdr.p")).alias("_fid"),
            F.sum("_n_hdr").alias("_file_n_hdr"),
        ).select(
            "_file", "_file_n_hdr",
            F.when(F.col("_fp").isNotNull(), F.struct(F.col("_fp").alias("p"), F.col("_fid").alias("id"))).alias(
                "_file_last_hdr"
            ),
        )
        over_files = Window.orderBy("_file").rowsBetween(*earlier)
        per_file = per_file.select(
            "_file",
            F.last("_file_last_hdr", ignorenulls=True).over(over_files).alias("_hdr_before_file"),
            F.coalesce(F.sum("_file_n_hdr").over(over_files), F.lit(0)).alias("_hdr_before_file_n"),
        )
    else:
        per_file = entering.select(
            "_file", F.col("_enter_hdr").alias("_hdr_before_file"), F.lit(0).cast("bigint").alias("_hdr_before_file_n")
        )
    return per_chunk.join(per_file, "_file", "left").select(
        "_file",
        "_chunk",
        F.col("_hdr_in_file").alias("_carry_in_file"),
        F.coalesce("_hdr_in_file", "_hdr_before_file").alias("_carry_hdr"),
        (F.col("_hdr_before_file_n") + F.col("_hdr_before_in_file")).alias("_carry_n_hdr"),
        F.col("_lines_before_in_file").alias("_carry_lines"),
    )


def assign_blocks(
    base: DataFrame,
    entering: DataFrame | None = None,
    per_line: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fill block headers over an ordered line table.

    ``base`` must have ``_file``, ``_chunk`` and ``_pos`` (the order is
    ``_file``, then ``_chunk``, then ``_pos``; ``_pos`` only needs to be ordered
    inside a chunk) and ``line``; other columns pass through.

    Adds ``is_header``, ``movie_id`` (own id for a header, else the id of the
    nearest header above; NULL before the first header or under a header whose
    id is not an integer), ``has_header`` (a header lies at or above the line),
    ``block_no`` (1, 2, 3 for headers in order; 0 before the first) and
    ``line_index`` (1-based position of the line inside its file) and
    ``in_file_block`` (the nearest header lies in the line's own file).

    ``entering`` optionally gives the header entering each file (see
    :func:`_chunk_carry`), for files parsed apart from the ones before them.
    ``per_line`` adds per-line columns after the fill's shuffle (spread over
    the chunks) and before the carry join, which keeps filters on those
    columns from being pushed back into their computation.

    The chunks' last headers are computed when this is called.
    """
    line = F.col("line")
    hdr = F.when(is_header(line), F.struct(F.col("_pos").alias("p"), header_id(line).alias("id")))
    base = base.withColumn("is_header", is_header(line)).withColumn("_hdr", hdr)
    carry = _chunk_carry(base, entering)
    in_chunk = Window.partitionBy("_file", "_chunk").orderBy("_pos")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    filled = base.select(
        "*",
        F.max("_hdr").over(upto).alias("_near_hdr"),
        F.count("_hdr").over(upto).alias("_hdr_upto"),
        F.row_number().over(in_chunk).alias("_row_in_chunk"),
    )
    if per_line is not None:
        filled = per_line(filled)
    nearest = F.coalesce("_near_hdr", "_carry_hdr")
    return (
        filled.join(carry, ["_file", "_chunk"], "left")
        .withColumn("movie_id", nearest.getField("id"))
        .withColumn("has_header", nearest.isNotNull())
        .withColumn("in_file_block", F.coalesce("_near_hdr", "_carry_in_file").isNotNull())
        .withColumn("block_no", F.col("_carry_n_hdr") + F.col("_hdr_upto"))
        .withColumn("line_index", F.col("_carry_lines") + F.col("_row_in_chunk"))
        .drop(
            "_hdr", "_near_hdr", "_hdr_upto", "_row_in_chunk", "_carry_hdr", "_carry_n_hdr", "_carry_lines",
            "_carry_in_file",
        )
    )


def numbered_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Prepare a ``(file_name, line_no, line)`` table for :func:`assign_blocks`,
    chunking each file into ranges of ``chunk_lines`` line numbers."""
    # Non-nullable chunk keys: joins on them need no inferred null filters.
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.coalesce(F.col("file_name"), F.lit("")).alias("_file"),
        F.coalesce(F.floor(F.col("line_no") / F.lit(chunk_lines)), F.lit(-1)).alias("_chunk"),
        F.col("line_no").alias("_pos"),
    )
