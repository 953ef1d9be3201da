"""Rating files that arrive after the dump: strict checks before loading, and the merge
into the stored ratings.

Files hold the same header and detail lines as the dump, and a block may go on from one
file into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import WS, calendar_date
from reelscope.operators.blocks import is_header

INTEGER = f"^{WS}*[+-]?[0-9]+{WS}*$"
STORED = "movie_id long, user_id long, rating int, rating_date string, from_feed boolean, file_name string, line_no long"


def check_files(lines: DataFrame) -> DataFrame:
    """Whether each file of a ``(file_name, line_no, line)`` table may be loaded:
    ``accepted``, ``n_lines``, ``n_bad``, and number and text of the first malformed line.

    A header needs an integer before its first ``:``, any other line an integer as its
    second field. Users, dates and the range of ratings are not checked."""
    line = F.coalesce(F.col("line"), F.lit(""))
    number = F.when(is_header(line), F.substring_index(line, ":", 1)).otherwise(F.get(F.split(line, ",", -1), 1))
    bad = ~F.coalesce(number.rlike(INTEGER), F.lit(False))
    checked = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(bad).alias("n_bad"), F.min(F.when(bad, F.struct("line_no", "line"))).alias("first")
    )
    return checked.select(
        "file_name", (F.col("n_bad") == 0).alias("accepted"), "n_lines", "n_bad",
        F.col("first.line_no").alias("bad_line_no"), F.col("first.line").alias("bad_line"),
    )


def stop_at_refused(checked: DataFrame) -> None:
    """Raise an error that names the first refused file, in name order, and its line."""
    first = checked.where(~F.col("accepted")).orderBy("file_name").first()
    if first:
        raise ValueError(f"{first.file_name}, line {first.bad_line_no}: malformed line {first.bad_line!r}")


def merge_ratings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One rating for each film and user of the two tables, both with the columns of
    ``STORED``: the one with the latest calendar date, then from the feed, then from the last
    position. Merging rows again changes nothing, and neither does their order.

    A plain aggregation, so neither side has to be sorted or to fit a task."""
    position = F.struct(calendar_date("rating_date").alias("day"), "from_feed", "file_name", "line_no", "rating", "rating_date")
    best = stored.unionByName(new).groupBy("movie_id", "user_id").agg(F.max(position).alias("best"))
    return best.select("movie_id", "user_id", "best.rating", "best.rating_date", "best.from_feed", "best.file_name", "best.line_no")
