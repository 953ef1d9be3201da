"""Jobs over the rating files that are delivered after the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import lateness
from reelscope.plans import inputs
from reelscope.session import load_table, run_folder
from reelscope.sources import rating_dump, rating_feed


def strict_feed_check(spark: SparkSession, data_dir: str, on_error: str = "report") -> DataFrame:
    """A verdict for each delivered file, with its first malformed line. With
    ``on_error="fail"`` a refused file ends the run."""
    if on_error not in ("report", "fail"):
        raise ValueError(f"on_error must be 'report' or 'fail', not {on_error!r}")
    checked = rating_feed.check_files(load_table(spark, data_dir, "rating_feed"))
    if on_error == "fail":
        rating_feed.stop_at_refused(checked)
    return checked


def load_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest rating of each film by each user, after all accepted feed files are merged
    into the ratings of the dump. Refused files are reported beside the table."""
    folder = run_folder(spark, "rating_feed")
    columns = ["movie_id", "user_id", "rating", "rating_date", "from_feed", "file_name", "line_no"]
    dump = inputs.ratings_with_position(spark, data_dir).withColumn("from_feed", F.lit(False)).select(*columns)
    feed = load_table(spark, data_dir, "rating_feed")
    strict_feed_check(spark, data_dir).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    # Blocks go on across refused files, so all files are parsed and their ratings left out after.
    parsed = rating_dump.ratings_of(rating_dump.parse_dump(feed), with_position=True).withColumn("from_feed", F.lit(True))
    accepted = parsed.join(files.where("accepted").select("file_name"), "file_name", "left_semi").select(*columns)
    rating_feed.merge_ratings(dump, accepted).write.parquet(f"{folder}/ratings")
    return spark.read.schema(rating_feed.STORED).parquet(f"{folder}/ratings").drop("file_name", "line_no")


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating week, how many rows a weekly stream drops with a delay of 7, 30 or 90 days."""
    feed = load_table(spark, data_dir, "rating_feed")
    parsed = rating_dump.parse_dump(feed).where("not is_header and reason is null")
    return lateness.watermark_drops(parsed, lateness.entry_times(feed), [7, 30, 90])


# Reference SQL (DuckDB) for tests.
STRICT_FEED_CHECK_SQL = r"""
WITH c AS (SELECT *, NOT COALESCE(regexp_full_match(
    CASE WHEN contains(line, ':') THEN split_part(line, ':', 1) ELSE string_split(line, ',')[2] END,
    '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*'), false) AS bad FROM rating_feed)
SELECT file_name, NOT bool_or(bad), COUNT(*), COUNT(*) FILTER (bad), MIN(line_no) FILTER (bad), arg_min(line, line_no) FILTER (bad)
FROM c GROUP BY file_name"""
