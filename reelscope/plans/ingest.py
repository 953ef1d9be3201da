"""Ingest jobs: raw provider deliveries to typed and unified ratings.

Jobs whose output is a stored data set publish it as a table of ``DATABASE`` and return
its rows. A later run replaces the table once its own rows are written, so there is one
current output per job, also after a failed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.operators import conform
from reelscope.plans import inputs, sql_base
from reelscope.session import load_table, run_folder, written
from reelscope.sources import rating_dump, staged, tables
from reelscope.streaming import restartable

DATABASE = "ingested"


def _published(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    return tables.replace_table(spark, rows, f"{tables.ensure_database(spark, DATABASE)}.{name}")


def read_block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating dump into one row per valid rating; the quarantine of
    rejected lines is published beside the ratings."""
    tables.ensure_database(spark, DATABASE)
    folders = rating_dump.write_outcomes(inputs.parsed_dump(spark, data_dir), run_folder(spark, "block_ratings"))
    ratings, _ = (
        tables.register_external(spark, f"{DATABASE}.{name}", folder, schemas.PARSED_LINES)
        for name, folder in zip(("block_ratings", "rejected_lines"), folders)
    )
    return ratings.select(*schemas.USER_RATINGS.names)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines that yield no rating, with the first reason that applies,
    written as their own Parquet folder."""
    return written(rating_dump.rejected_lines(inputs.dump_lines(spark, data_dir)), "rejected_rating_lines")


def assign_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line with the film id and number of its block."""
    return rating_dump.block_headers(inputs.dump_lines(spark, data_dir))


def ingest_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, headers, ratings kept and rejections by reason."""
    return rating_dump.file_metrics(inputs.dump_lines(spark, data_dir))


def read_title_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title list as ``movie_id, year, title``."""
    return inputs.titles(spark, data_dir)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows as source ratings of company 'amazon', written as Parquet."""
    return _published(spark, inputs.review_ratings(spark, data_dir), "review_ratings")


def catalog_ratings_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid dump rating with title and year from the title list."""
    return conform.catalog_ratings(
        inputs.block_ratings(spark, data_dir), inputs.titles(spark, data_dir), "netflix", "left"
    )


def catalog_ratings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`catalog_ratings_left`, plus unrated title rows; staged as
    Parquet for the unify job."""
    rows = conform.catalog_ratings(
        inputs.block_ratings(spark, data_dir), inputs.titles(spark, data_dir), "netflix", "full"
    )
    return _published(spark, rows, "catalog_ratings")


def read_staged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged partner rows typed, with clean company names."""
    return inputs.staged_ratings(spark, data_dir)


def unify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' ratings with instalment keys and filled years, written
    as Parquet ``(company, title, year, rating)``."""
    return _published(spark, inputs.unified(spark, data_dir), "unified_ratings")


def even_rating_files(spark: SparkSession, data_dir: str, files: int = 10) -> DataFrame:
    """The unified ratings dealt out evenly to ``files`` Parquet files, so that later readers
    share the work evenly. Returns the rows of each file, numbered in name order."""
    stored = _published(spark, inputs.unified(spark, data_dir).repartition(files), "even_ratings")
    per_file = stored.groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per file, so a single task can number them.
    return per_file.select(F.row_number().over(Window.orderBy("name")).alias("file_no"), "n_rows")


def unify_staged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged partner ratings keyed by the series rule with filled years.
    Reads its staged input from the raw table folder and writes to a table of its own."""
    rows = conform.unify(staged.staged_ratings(load_table(spark, data_dir, "staged_ratings")), "series")
    return _published(spark, rows, "staged_series")


# Reference SQL (DuckDB) stating what each job returns, for tests.
READ_BLOCK_RATINGS_SQL = sql_base.BASE + "\nSELECT movie_id, user_id, rating, rating_date FROM block_ratings"
REJECTED_RATING_LINES_SQL = (
    sql_base.BASE + "\nSELECT file_name, line_no, line, reason FROM dump_parsed WHERE reason IS NOT NULL"
)
ASSIGN_BLOCK_HEADERS_SQL = (
    sql_base.BASE + "\nSELECT file_name, line_no, is_header, movie_id, CAST(block_no AS BIGINT) AS block_no"
    " FROM dump_parsed"
)
INGEST_FILE_METRICS_SQL = sql_base.BASE + """
SELECT file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE is_header) AS headers,
       COUNT(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS kept,
       COUNT(*) FILTER (WHERE reason = 'blank') AS blank, COUNT(*) FILTER (WHERE reason = 'orphan') AS orphan,
       COUNT(*) FILTER (WHERE reason = 'bad_header') AS bad_header,
       COUNT(*) FILTER (WHERE reason = 'bad_user') AS bad_user,
       COUNT(*) FILTER (WHERE reason = 'bad_rating') AS bad_rating,
       COUNT(*) FILTER (WHERE reason = 'rating_range') AS rating_range
FROM dump_parsed GROUP BY file_name"""
READ_TITLE_LIST_SQL = sql_base.BASE + "\nSELECT movie_id, year, title FROM titles"
READ_REVIEWS_SQL = sql_base.BASE + "\nSELECT rating, year, title, company FROM review_src"
CATALOG_RATINGS_LEFT_SQL = sql_base.BASE + "\nSELECT rating, year, title, company FROM catalog_left"
CATALOG_RATINGS_FULL_SQL = sql_base.BASE + """
SELECT rating, year, title, company FROM catalog_left
UNION ALL
SELECT CAST(NULL AS INTEGER), t.year, t.title, 'netflix' FROM titles t
WHERE NOT EXISTS (SELECT 1 FROM block_ratings b WHERE b.movie_id = t.movie_id)"""
READ_STAGED_RATINGS_SQL = sql_base.BASE + "\nSELECT rating, year, title, company FROM staged"
UNIFY_RATINGS_SQL = sql_base.BASE + "\nSELECT company, title, year, rating FROM unified"
UNIFY_STAGED_SERIES_SQL = sql_base.BASE + f"""
, staged_keyed AS (SELECT company, {sql_base.series_key("title")} AS key, year, rating FROM staged)
SELECT company, key AS title, COALESCE(year, MIN(year) OVER (PARTITION BY key)) AS year, rating
FROM staged_keyed"""


def restart_block_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump, stopped after the first file and resumed; equal to one
    uninterrupted parse."""
    out = run_folder(spark, "restart_block_ingest")
    lines = inputs.dump_lines(spark, data_dir)
    try:
        restartable.ingest(spark, lines, out, files_per_job=1, stop_after_groups=1)
    except restartable.StoppedIngest:
        pass
    return restartable.ingest(spark, lines, out)


RESTART_BLOCK_INGEST_SQL = READ_BLOCK_RATINGS_SQL
