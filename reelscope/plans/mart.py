"""Jobs for analysts and modellers: star schema, cube, features before a day, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.numbers import calendar_date
from reelscope.operators import activity, mart
from reelscope.plans import inputs, sql_base
from reelscope.session import written
from reelscope.sources import tables


def _dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.dated_ratings(inputs.block_ratings(spark, data_dir), inputs.titles(spark, data_dir), inputs.review_rows(spark, data_dir))


def rating_mart(spark: SparkSession, data_dir: str, database: str = "rating_mart") -> DataFrame:
    """Publish facts, titles, raters and days as tables of ``database``, replacing those of an
    earlier run, check their keys and return the facts joined back to the other three."""
    tables.ensure_database(spark, database)
    star = mart.star_tables(written(_dated_ratings(spark, data_dir), "dated_ratings"))
    stored = {name: tables.replace_table(spark, rows, f"{database}.{name}") for name, rows in star.items()}
    mart.check_star(stored)
    return mart.joined_star(stored)


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by company, release decade and year of rating, with every subtotal."""
    return mart.rating_cube(_dated_ratings(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with what was known of its user and film before that day."""
    return activity.features_before(written(activity.dated_distinct(inputs.block_ratings(spark, data_dir)), "dated_distinct"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the raters who began in a month still rate in later ones, per company."""
    dump = inputs.block_ratings(spark, data_dir).select(
        F.lit("netflix").alias("company"), F.col("user_id").cast("string").alias("rater"), calendar_date("rating_date").alias("day")
    )
    reviewed = inputs.review_rows(spark, data_dir).select(
        F.lit("amazon").alias("company"), F.col("customer_id").alias("rater"), calendar_date("review_date").alias("day")
    )
    return activity.retention(dump.unionByName(reviewed))


# Reference SQL (DuckDB) stating what each job returns, for tests.
_DATED = sql_base.BASE + f"""
, source AS (
    SELECT 'netflix' AS company, CAST(b.user_id AS VARCHAR) AS rater, {sql_base.instalment_key("t.title")} AS title,
           t.year, {sql_base.calendar_date("b.rating_date")} AS rated_on, b.rating
    FROM block_ratings b LEFT JOIN titles t ON b.movie_id = t.movie_id
    UNION ALL
    SELECT 'amazon', customer_id, {sql_base.instalment_key("product_title")}, {sql_base.release_year("product_title")},
           {sql_base.calendar_date("review_date")}, {sql_base.star_rating("star_rating")}
    FROM reviews),
  dated AS (
    SELECT company, rater, title, COALESCE(year, MIN(year) OVER (PARTITION BY title)) AS year, rated_on, rating FROM source)"""
RATING_MART_SQL = _DATED + "\nSELECT company, rater, title, year, rated_on, rating FROM dated"
RATING_CUBE_SQL = _DATED + """
, g AS (SELECT company, COALESCE(CAST(year // 10 * 10 AS VARCHAR), 'unknown') AS decade,
               COALESCE(CAST(year(rated_on) AS VARCHAR), 'unknown') AS rated_year, company || ' ' || rater AS who, rating
        FROM dated WHERE rating IS NOT NULL)
SELECT COALESCE(company, 'all'), COALESCE(decade, 'all'), COALESCE(rated_year, 'all'),
       COUNT(*) AS n_ratings, COUNT(DISTINCT who) AS n_raters, AVG(rating) AS mean_rating
FROM g GROUP BY CUBE (company, decade, rated_year) HAVING COUNT(*) > 0"""
POINT_IN_TIME_FEATURES_SQL = sql_base.BASE + f"""
, d AS (SELECT DISTINCT movie_id, user_id, {sql_base.calendar_date("rating_date")} AS day, rating FROM block_ratings
        WHERE {sql_base.calendar_date("rating_date")} IS NOT NULL)
SELECT movie_id, user_id, day AS rating_date, rating, COUNT(*) OVER u AS user_n, AVG(rating) OVER u AS user_mean,
       COUNT(*) OVER f AS film_n, AVG(rating) OVER f AS film_mean, day - MAX(day) OVER u AS days_idle
FROM d
WINDOW u AS (PARTITION BY user_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       f AS (PARTITION BY movie_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
RATER_RETENTION_SQL = sql_base.BASE + f"""
, a AS (SELECT 'netflix' AS company, CAST(user_id AS VARCHAR) AS rater, {sql_base.calendar_date("rating_date")} AS day
        FROM block_ratings
        UNION ALL SELECT 'amazon', customer_id, {sql_base.calendar_date("review_date")} FROM reviews),
  c AS (SELECT company, rater, date_trunc('month', MIN(day)) AS cohort FROM a WHERE day IS NOT NULL GROUP BY ALL),
  s AS (SELECT company, cohort, COUNT(*) AS n FROM c GROUP BY ALL)
SELECT company, CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, day) AS months_later,
       COUNT(DISTINCT rater) AS n_active, COUNT(DISTINCT rater) / ANY_VALUE(n) AS share
FROM a JOIN c USING (company, rater) JOIN s USING (company, cohort) WHERE day IS NOT NULL GROUP BY 1, 2, 3"""
