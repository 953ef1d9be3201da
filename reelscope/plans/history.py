"""Delivery-history jobs and rating models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.operators import history, models, reports, summary
from reelscope.plans import inputs, sql_base
from reelscope.session import load_table, written
from reelscope.sources import rating_dump, reviews, title_list

CUTOFF = datetime.datetime(2006, 8, 1, tzinfo=datetime.timezone.utc)


def title_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each provider's match key first became available from delivered files."""
    return history.title_first_seen(
        inputs.ratings_with_position(spark, data_dir),
        inputs.titles(spark, data_dir, with_position=True),
        inputs.review_rows(spark, data_dir),
        inputs.arrivals(spark, data_dir),
    )


def summary_of(lines: DataFrame, title_lines: DataFrame, review_rows: DataFrame) -> DataFrame:
    """The summary table of raw line tables and review rows."""
    totals = summary.provider_totals(
        rating_dump.block_ratings(lines), title_list.title_list(title_lines), reviews.review_ratings(review_rows)
    )
    return summary.average_ratings_from_totals(totals)


def catalog_changes_by_cutoff(spark: SparkSession, data_dir: str, cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Changes of the summary between the files delivered before ``cutoff``
    and all files."""
    raw = {n: load_table(spark, data_dir, n) for n in ("rating_lines", "title_lines", "reviews")}
    early = (
        reports.first_arrivals(inputs.arrivals(spark, data_dir))
        .where(F.col("first_arrival") < F.lit(cutoff))
        .select("file_name")
    )
    before = {n: df.join(early, "file_name", "left_semi")
              for n, df in raw.items()}
    return history.summary_changes(
        summary_of(before["rating_lines"], before["title_lines"], before["reviews"]),
        summary_of(raw["rating_lines"], raw["title_lines"], raw["reviews"]),
    )


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline predictions (global mean plus damped film and user biases) per rating."""
    dedup = written(reports.latest_user_ratings(inputs.ratings_with_position(spark, data_dir)), "latest_ratings")
    return models.baseline_biases(dedup)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review with the time it was valid."""
    return history.review_versions(inputs.review_rows(spark, data_dir), inputs.arrivals(spark, data_dir))


# Reference SQL (DuckDB) stating what each job returns, for tests.
_FA = "first_arrival AS (SELECT file_name, MIN(arrived_at) AS fa FROM file_arrivals GROUP BY file_name)"
TITLE_FIRST_SEEN_SQL = sql_base.BASE + f"""
, {_FA},
  rows_at AS (
    SELECT 'netflix' AS company, {sql_base.instalment_key("t.title")} AS key, greatest(rf.fa, tf.fa) AS avail
    FROM block_ratings b JOIN titles t ON b.movie_id = t.movie_id
    JOIN first_arrival rf ON rf.file_name = b.file_name JOIN first_arrival tf ON tf.file_name = t.file_name
    UNION ALL
    SELECT 'amazon', {sql_base.instalment_key("r.product_title")}, f.fa
    FROM reviews r JOIN first_arrival f USING (file_name))
SELECT company, key AS title, timezone('UTC', MIN(avail)) AS first_seen FROM rows_at WHERE key IS NOT NULL
GROUP BY 1, 2"""
RATING_BIASES_SQL = sql_base.BASE + f"""
, d AS (SELECT movie_id, user_id, rating FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id, user_id
      ORDER BY {sql_base.calendar_date("rating_date")} DESC NULLS LAST, file_name DESC, line_no DESC) AS rn
    FROM block_ratings) WHERE rn = 1),
  m AS (SELECT AVG(rating) AS mu FROM d),
  f AS (SELECT movie_id, SUM(rating - mu) / (25 + COUNT(*)) AS b_f FROM d, m GROUP BY movie_id),
  u AS (SELECT user_id, SUM(rating - mu - b_f) / (10 + COUNT(*)) AS b_u FROM d JOIN f USING (movie_id), m
        GROUP BY user_id)
SELECT movie_id, user_id, mu + b_f + b_u AS prediction, rating - (mu + b_f + b_u) AS residual
FROM d JOIN f USING (movie_id) JOIN u USING (user_id), m"""
CATALOG_CHANGES_BY_CUTOFF_SQL = sql_base.BASE + f"""
, early AS (SELECT file_name FROM file_arrivals GROUP BY file_name
            HAVING MIN(arrived_at) < TIMESTAMPTZ '2006-08-01 00:00:00+00'),
  rl_b AS (SELECT * FROM rating_lines WHERE file_name IN (SELECT file_name FROM early)),
  tl_b AS (SELECT * FROM title_lines WHERE file_name IN (SELECT file_name FROM early)),
  rv_b AS (SELECT * FROM reviews WHERE file_name IN (SELECT file_name FROM early)),
  {sql_base.base_over("_b", {"rating_lines": "rl_b", "title_lines": "tl_b", "reviews": "rv_b"})}
SELECT COALESCE(a.company, b.company) AS company, COALESCE(a.title, b.title) AS title,
       COALESCE(a.year, b.year) AS year,
       CASE WHEN b.company IS NULL THEN 'added' WHEN a.company IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.avg_rating AS old_rating, a.avg_rating AS new_rating
FROM avg_ratings a FULL JOIN avg_ratings_b b
  ON a.company IS NOT DISTINCT FROM b.company AND a.title IS NOT DISTINCT FROM b.title
 AND a.year IS NOT DISTINCT FROM b.year
WHERE a.company IS NULL OR b.company IS NULL OR a.avg_rating IS DISTINCT FROM b.avg_rating"""

_CONTENT = [c for c in schemas.REVIEW_COLUMNS if c != "review_id"]
REVIEW_HISTORY_SQL = f"""
WITH {_FA},
  known AS (SELECT r.*, f.fa FROM reviews r LEFT JOIN first_arrival f USING (file_name)
            QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id, f.fa ORDER BY file_name DESC) = 1),
  numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY fa NULLS FIRST) AS n FROM known),
  started AS (SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.review_id = b.review_id AND a.n = b.n + 1
              WHERE b.n IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _CONTENT)})
SELECT review_id, ROW_NUMBER() OVER w AS version, timezone('UTC', fa) AS valid_from, timezone('UTC', LEAD(fa) OVER w) AS valid_to,
       {", ".join(_CONTENT)}
FROM started WINDOW w AS (PARTITION BY review_id ORDER BY n)"""
