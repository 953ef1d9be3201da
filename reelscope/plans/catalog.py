"""Summary-table jobs: ``avg_ratings`` and the catalogue questions over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import insights, summary
from reelscope.plans import inputs, sql_base
from reelscope.session import checkpoint_root, run_folder
from reelscope.sources import sinks, tables

DATABASE = "market"


def average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table, stored as table ``avg_ratings`` (replaced)."""
    db = tables.ensure_database(spark, DATABASE)
    return tables.replace_table(spark, inputs.avg_ratings(spark, data_dir), f"{db}.avg_ratings")


def _exported(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Export ``df`` (a small answer) as pipe-separated text and return it.
    The answer is computed once and checkpointed to the shared checkpoint
    folder; the export and the returned rows both read that copy."""
    checkpoint_root(spark)
    answer = df.checkpoint()
    sinks.export_delimited(answer, run_folder(spark, f"export/{name}"))
    return answer


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's catalogue size: summary rows with a title (exported)."""
    return _exported(spark, "catalog_size", insights.catalog_size(inputs.avg_ratings(spark, data_dir)))


def catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching title pairs over all 'amazon' summary rows, three decimals (exported)."""
    return _exported(spark, "catalog_overlap", insights.catalog_overlap(inputs.avg_ratings(spark, data_dir)))


def global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's unweighted mean of its title means, two decimals (exported)."""
    return _exported(spark, "global_average", insights.global_average(inputs.avg_ratings(spark, data_dir)))


def most_common_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's most common release year among its summary rows (exported)."""
    return _exported(spark, "most_common_year", insights.most_common_year(inputs.avg_ratings(spark, data_dir)))


def best_exclusives_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """'amazon' titles rated at least 4.00 that 'netflix' does not carry (exported)."""
    avg = inputs.avg_ratings(spark, data_dir)
    return _exported(spark, "best_exclusives_amazon", insights.best_exclusives(avg, "amazon", "netflix"))


def best_exclusives_netflix(spark: SparkSession, data_dir: str) -> DataFrame:
    """'netflix' titles rated at least 4.00 that 'amazon' does not carry (exported)."""
    avg = inputs.avg_ratings(spark, data_dir)
    return _exported(spark, "best_exclusives_netflix", insights.best_exclusives(avg, "netflix", "amazon"))


def catalog_size_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's catalogue counted as distinct stored titles."""
    return insights.catalog_size(inputs.avg_ratings(spark, data_dir), distinct=True)


def catalog_overlap_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct 'amazon' titles that 'netflix' also carries."""
    return insights.catalog_overlap_distinct(inputs.avg_ratings(spark, data_dir))


def ratings_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and release decade: summary rows and the mean of their means."""
    return insights.ratings_by_release_decade(inputs.avg_ratings(spark, data_dir))


def exclusives_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and year: exclusive summary rows and how many are well rated."""
    return insights.exclusives_by_year(inputs.avg_ratings(spark, data_dir))


def average_ratings_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary built the job variant's way: unrated films kept, titles
    folded by the series key."""
    totals = summary.provider_totals(
        inputs.block_ratings(spark, data_dir),
        inputs.titles(spark, data_dir),
        inputs.review_ratings(spark, data_dir),
        rule="series",
        keep_unrated=True,
    )
    return summary.average_ratings_from_totals(totals)


# Reference SQL (DuckDB) stating what each job returns, for tests.
AVERAGE_RATINGS_SQL = sql_base.BASE + "\nSELECT avg_rating, year, title, company FROM avg_ratings"
CATALOG_SIZE_SQL = sql_base.BASE + "\nSELECT company, COUNT(title) AS n_titles FROM avg_ratings GROUP BY company"
CATALOG_OVERLAP_SQL = sql_base.BASE + """
, a AS (SELECT * FROM avg_ratings WHERE company = 'amazon'),
  b AS (SELECT * FROM avg_ratings WHERE company = 'netflix'),
  p AS (SELECT COUNT(*) AS pairs FROM a JOIN b ON a.title = b.title),
  n AS (SELECT COUNT(*) AS base FROM a)
SELECT CASE WHEN base > 0 THEN CAST(((2000 * pairs + base) // (2 * base)) / 1000.0 AS DECIMAL(20,3)) END
       AS percent_of_amazon_on_netflix
FROM p, n"""
GLOBAL_AVERAGE_SQL = sql_base.BASE + """
, h AS (SELECT company, CAST(avg_rating * 100 AS BIGINT) AS h FROM avg_ratings)
SELECT company, CASE WHEN COUNT(h) > 0
                THEN CAST(((2 * SUM(h) + COUNT(h)) // (2 * COUNT(h))) / 100.0 AS DECIMAL(3,2)) END
       AS global_avg_rating
FROM h GROUP BY company"""
MOST_COMMON_YEAR_SQL = sql_base.BASE + """
SELECT company, year FROM (
  SELECT company, year, ROW_NUMBER() OVER (PARTITION BY company ORDER BY COUNT(year) DESC, year ASC NULLS LAST) AS rn
  FROM avg_ratings GROUP BY company, year) WHERE rn = 1"""
_EXCLUSIVES = """
SELECT a.title, a.avg_rating FROM avg_ratings a
WHERE a.company = '{base}' AND a.avg_rating >= 4
  AND NOT EXISTS (SELECT 1 FROM avg_ratings b WHERE b.company = '{other}' AND b.title = a.title)"""
BEST_EXCLUSIVES_AMAZON_SQL = sql_base.BASE + _EXCLUSIVES.format(base="amazon", other="netflix")
BEST_EXCLUSIVES_NETFLIX_SQL = sql_base.BASE + _EXCLUSIVES.format(base="netflix", other="amazon")
CATALOG_SIZE_DISTINCT_SQL = (
    sql_base.BASE + "\nSELECT company, COUNT(DISTINCT title) AS n_titles FROM avg_ratings GROUP BY company"
)
CATALOG_OVERLAP_DISTINCT_SQL = sql_base.BASE + """
, a AS (SELECT DISTINCT title FROM avg_ratings WHERE company = 'amazon' AND title IS NOT NULL),
  b AS (SELECT DISTINCT title FROM avg_ratings WHERE company = 'netflix' AND title IS NOT NULL),
  c AS (SELECT (SELECT COUNT(*) FROM a JOIN b USING (title)) AS both_n, (SELECT COUNT(*) FROM a) AS base)
SELECT CASE WHEN base > 0 THEN CAST(((2000 * both_n + base) // (2 * base)) / 1000.0 AS DECIMAL(20,3)) END AS share
FROM c"""
RATINGS_BY_RELEASE_DECADE_SQL = sql_base.BASE + """
SELECT company, CAST(year - year % 10 AS INTEGER) AS decade, COUNT(*) AS n_titles,
       AVG(CAST(avg_rating AS DOUBLE)) AS mean_avg_rating
FROM avg_ratings GROUP BY 1, 2"""
EXCLUSIVES_BY_YEAR_SQL = sql_base.BASE + """
, x AS (
  SELECT a.* FROM avg_ratings a
  WHERE a.company IN ('amazon', 'netflix')
    AND (a.title IS NULL OR NOT EXISTS (
      SELECT 1 FROM avg_ratings b WHERE b.company IN ('amazon', 'netflix') AND b.company <> a.company
        AND b.title = a.title)))
SELECT company, year, COUNT(*) AS exclusive, COUNT(*) FILTER (WHERE avg_rating >= 4) AS well_rated
FROM x GROUP BY company, year"""
AVERAGE_RATINGS_SERIES_SQL = sql_base.BASE + f"""
, full_rows AS (
  SELECT rating, year, title, company FROM catalog_left
  UNION ALL
  SELECT CAST(NULL AS INTEGER), t.year, t.title, 'netflix' FROM titles t
  WHERE NOT EXISTS (SELECT 1 FROM block_ratings b WHERE b.movie_id = t.movie_id)
  UNION ALL
  SELECT rating, year, title, company FROM review_src),
s_keyed AS (SELECT company, {sql_base.series_key("title")} AS key, year, rating FROM full_rows),
s_unified AS (SELECT company, key AS title, COALESCE(year, MIN(year) OVER (PARTITION BY key)) AS year, rating
              FROM s_keyed)
SELECT {sql_base.half_up_decimal("SUM(rating)", "COUNT(rating)")} AS avg_rating, year,
       substr(title, 1, 60) AS title, company
FROM s_unified GROUP BY company, substr(title, 1, 60), year"""
