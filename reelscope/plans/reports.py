"""Report jobs over ratings, reviews, titles and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import conform, keys, reports, summary
from reelscope.plans import inputs, sql_base
from reelscope.session import checkpoint_root, load_table, written
from reelscope.sources import tables
from reelscope.streaming.merge import FilmTable


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each rating value 1..5 among each provider's unified rated rows."""
    return reports.rating_histogram(
        inputs.block_ratings(spark, data_dir), inputs.titles(spark, data_dir), inputs.review_ratings(spark, data_dir)
    )


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film of the dump: ratings, distinct raters, mean rating, span of valid dates, bad dates."""
    return reports.film_rating_stats(inputs.block_ratings(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater of the dump: ratings, distinct films, mean rating and active period."""
    return reports.user_activity(inputs.block_ratings(spark, data_dir))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump ratings and readable reviews per calendar month and provider, with the mean rating."""
    return reports.monthly_rating_volume(inputs.block_ratings(spark, data_dir), inputs.review_rows(spark, data_dir))


def top_titles_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored titles of each provider with the most rated rows."""
    return reports.top_titles_by_volume(inputs.totals(spark, data_dir))


def shared_title_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles rated by both providers: each provider's mean rating and the gap."""
    return reports.shared_title_rating_gap(inputs.totals(spark, data_dir))


def title_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instalment key: each provider's rated rows and mean, and whether both carry it."""
    return reports.title_match_report(inputs.totals(spark, data_dir))


def year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys whose known release years differ, and whether the providers disagree."""
    return reports.year_conflicts(written(inputs.totals(spark, data_dir), "title_totals"))


def year_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match key: rows with a year, rows filled, rows left without, and the fill year."""
    return reports.year_imputation_report(inputs.totals(spark, data_dir))


def width_cut_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored titles that several distinct match keys collapse into at 60 characters."""
    return reports.width_cut_collisions(inputs.totals(spark, data_dir))


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per provider: rows, rated rows, mean rating, years known, summary rows, mean of means."""
    checkpoint_root(spark)
    # Both parts read the same small per-title sums: compute them once.
    filled = summary.fill_totals(inputs.totals(spark, data_dir)).checkpoint()
    return reports.company_summary(filled, summary.average_ratings_from_filled(filled))


def review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star rating: reviews, helpful and total votes, and the helpful share."""
    return reports.review_helpfulness(inputs.review_rows(spark, data_dir))


def verified_purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating per product category and verified-purchase flag."""
    return reports.verified_purchase_ratings(inputs.review_rows(spark, data_dir))


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review id: the version from the latest first-arriving file."""
    return reports.latest_reviews(inputs.review_rows(spark, data_dir), inputs.arrivals(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer over de-duplicated reviews: reviews, products, mean stars, active period."""
    latest = reports.latest_reviews(
        inputs.review_rows(spark, data_dir), inputs.arrivals(spark, data_dir),
        ["review_id", "customer_id", "product_id", "star_rating", "review_date"],
    )
    return reports.reviewer_activity(latest)


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids delivered more than once, with copies, files and distinct versions."""
    return reports.duplicate_reviews(inputs.review_rows(spark, data_dir))


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows without a title or a readable star rating, with the reason."""
    return reports.rejected_reviews(inputs.review_rows(spark, data_dir))


def dedup_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (film, user): the latest dated, ties to the latest line."""
    return reports.latest_user_ratings(inputs.ratings_with_position(spark, data_dir))


def unmatched_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated film ids missing from the title list, with their rating and rater counts."""
    return reports.unmatched_film_ids(inputs.block_ratings(spark, data_dir), inputs.titles(spark, data_dir))


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed films without a valid rating, with their title-line counts."""
    return reports.unrated_films(inputs.block_ratings(spark, data_dir), inputs.titles(spark, data_dir))


def conflicting_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids the title list describes in more than one way."""
    return reports.conflicting_title_lines(inputs.titles(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: kind, deliveries, first and last arrival, and late arrival."""
    return reports.delivery_audit(inputs.arrivals(spark, data_dir))


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw titles of the title list, the reviews and the staged feeds."""
    return keys.raw_titles(
        inputs.titles(spark, data_dir).select("title"),
        inputs.review_rows(spark, data_dir).select("product_title"),
        load_table(spark, data_dir, "staged_ratings").select("title"),
    )


def normalize_titles_instalment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment match key of every distinct raw title."""
    return keys.instalment_keys(raw_titles(spark, data_dir))


def normalize_titles_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series match key of every distinct raw title."""
    return keys.series_keys(raw_titles(spark, data_dir))


def extract_instalment_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season, part or volume number of every distinct raw title, in digits."""
    return keys.instalment_numbers(raw_titles(spark, data_dir))


def extract_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year read from every distinct review product title."""
    return keys.release_years(inputs.review_rows(spark, data_dir))


def profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series keys that group several instalment keys."""
    return keys.profile_disagreements(keys.keyed_raw_titles(raw_titles(spark, data_dir)))


def product_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instalment key of product titles: written variants, product ids and reviews."""
    return keys.product_title_variants(inputs.review_rows(spark, data_dir))


def provider_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair of staged providers, how many series keys the second shares."""
    return keys.provider_overlap_matrix(conform.unify(inputs.staged_ratings(spark, data_dir), "series"))


def upsert_title_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film table keyed by film id, merged from the title list of ``data_dir``:
    a later line for an id replaces the earlier one."""
    tables.ensure_database(spark, "market")
    return FilmTable(spark, "market.films", data_dir).merge(inputs.titles(spark, data_dir, with_position=True))


# Reference SQL (DuckDB) stating what each job returns, for tests.
_B = sql_base.BASE
_cd = sql_base.calendar_date
_sr = sql_base.star_rating
_REVIEW_COLS = (
    "file_name, marketplace, customer_id, review_id, product_id, product_parent, product_title, "
    "product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, "
    "review_body, review_date"
)
_RAW_TITLES = """
, raw AS (SELECT title AS raw_title FROM titles UNION SELECT product_title FROM reviews
          UNION SELECT title FROM staged_ratings)"""
_LATEST_REVIEWS = f"""
, first_arrival AS (SELECT file_name, MIN(arrived_at) AS fa FROM file_arrivals GROUP BY file_name),
latest_reviews AS (
  SELECT {_REVIEW_COLS} FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY f.fa DESC NULLS LAST, r.file_name DESC) AS rn
    FROM reviews r LEFT JOIN first_arrival f USING (file_name)) WHERE rn = 1)"""

RATING_HISTOGRAM_SQL = _B + """
SELECT company, rating, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY company) AS share
FROM unified WHERE rating IS NOT NULL GROUP BY company, rating"""
FILM_RATING_STATS_SQL = _B + f"""
SELECT movie_id, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating,
       MIN(d) AS first_date, MAX(d) AS last_date, COUNT(*) FILTER (WHERE d IS NULL) AS bad_dates
FROM (SELECT *, {_cd("rating_date")} AS d FROM block_ratings) GROUP BY movie_id"""
USER_ACTIVITY_SQL = _B + f"""
SELECT user_id, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_films, AVG(rating) AS mean_rating,
       MIN(d) AS first_date, MAX(d) AS last_date
FROM (SELECT *, {_cd("rating_date")} AS d FROM block_ratings) GROUP BY user_id"""
MONTHLY_RATING_VOLUME_SQL = _B + f"""
, m AS (SELECT 'netflix' AS company, {_cd("rating_date")} AS d, rating FROM block_ratings
        UNION ALL
        SELECT 'amazon', {_cd("review_date")}, {_sr("star_rating")} FROM reviews)
SELECT company, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS n, AVG(rating) AS mean_rating
FROM m WHERE d IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2"""
TOP_TITLES_BY_VOLUME_SQL = _B + """
, t AS (SELECT company, substr(title, 1, 60) AS title, COUNT(rating) AS n FROM unified
        WHERE title IS NOT NULL GROUP BY 1, 2)
SELECT company, CAST(rk AS INTEGER) AS rank, title, n FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY n DESC, title ASC) AS rk FROM t) WHERE rk <= 10"""
SHARED_TITLE_RATING_GAP_SQL = _B + """
, g AS (SELECT title,
          AVG(rating) FILTER (WHERE company = 'amazon') AS ma, AVG(rating) FILTER (WHERE company = 'netflix') AS mn,
          COUNT(*) FILTER (WHERE company = 'amazon') AS na, COUNT(*) FILTER (WHERE company = 'netflix') AS nn
        FROM unified WHERE title IS NOT NULL AND rating IS NOT NULL GROUP BY title)
SELECT title, ma AS mean_amazon, mn AS mean_netflix, ma - mn AS gap, na AS n_amazon, nn AS n_netflix
FROM g WHERE na > 0 AND nn > 0"""
TITLE_MATCH_REPORT_SQL = _B + """
SELECT title,
  COUNT(rating) FILTER (WHERE company = 'amazon') AS n_amazon, AVG(rating) FILTER (WHERE company = 'amazon') AS mean_amazon,
  COUNT(rating) FILTER (WHERE company = 'netflix') AS n_netflix,
  AVG(rating) FILTER (WHERE company = 'netflix') AS mean_netflix,
  COUNT(*) FILTER (WHERE company = 'amazon') > 0 AND COUNT(*) FILTER (WHERE company = 'netflix') > 0 AS in_both
FROM unified GROUP BY title"""
YEAR_CONFLICTS_SQL = _B + """
, k AS (SELECT DISTINCT key, company, year FROM unkeyed WHERE key IS NOT NULL AND year IS NOT NULL),
  s AS (SELECT key, company, CAST(list_sort(list(year)) AS VARCHAR) AS ys FROM k GROUP BY key, company),
  c AS (SELECT key, COUNT(DISTINCT ys) AS nsets FROM s GROUP BY key)
SELECT k.key, MIN(year) AS min_year, MAX(year) AS max_year, COUNT(DISTINCT year) AS n_years,
       ANY_VALUE(c.nsets) > 1 AS cross_company
FROM k JOIN c USING (key) GROUP BY k.key HAVING COUNT(DISTINCT year) >= 2"""
YEAR_IMPUTATION_REPORT_SQL = _B + """
, r AS (SELECT key, COUNT(*) AS n, COUNT(year) AS known, MIN(year) AS fill_year FROM unkeyed GROUP BY key)
SELECT key, n AS "rows", known, CASE WHEN fill_year IS NOT NULL THEN n - known ELSE 0 END AS filled,
       CASE WHEN fill_year IS NULL THEN n - known ELSE 0 END AS still_missing, fill_year
FROM r"""
WIDTH_CUT_COLLISIONS_SQL = _B + """
, k AS (SELECT DISTINCT company, title FROM unified WHERE title IS NOT NULL)
SELECT substr(title, 1, 60) AS stored, COUNT(DISTINCT title) AS n_keys, COUNT(DISTINCT company) AS companies
FROM k GROUP BY 1 HAVING COUNT(DISTINCT title) >= 2"""
COMPANY_SUMMARY_SQL = _B + """
, a AS (SELECT company, COUNT(*) AS n_rows, COUNT(rating) AS n_rated, AVG(rating) AS mean_rating,
               COUNT(year) AS with_year FROM unified GROUP BY company),
  b AS (SELECT company, COUNT(*) AS n_summary_rows, AVG(CAST(avg_rating AS DOUBLE)) AS mean_of_means
        FROM avg_ratings GROUP BY company)
SELECT a.company, n_rows, n_rated, mean_rating, with_year, n_summary_rows, mean_of_means
FROM a JOIN b USING (company)"""
REVIEW_HELPFULNESS_SQL = _B + f"""
, r AS (SELECT {_sr("star_rating")} AS rating,
               COALESCE({sql_base.lenient_int("helpful_votes", "BIGINT")}, 0) AS h,
               COALESCE({sql_base.lenient_int("total_votes", "BIGINT")}, 0) AS t FROM reviews)
SELECT rating, COUNT(*) AS n_reviews, SUM(h) AS helpful, SUM(t) AS total,
       CASE WHEN SUM(t) <> 0 THEN SUM(h) / SUM(t) END AS helpful_share
FROM r WHERE rating IS NOT NULL GROUP BY rating"""
VERIFIED_PURCHASE_RATINGS_SQL = _B + f"""
SELECT product_category, verified_purchase, COUNT(*) AS n, COUNT(r) AS n_rated, AVG(r) AS mean_rating
FROM (SELECT *, {_sr("star_rating")} AS r FROM reviews) GROUP BY 1, 2"""
DEDUP_REVIEWS_SQL = _B + _LATEST_REVIEWS + f"\nSELECT {_REVIEW_COLS} FROM latest_reviews"
REVIEWER_ACTIVITY_SQL = _B + _LATEST_REVIEWS + f"""
SELECT customer_id, COUNT(*) AS n_reviews, COUNT(DISTINCT product_id) AS n_products,
       AVG({_sr("star_rating")}) AS mean_rating, MIN({_cd("review_date")}) AS first_review,
       MAX({_cd("review_date")}) AS last_review
FROM latest_reviews GROUP BY customer_id"""
DUPLICATE_REVIEWS_SQL = _B + f"""
, v AS (SELECT DISTINCT {_REVIEW_COLS.replace("file_name, ", "")} FROM reviews),
  vc AS (SELECT review_id, COUNT(*) AS versions FROM v GROUP BY review_id)
SELECT r.review_id, COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files, ANY_VALUE(vc.versions) AS versions
FROM reviews r JOIN vc USING (review_id) GROUP BY r.review_id HAVING COUNT(*) >= 2"""
REJECTED_REVIEWS_SQL = _B + f"""
SELECT file_name, review_id, product_title, star_rating,
       CASE WHEN product_title IS NULL THEN 'no_title' ELSE 'bad_rating' END AS reason
FROM reviews WHERE product_title IS NULL OR {_sr("star_rating")} IS NULL"""
DEDUP_USER_RATINGS_SQL = _B + f"""
, k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id, user_id
                                     ORDER BY {_cd("rating_date")} DESC NULLS LAST, file_name DESC, line_no DESC) AS rn,
               COUNT(*) OVER (PARTITION BY movie_id, user_id) AS n_copies
        FROM block_ratings)
SELECT movie_id, user_id, rating, rating_date, n_copies FROM k WHERE rn = 1"""
UNMATCHED_FILM_IDS_SQL = _B + """
SELECT movie_id, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users FROM block_ratings b
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.movie_id = b.movie_id) GROUP BY movie_id"""
UNRATED_FILMS_SQL = _B + """
SELECT movie_id, COUNT(*) AS title_lines FROM titles t
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM block_ratings b WHERE b.movie_id = t.movie_id)
GROUP BY movie_id"""
CONFLICTING_TITLE_LINES_SQL = _B + """
, v AS (SELECT DISTINCT movie_id, year, title FROM titles WHERE movie_id IS NOT NULL),
  vc AS (SELECT movie_id, COUNT(*) AS n_versions FROM v GROUP BY movie_id)
SELECT t.movie_id, COUNT(*) AS n_lines, ANY_VALUE(n_versions) AS n_versions
FROM titles t JOIN vc USING (movie_id) GROUP BY t.movie_id HAVING ANY_VALUE(n_versions) >= 2"""
DELIVERY_AUDIT_SQL = _B + """
, f AS (SELECT file_name, MIN(kind) AS kind, COUNT(*) AS deliveries,
               timezone('UTC', MIN(arrived_at)) AS first_arrival, timezone('UTC', MAX(arrived_at)) AS last_arrival
        FROM file_arrivals GROUP BY file_name)
SELECT f.*, EXISTS (SELECT 1 FROM f g WHERE g.kind = f.kind AND g.file_name < f.file_name
                    AND g.first_arrival > f.first_arrival) AS out_of_order
FROM f"""
NORMALIZE_TITLES_INSTALMENT_SQL = _B + _RAW_TITLES + f"""
SELECT raw_title, {sql_base.instalment_key("raw_title")} AS key FROM raw WHERE raw_title IS NOT NULL"""
NORMALIZE_TITLES_SERIES_SQL = _B + _RAW_TITLES + f"""
SELECT raw_title, {sql_base.series_key("raw_title")} AS key FROM raw WHERE raw_title IS NOT NULL"""
EXTRACT_INSTALMENT_NUMBERS_SQL = _B + _RAW_TITLES + f"""
SELECT raw_title, {sql_base.instalment_number("raw_title")} AS instalment FROM raw WHERE raw_title IS NOT NULL"""
EXTRACT_RELEASE_YEARS_SQL = _B + f"""
SELECT DISTINCT product_title, {sql_base.release_year("product_title")} AS year FROM reviews
WHERE product_title IS NOT NULL"""
PROFILE_DISAGREEMENTS_SQL = _B + _RAW_TITLES + f"""
, k AS (SELECT raw_title, {sql_base.instalment_key("raw_title")} AS key, {sql_base.series_key("raw_title")} AS sk
        FROM raw WHERE raw_title IS NOT NULL)
SELECT sk AS series_key, COUNT(DISTINCT key) AS n_instalment_keys, COUNT(DISTINCT raw_title) AS n_raw_titles
FROM k GROUP BY sk HAVING COUNT(DISTINCT key) >= 2"""
PRODUCT_TITLE_VARIANTS_SQL = _B + f"""
SELECT {sql_base.instalment_key("product_title")} AS key, COUNT(DISTINCT product_title) AS n_variants,
       COUNT(DISTINCT product_id) AS n_products, COUNT(*) AS n_reviews
FROM reviews WHERE product_title IS NOT NULL GROUP BY 1"""
PROVIDER_OVERLAP_MATRIX_SQL = _B + f"""
, t AS (SELECT DISTINCT company, {sql_base.series_key("title")} AS title FROM staged WHERE title IS NOT NULL),
  sizes AS (SELECT company, COUNT(*) AS base_titles FROM t GROUP BY company),
  sh AS (SELECT x.company AS base, y.company AS other, COUNT(*) AS shared FROM t x JOIN t y ON x.title = y.title
         WHERE x.company <> y.company GROUP BY 1, 2)
SELECT a.company AS base, b.company AS other, COALESCE(sh.shared, 0) AS shared, a.base_titles,
       COALESCE(sh.shared, 0) / a.base_titles AS share
FROM sizes a JOIN sizes b ON a.company <> b.company
LEFT JOIN sh ON sh.base = a.company AND sh.other = b.company"""
UPSERT_TITLE_LIST_SQL = _B + """
SELECT movie_id, year, title, n_lines FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) AS rn,
         COUNT(*) OVER (PARTITION BY movie_id) AS n_lines
  FROM titles WHERE movie_id IS NOT NULL) WHERE rn = 1"""


def season_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each series' mean rating moves from one season, part or volume to the next."""
    films = summary.rating_totals(inputs.block_ratings(spark, data_dir), "movie_id")
    totals = films.join(inputs.titles(spark, data_dir).select("movie_id", "title"), "movie_id").drop("movie_id").unionByName(
        summary.rating_totals(inputs.review_ratings(spark, data_dir), "title")
    )
    return reports.instalment_trend(totals)


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings dated at least two years before their block's 10th-percentile
    rating year."""
    return reports.late_ratings(inputs.parsed_dump(spark, data_dir))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review length and markup per star rating."""
    return reports.review_length_by_rating(inputs.review_rows(spark, data_dir))


LATE_RATINGS_SQL = _B + f"""
, r AS (SELECT p.movie_id, p.block_no, p.user_id, p.rating, p.rating_date, year({_cd("p.rating_date")}) AS y
        FROM dump_parsed p WHERE NOT p.is_header AND p.reason IS NULL),
  c AS (SELECT block_no, y, COUNT(*) AS n FROM r WHERE y IS NOT NULL GROUP BY 1, 2),
  q AS (SELECT block_no, MIN(y) AS q FROM (
          SELECT block_no, y, SUM(n) OVER (PARTITION BY block_no ORDER BY y) AS cum,
                 SUM(n) OVER (PARTITION BY block_no) AS total FROM c) WHERE cum >= 0.1 * total GROUP BY 1)
SELECT movie_id, CAST(r.block_no AS BIGINT) AS block_no, user_id, rating, rating_date, q - y AS years_early
FROM r JOIN q USING (block_no) WHERE y <= q - 2"""
REVIEW_LENGTH_BY_RATING_SQL = _B + f"""
, r AS (SELECT {_sr("star_rating")} AS rating,
               CASE WHEN trim(COALESCE(review_body, '')) = '' THEN 0
                    ELSE len(regexp_split_to_array(trim(COALESCE(review_body, '')), '\\s+')) END AS w,
               CAST(COALESCE(contains(review_body, '<br />'), false) AS INTEGER) AS br
        FROM reviews)
SELECT rating, COUNT(*) AS n_reviews, AVG(w) AS mean_words, AVG(br) AS share_with_breaks
FROM r WHERE rating IS NOT NULL GROUP BY rating"""
SEASON_RATING_TREND_SQL = sql_base.BASE + f"""
, rated AS (SELECT t.title, r.rating FROM block_ratings r JOIN titles t USING (movie_id)
            UNION ALL SELECT product_title, {sql_base.star_rating("star_rating")} FROM reviews),
  numbered AS (SELECT {sql_base.series_key("title")} AS series, TRY_CAST({sql_base.instalment_number("title")} AS BIGINT) AS instalment, rating
               FROM rated WHERE rating IS NOT NULL)
SELECT series, instalment, COUNT(*), AVG(rating), AVG(rating) - LAG(AVG(rating)) OVER (PARTITION BY series ORDER BY instalment)
FROM numbered WHERE series <> '' AND instalment IS NOT NULL GROUP BY series, instalment"""
