"""Reference SQL (DuckDB dialect) for the base relations, used to test the
Spark jobs against an independent, brute-force formulation over the same
tables.

The rules are the ones of :mod:`reelscope.functions`, written with a single
global window where Spark uses the chunked fill, and with per-row expressions
where Spark works on per-title partial sums. The raw tables are expected as
views named ``rating_lines``, ``title_lines``, ``reviews``,
``staged_ratings`` and ``file_arrivals``.
"""

from __future__ import annotations

import re

from reelscope.functions.numbers import WS
from reelscope.functions.titles import (
    BEFORE_BRACKET,
    CARDINALS,
    KEYWORD_SPACE_NUMBER,
    KEYWORD_THEN_NUMBER,
    NUMBER_SPACE_KEYWORD,
    NUMBER_THEN_KEYWORD,
    ORDINALS,
    PAREN_NUMBER,
    PUNCTUATION,
    SERIES_LAST_SEGMENT,
    SERIES_PACKAGING_WORDS,
    SERIES_TRAILING_MARKER,
)


def lenient_int(x: str, t: str = "INTEGER") -> str:
    p = f"^{WS}*([+-]?[0-9]+)(?:\\.[0-9]+)?{WS}*$"
    return f"(CASE WHEN regexp_matches({x}, '{p}') THEN TRY_CAST(regexp_extract({x}, '{p}', 1) AS {t}) END)"


def strict_int(x: str, t: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_matches({x}, '^([+-]?[0-9]+)$') THEN TRY_CAST({x} AS {t}) END)"


def trimmed_int(x: str, t: str = "BIGINT") -> str:
    p = f"^{WS}*([+-]?[0-9]+){WS}*$"
    return f"(CASE WHEN regexp_matches({x}, '{p}') THEN TRY_CAST(regexp_extract({x}, '{p}', 1) AS {t}) END)"


def calendar_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({x} AS DATE) END)"


def star_rating(x: str) -> str:
    v = lenient_int(x)
    return f"(CASE WHEN {v} BETWEEN 1 AND 5 THEN {v} END)"


def release_year(x: str) -> str:
    g = f"regexp_extract({x}, '{PAREN_NUMBER}', 1)"
    return f"(CASE WHEN length({g}) >= 4 THEN TRY_CAST(substr({g}, 1, 4) AS INTEGER) END)"


def number_digits(word: str) -> str:
    whens = " ".join(f"WHEN '{w}' THEN '{i}'" for i, w in enumerate(CARDINALS, start=1))
    whens += " " + " ".join(f"WHEN '{w}' THEN '{i}'" for i, w in enumerate(ORDINALS, start=1))
    return f"(CASE {word} {whens} ELSE {word} END)"


def clean(x: str) -> str:
    return f"trim(regexp_replace(regexp_replace({x}, '{PUNCTUATION}', '', 'g'), ' {{2,}}', ' ', 'g'))"


def instalment_word(title: str) -> str:
    low = f"lower({title})"
    after = f"regexp_extract({low}, '{KEYWORD_THEN_NUMBER}', 1)"
    before = f"regexp_extract({low}, '{NUMBER_THEN_KEYWORD}', 1)"
    return f"(CASE WHEN {after} <> '' THEN {after} ELSE {before} END)"


def instalment_number(title: str) -> str:
    w = instalment_word(title)
    return f"(CASE WHEN {w} <> '' THEN {number_digits(w)} END)"


def instalment_key(title: str) -> str:
    low = f"lower({title})"
    after = f"regexp_extract({low}, '{KEYWORD_THEN_NUMBER}', 1)"
    without = (
        f"(CASE WHEN {after} <> '' THEN regexp_replace({low}, '{KEYWORD_SPACE_NUMBER}', '', 'g') "
        f"ELSE regexp_replace({low}, '{NUMBER_SPACE_KEYWORD}', '', 'g') END)"
    )
    cut = f"regexp_extract({without}, '{BEFORE_BRACKET}', 0)"
    return clean(f"({cut} || ' ' || {number_digits(instalment_word(title))})")


def series_key(title: str) -> str:
    cut = f"regexp_extract(lower({title}), '{BEFORE_BRACKET}', 0)"
    no_marker = f"regexp_replace({cut}, '{SERIES_TRAILING_MARKER}', '')"
    segment = f"regexp_extract({no_marker}, '{SERIES_LAST_SEGMENT}', 0)"
    words = "|".join(SERIES_PACKAGING_WORDS)
    dropped = (
        f"(CASE WHEN regexp_matches({segment}, '{words}') "
        f"THEN regexp_replace({no_marker}, '{SERIES_LAST_SEGMENT}', '') ELSE {no_marker} END)"
    )
    return clean(dropped)


def half_up_decimal(s: str, n: str) -> str:
    """Half-up two-place mean of ``n`` values summing to ``s``."""
    return f"(CASE WHEN {n} > 0 THEN CAST(((200 * {s} + {n}) // (2 * {n})) / 100.0 AS DECIMAL(3,2)) END)"


_BLANK = f"^{WS}*$"

# Every dump line with its block (global window over the whole order), fields
# and rejection reason.
DUMP_CTE = f"""
dump_ordered AS (
  SELECT file_name, line_no, line, contains(line, ':') AS is_header,
         SUM(CASE WHEN contains(line, ':') THEN 1 ELSE 0 END)
           OVER (ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING) AS block_no
  FROM rating_lines),
dump_blocks AS (
  SELECT *, FIRST_VALUE(CASE WHEN is_header THEN {trimmed_int("split_part(line, ':', 1)")} END)
              OVER (PARTITION BY block_no ORDER BY file_name, line_no) AS hid
  FROM dump_ordered),
dump_fields AS (
  SELECT file_name, line_no, line, is_header, block_no,
         CASE WHEN block_no > 0 THEN hid END AS movie_id,
         {lenient_int("string_split(line, ',')[1]", "BIGINT")} AS user_id,
         {lenient_int("string_split(line, ',')[2]")} AS rating,
         trim(string_split(line, ',')[3]) AS rating_date
  FROM dump_blocks),
dump_parsed AS (
  SELECT *, CASE WHEN is_header THEN NULL
                 WHEN regexp_matches(line, '{_BLANK}') THEN 'blank'
                 WHEN block_no = 0 THEN 'orphan'
                 WHEN movie_id IS NULL THEN 'bad_header'
                 WHEN user_id IS NULL THEN 'bad_user'
                 WHEN rating IS NULL THEN 'bad_rating'
                 WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END AS reason
  FROM dump_fields),
block_ratings AS (
  SELECT movie_id, user_id, rating, rating_date, file_name, line_no
  FROM dump_parsed WHERE NOT is_header AND reason IS NULL)"""

TITLES_CTE = f"""
titles AS (
  SELECT {strict_int("string_split(line, ',')[1]", "BIGINT")} AS movie_id,
         {strict_int("string_split(line, ',')[2]")} AS year,
         NULLIF(string_split(line, ',')[3], '') AS title,
         file_name, line_no
  FROM title_lines WHERE line <> '')"""

REVIEWS_CTE = f"""
review_src AS (
  SELECT {star_rating("star_rating")} AS rating, {release_year("product_title")} AS year,
         product_title AS title, 'amazon' AS company
  FROM reviews)"""

STAGED_CTE = f"""
staged AS (
  SELECT {star_rating("rating")} AS rating, {lenient_int("year")} AS year, title,
         lower(regexp_replace(company, '^{WS}+|{WS}+$', '', 'g')) AS company
  FROM staged_ratings)"""

UNIFY_CTE = f"""
catalog_left AS (
  SELECT b.rating, t.year, t.title, 'netflix' AS company
  FROM block_ratings b LEFT JOIN titles t ON b.movie_id = t.movie_id),
unkeyed AS (
  SELECT company, {instalment_key("title")} AS key, year, rating FROM catalog_left
  UNION ALL
  SELECT company, {instalment_key("title")} AS key, year, rating FROM review_src),
unified AS (
  SELECT company, key AS title, COALESCE(year, MIN(year) OVER (PARTITION BY key)) AS year, rating
  FROM unkeyed),
avg_ratings AS (
  SELECT {half_up_decimal("SUM(rating)", "COUNT(rating)")} AS avg_rating, year, substr(title, 1, 60) AS title,
         company
  FROM unified GROUP BY company, substr(title, 1, 60), year)"""

# All base relations: dump, titles, reviews, unified ratings and the summary.
BASE = "WITH " + ",".join([DUMP_CTE, TITLES_CTE, REVIEWS_CTE, STAGED_CTE, UNIFY_CTE])

_CTE_NAMES = [
    "dump_ordered", "dump_blocks", "dump_fields", "dump_parsed", "block_ratings", "titles", "review_src", "staged",
    "catalog_left", "unkeyed", "unified", "avg_ratings",
]


def base_over(suffix: str, sources: dict[str, str]) -> str:
    """The base relations as extra CTEs named ``<name><suffix>``, computed
    over other source relations (``{"rating_lines": "...", ...}``)."""


    text = ",".join([DUMP_CTE, TITLES_CTE, REVIEWS_CTE, STAGED_CTE, UNIFY_CTE])
    names = _CTE_NAMES + list(sources)
    pattern = re.compile(r"\b(" + "|".join(names) + r")\b")
    return pattern.sub(lambda m: sources.get(m.group(1), m.group(1) + suffix), text)
