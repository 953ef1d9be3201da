"""Declared schemas of the raw inputs and of the relations the jobs produce."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RATING_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))
TITLE_LINES = RATING_LINES

REVIEW_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
]
REVIEWS = _schema(("file_name", StringType()), *[(c, StringType()) for c in REVIEW_COLUMNS])
STAGED_RATINGS = _schema(
    ("rating", StringType()), ("year", StringType()), ("title", StringType()), ("company", StringType())
)
FILE_ARRIVALS = _schema(("file_name", StringType()), ("kind", StringType()), ("arrived_at", TimestampType()))

RAW_TABLES = {
    "rating_lines": RATING_LINES,
    "title_lines": TITLE_LINES,
    "reviews": REVIEWS,
    "staged_ratings": STAGED_RATINGS,
    "file_arrivals": FILE_ARRIVALS,
}

USER_RATINGS = _schema(
    ("movie_id", LongType()), ("user_id", LongType()), ("rating", IntegerType()), ("rating_date", StringType())
)
PARSED_LINES = _schema(
    *[(f.name, f.dataType) for f in USER_RATINGS], ("file_name", StringType()), ("line_no", LongType()),
    ("line", StringType()), ("reason", StringType()),
)
TITLE_LIST = _schema(("movie_id", LongType()), ("year", IntegerType()), ("title", StringType()))
SOURCE_RATINGS = _schema(
    ("rating", IntegerType()), ("year", IntegerType()), ("title", StringType()), ("company", StringType())
)
UNIFIED_RATINGS = _schema(
    ("company", StringType()), ("title", StringType()), ("year", IntegerType()), ("rating", IntegerType())
)
AVG_RATINGS = _schema(
    ("avg_rating", DecimalType(3, 2)), ("year", IntegerType()), ("title", StringType()), ("company", StringType())
)
BLOCK_ASSIGNMENT = _schema(
    ("file_name", StringType()), ("line_no", LongType()), ("is_header", BooleanType()),
    ("movie_id", LongType()), ("block_no", LongType()),
)
