"""Typed relations derived from the raw tables, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import conform, summary
from reelscope.session import load_table
from reelscope.sources import rating_dump, reviews, staged, title_list


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating dump's line table."""
    return load_table(spark, data_dir, "rating_lines")


def parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line with its block, fields and rejection reason."""
    return rating_dump.parse_dump(dump_lines(spark, data_dir))


def block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of the dump."""
    return rating_dump.ratings_of(parsed_dump(spark, data_dir))


def titles(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The parsed title list (with line positions when asked)."""
    return title_list.title_list(load_table(spark, data_dir, "title_lines"), with_position)


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows."""
    return load_table(spark, data_dir, "reviews")


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows as 'amazon' source ratings."""
    return reviews.review_ratings(review_rows(spark, data_dir))


def staged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staged partner ratings."""
    return staged.staged_ratings(load_table(spark, data_dir, "staged_ratings"))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file delivery log."""
    return load_table(spark, data_dir, "file_arrivals")


def unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified ratings (instalment key, years filled)."""
    return conform.unify_providers(
        block_ratings(spark, data_dir), titles(spark, data_dir), review_ratings(spark, data_dir)
    )


def avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table, built from per-film partial sums."""
    totals = summary.provider_totals(
        block_ratings(spark, data_dir), titles(spark, data_dir), review_ratings(spark, data_dir)
    )
    return summary.average_ratings_from_totals(totals)


def totals(spark: SparkSession, data_dir: str, rule: str = "instalment") -> DataFrame:
    """Per-title partial sums of both providers before year filling."""
    return summary.provider_totals(
        block_ratings(spark, data_dir), titles(spark, data_dir), review_ratings(spark, data_dir), rule=rule
    )


def ratings_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dump ratings with the position of their line."""
    return rating_dump.ratings_of(parsed_dump(spark, data_dir), with_position=True)
