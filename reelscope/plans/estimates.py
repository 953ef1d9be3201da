"""Approximate-answer jobs: one pass, bounded memory, stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import sketches
from reelscope.plans import inputs
from reelscope.session import written


def approx_distinct_users_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film (HyperLogLog, exact for small films)."""
    return sketches.approx_distinct_users(written(inputs.block_ratings(spark, data_dir).select("movie_id", "user_id"), "film_users"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each provider's title means."""
    return sketches.approx_quartiles(inputs.avg_ratings(spark, data_dir))


def approx_catalog_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom-k MinHash estimate of the providers' title-set Jaccard similarity."""
    return sketches.approx_jaccard(written(inputs.avg_ratings(spark, data_dir), "avg_ratings"))


def heavy_hitter_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least one percent of all ratings, by a Misra-Gries summary."""
    return sketches.heavy_hitters(written(inputs.block_ratings(spark, data_dir).select("movie_id"), "film_ids"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated review counts of the twenty most reviewed products."""
    return sketches.top_items(inputs.review_rows(spark, data_dir).select("product_id"), "product_id")


def sample_ratings_by_company(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of each provider's unified ratings."""
    return sketches.stratified_sample(inputs.unified(spark, data_dir), 0.01, seed)
