"""Catalogue history over deliveries: when keys first appeared, and how the
summary changed between two cut-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.titles import instalment_key
from reelscope.operators.joins import broadcast_if_small
from reelscope.operators.reports import first_arrivals


def title_first_seen(
    ratings: DataFrame, titles: DataFrame, reviews: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Per company and instalment key: the earliest time a row with that key
    was available. A dump rating is available once its rating file and the
    title file holding its title line have both arrived; a review once its
    file has arrived.

    For one title line the title file's arrival is fixed, so the earliest
    availability is the later of it and the film's earliest rating file;
    ratings are reduced to one row per (film, file) first."""
    firsts = broadcast_if_small(first_arrivals(arrivals))
    film_first = (
        ratings.select("movie_id", "file_name").distinct()
        .join(firsts, "file_name")
        .groupBy("movie_id")
        .agg(F.min("first_arrival").alias("_rating_first"))
    )
    title_rows = titles.join(firsts.withColumnRenamed("first_arrival", "_title_first"), "file_name")
    dump = film_first.join(title_rows, "movie_id").select(
        F.lit("netflix").alias("company"),
        instalment_key(F.col("title")).alias("title"),
        F.greatest("_rating_first", "_title_first").alias("_at"),
    )
    per_title = (
        reviews.select("file_name", "product_title").distinct()
        .join(firsts, "file_name")
        .groupBy("product_title")
        .agg(F.min("first_arrival").alias("_at"))
    )
    rev = per_title.select(
        F.lit("amazon").alias("company"), instalment_key(F.col("product_title")).alias("title"), "_at"
    )
    return (
        dump.unionByName(rev)
        .where(F.col("title").isNotNull())
        .groupBy("company", "title")
        .agg(F.min("_at").alias("first_seen"))
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two summary tables that differ, keyed by (company, title,
    year) with NULL keys matched as values: ``added``, ``removed`` or
    ``changed``, with the old and new rating."""
    b = before.select(
        F.col("company").alias("_bc"), F.col("title").alias("_bt"), F.col("year").alias("_by"),
        F.col("avg_rating").alias("old_rating"), F.lit(True).alias("_in_b"),
    )
    a = after.select("company", "title", "year", F.col("avg_rating").alias("new_rating"), F.lit(True).alias("_in_a"))
    cond = (
        a["company"].eqNullSafe(b["_bc"]) & a["title"].eqNullSafe(b["_bt"]) & a["year"].eqNullSafe(b["_by"])
    )
    j = a.join(b, cond, "full")
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("added"))
        .when(F.col("_in_a").isNull(), F.lit("removed"))
        .when(~F.col("old_rating").eqNullSafe(F.col("new_rating")), F.lit("changed"))
    )
    return j.select(
        F.coalesce("company", "_bc").alias("company"),
        F.coalesce("title", "_bt").alias("title"),
        F.coalesce("year", "_by").cast("int").alias("year"),
        change.alias("change"),
        "old_rating",
        "new_rating",
    ).where(F.col("change").isNotNull())


def review_versions(reviews: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of each review with the time it was valid.

    A file's rows become known at its first arrival, those of files never logged before all
    others. Of rows known at the same time the one with the greatest file name counts, and a
    row that repeats the one before starts no version. ``valid_from`` is NULL where unknown,
    ``valid_to`` for the last version. A window holds one row per delivery of a review."""
    content = [c for c in reviews.columns if c not in ("file_name", "review_id")]
    known = (
        reviews.join(broadcast_if_small(first_arrivals(arrivals)), "file_name", "left")
        .groupBy("review_id", F.col("first_arrival").alias("valid_from"))
        .agg(F.max(F.struct("file_name", F.struct(*content).alias("row"))).alias("best"))
        .select("review_id", "valid_from", "best.row")
    )
    order = Window.partitionBy("review_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = known.withColumn("before", F.lag("row").over(order)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select(
        "review_id", F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "row.*"
    )
