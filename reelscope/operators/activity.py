"""What raters and films did over time: features known before a day, and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numbers import calendar_date


def _before(rated: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per ``key`` and day: number and mean of the ratings of earlier days, and the last such
    day. Days are summed up first, so the window of the most active key holds one row a day."""
    days = rated.groupBy(key, "rating_date").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    order = Window.partitionBy(key).orderBy("rating_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.sum("n").over(earlier), F.sum("total").over(earlier)
    return days.select(
        key, "rating_date", F.coalesce(n, F.lit(0)).alias(f"{prefix}_n"), (total / n).alias(f"{prefix}_mean"),
        F.lag("rating_date").over(order).alias(f"{prefix}_last"),
    )


def dated_distinct(ratings: DataFrame) -> DataFrame:
    """The different ratings with a valid date, as ``movie_id, user_id, rating_date, rating``."""
    return ratings.select(
        "movie_id", "user_id", calendar_date("rating_date").alias("rating_date"), "rating"
    ).where(F.col("rating_date").isNotNull()).distinct()


def features_before(rated: DataFrame) -> DataFrame:
    """For each row of :func:`dated_distinct`: ratings and mean of its user and of its film on
    earlier days, and the days since the user's last one. Nothing of the same day or later
    counts, so a model trained on these columns doesn't see what it predicts."""
    return (
        rated.join(_before(rated, "user_id", "user"), ["user_id", "rating_date"])
        .join(_before(rated, "movie_id", "film"), ["movie_id", "rating_date"])
        .select("movie_id", "user_id", "rating_date", "rating", "user_n", "user_mean", "film_n", "film_mean",
                F.datediff("rating_date", "user_last").alias("days_idle"))
    )


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def retention(activity: DataFrame) -> DataFrame:
    """``activity`` has ``company, rater, day``. Per company, month in which raters began
    (``cohort``) and months since: how many of them were active, and their share. Rows
    without a day are left out. A rater has one row per active month in the window."""
    months = activity.where(F.col("day").isNotNull()).select(
        "company", "rater", F.trunc("day", "month").alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("company", "rater"))
    active = months.withColumn("cohort", cohort).groupBy(
        "company", "cohort", (_months(F.col("month")) - _months(F.col("cohort"))).alias("months_later")
    ).agg(F.count(F.lit(1)).alias("n_active"))
    # All raters of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("company", "cohort"))
    return active.withColumn("share", F.col("n_active") / size)
