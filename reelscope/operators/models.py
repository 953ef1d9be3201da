"""Rating models fitted on the dump's de-duplicated ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.joins import attach_scalars

FILM_DAMPING = 25
USER_DAMPING = 10


def baseline_biases(ratings: DataFrame, film_damping: int = FILM_DAMPING, user_damping: int = USER_DAMPING) -> DataFrame:
    """Global mean plus damped film and user biases.

    ``b_f = sum(r - mu) / (film_damping + n_f)`` per film and
    ``b_u = sum(r - mu - b_f) / (user_damping + n_u)`` per user; one row per
    input (film, user) with the prediction and residual. Biases are
    aggregates joined back by key, so the hot film is summed with map-side
    partial aggregation like any other."""
    rows = ratings.select("movie_id", "user_id", F.col("rating").cast("double").alias("r"))
    with_mu = attach_scalars(rows, rows.agg(F.avg("r").alias("mu")))
    films = with_mu.groupBy("movie_id").agg(
        (F.sum(F.col("r") - F.col("mu")) / (F.count(F.lit(1)) + film_damping)).alias("b_f")
    )
    with_f = with_mu.join(films, "movie_id")
    users = with_f.groupBy("user_id").agg(
        (F.sum(F.col("r") - F.col("mu") - F.col("b_f")) / (F.count(F.lit(1)) + user_damping)).alias("b_u")
    )
    pred = F.col("mu") + F.col("b_f") + F.col("b_u")
    return with_f.join(users, "user_id").select(
        "movie_id", "user_id", pred.alias("prediction"), (F.col("r") - pred).alias("residual")
    )
