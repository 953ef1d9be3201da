"""A star schema of ratings: one fact per rating, with tables of titles, raters and days.

Keys are digests of the values they stand for, so facts and tables are keyed apart from
each other, without a join or a global numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import calendar_date
from reelscope.operators import conform
from reelscope.operators.joins import broadcast_if_small
from reelscope.sources.reviews import review_ratings

# The columns of each table beside the facts.
DIMENSIONS = {"titles": ["year", "title"], "raters": ["company", "rater"], "days": ["rated_on"]}
COLUMNS = ["company", "rater", "title", "year", "rated_on", "rating"]


def dated_ratings(ratings: DataFrame, titles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Unified ratings of the dump and of the raw ``reviews``, with who gave them
    (``rater``) and when (``rated_on``, NULL if the text is no calendar date)."""
    dump = ratings.select(
        "movie_id", "rating", F.col("user_id").cast("string").alias("rater"), calendar_date("rating_date").alias("rated_on")
    )
    reviewed = review_ratings(reviews, carry=[F.col("customer_id").alias("rater"), calendar_date("review_date").alias("rated_on")])
    return conform.unify_providers(dump, titles, reviewed, carry=["rater", "rated_on"]).select(*COLUMNS)


def _key(columns: list[str]) -> Column:
    """One key per combination of values. NULL differs from the empty text, and only the
    last column may hold free text, so no two combinations read alike."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x1f", *parts)))


def star_tables(rated: DataFrame) -> dict[str, DataFrame]:
    """``facts`` (a rating and three keys) and the tables of :data:`DIMENSIONS`, each with a
    ``<table>_key`` column and one row per combination of its columns."""
    facts = rated.select("rating", *[_key(columns).alias(f"{name}_key") for name, columns in DIMENSIONS.items()])
    return {"facts": facts} | {
        name: rated.select(*columns).distinct().select(_key(columns).alias(f"{name}_key"), *columns)
        for name, columns in DIMENSIONS.items()
    }


def check_star(star: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a key stands twice in its table or a fact's key is missing there."""
    for name in DIMENSIONS:
        key = f"{name}_key"
        if not star[name].groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"a key stands for several rows of {name}")
        if not star["facts"].select(key).distinct().join(star[name], key, "left_anti").isEmpty():
            raise ValueError(f"facts without a row in {name}")


def joined_star(star: dict[str, DataFrame]) -> DataFrame:
    """The facts with the columns of all three tables. Raters may be many, so their join is
    left to adaptive execution; so are the others beyond the size checked here."""
    rows = star["facts"]
    for name in ("days", "titles"):
        rows = rows.join(broadcast_if_small(star[name]), f"{name}_key")
    return rows.join(star["raters"], "raters_key").select(*COLUMNS)


def rating_cube(rated: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating by company, release decade and year of rating, with
    all subtotals. NULL reads 'unknown', and 'all' where a column is counted together.

    Ratings are summed per rater first, so the eightfold rows of the subtotals are made from
    at most one row per rater, decade and year."""
    known = rated.where(F.col("rating").isNotNull())
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("string")
    groups = {"company": F.col("company"), "decade": decade, "rated_year": F.year("rated_on").cast("string")}
    per_rater = known.groupBy(
        *[F.coalesce(value, F.lit("unknown")).alias(name) for name, value in groups.items()],
        _key(DIMENSIONS["raters"]).alias("who"),
    ).agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    cube = per_rater.cube(*groups).agg(
        *[F.grouping(name).alias(f"all_{name}") for name in groups],
        F.sum("n").alias("n_ratings"), F.countDistinct("who").alias("n_raters"), F.sum("total").alias("total"),
    )
    # Without input there is no row to count, not even in the grand total.
    return cube.where("n_ratings > 0").select(
        *[F.when(F.col(f"all_{name}") == 1, "all").otherwise(F.col(name)).alias(name) for name in groups],
        "n_ratings", "n_raters", (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
    )
