"""Conform provider inputs into source ratings and unify them.

A *source rating* is ``rating, year, title, company`` with the provider's raw
title. *Unified ratings* replace the raw title by a match key and fill a
missing release year with the earliest known year of the same key, across
providers.

All title work (regular expressions, year filling) runs on small per-film
and per-title tables; the large rating table is only joined to them, never
pushed through the regexes row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.titles import instalment_key, series_key
from reelscope.operators.joins import broadcast_if_small
from reelscope.session import written

KEY_RULES: dict[str, Callable[[Column], Column]] = {
    "instalment": instalment_key,
    "series": series_key,
}

SOURCE_COLUMNS = ["rating", "year", "title", "company"]
UNIFIED_COLUMNS = ["company", "title", "year", "rating"]


def catalog_ratings(
    ratings: DataFrame, titles: DataFrame, company: str = "netflix", how: str = "left"
) -> DataFrame:
    """Attach title and year from the title list to every rating.

    ``how="left"`` keeps every rating (NULL title and year when its film has
    no title line; a film listed twice doubles its ratings). ``how="full"``
    also keeps each title row whose film has no rating, with a NULL rating.
    The full form is a left join plus an anti join against the distinct rated
    film ids, which avoids a full outer join over the hot film."""
    if how not in ("left", "full"):
        raise ValueError(f"how must be 'left' or 'full', not {how!r}")
    titles = titles.select("movie_id", "year", "title")
    rated = ratings.join(broadcast_if_small(titles), "movie_id", "left").select(
        "rating", "year", "title", F.lit(company).alias("company")
    )
    if how == "left":
        return rated
    rated_ids = ratings.select("movie_id").distinct()
    unrated = titles.join(rated_ids, "movie_id", "left_anti").select(
        F.lit(None).cast("int").alias("rating"), "year", "title", F.lit(company).alias("company")
    )
    return rated.unionByName(unrated)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Concatenate source ratings by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, [s.select(*SOURCE_COLUMNS) for s in sources])


def key_years(keyed: DataFrame) -> DataFrame:
    """Earliest known year per match key (NULL key is a group of its own).

    ``keyed`` has ``key`` and ``year``; the result has ``key`` and
    ``fill_year``, one row per key, so it is as small as the catalogue."""
    return keyed.where(F.col("year").isNotNull()).groupBy("key").agg(F.min("year").alias("fill_year"))


def fill_years(keyed: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Replace a NULL ``year`` by the earliest known year of its ``key``;
    known years stay.

    The per-key table is joined back on the key (NULL-safe). Its size is only
    known at run time, so the join is left to adaptive execution, which
    broadcasts it when small and splits hot keys otherwise."""
    years = key_years(keyed) if years is None else years
    lookup = years.select(F.col("key").alias("_k"), "fill_year")
    joined = keyed.join(lookup, keyed["key"].eqNullSafe(lookup["_k"]), "left")
    return joined.withColumn("year", F.coalesce("year", "fill_year")).drop("_k", "fill_year")


def keyed_titles(titles: DataFrame, rule: str = "instalment") -> DataFrame:
    """Title list rows with the match key of their title."""
    return titles.select("movie_id", "year", "title", KEY_RULES[rule](F.col("title")).alias("key"))


def unify(sources: DataFrame, rule: str = "instalment") -> DataFrame:
    """Unified ratings from any source ratings: title replaced by its match
    key, missing years filled from the same key. One output row per input."""
    keyed = sources.select("company", "rating", "year", KEY_RULES[rule](F.col("title")).alias("key"))
    return fill_years(keyed).select("company", F.col("key").alias("title"), "year", "rating")


def unify_providers(
    ratings: DataFrame,
    titles: DataFrame,
    reviews: DataFrame,
    rule: str = "instalment",
    company: str = "netflix",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Unified ratings of the dump provider (ratings plus title list, as
    :func:`catalog_ratings` with ``how="left"``) and of review source ratings.
    The columns ``carry``, which both inputs must have, follow unchanged.

    Keys and missing years are settled on the rated films and on the reviewed titles,
    whose tables are as small as the catalogue and are written when this is called.
    Each rating is then joined once, by its film id, and no rating is stored."""
    key = KEY_RULES[rule](F.col("title"))
    films = written(
        ratings.select("movie_id").distinct().join(keyed_titles(titles, rule).drop("title"), "movie_id", "left"), "rated_films"
    )
    reviewed = reviews.select("title", "year").where("year is not null").distinct().select(key.alias("key"), "year")
    years = broadcast_if_small(written(key_years(films.select("key", "year").unionByName(reviewed)), "key_years"))
    dump_rows = ratings.select("movie_id", "rating", *carry).join(
        broadcast_if_small(fill_years(films, years)), "movie_id", "left"
    ).select(F.lit(company).alias("company"), F.col("key").alias("title"), "year", "rating", *carry)
    review_rows = fill_years(reviews.select("company", "rating", "year", key.alias("key"), *carry), years)
    return dump_rows.unionByName(review_rows.select("company", F.col("key").alias("title"), "year", "rating", *carry))
