"""The summary table ``avg_ratings``: mean rating per company, stored title and
release year, with two decimals.

Means are rounded once, from integers: hundredths are
``(200 * sum + count) div (2 * count)``, i.e. half up. Rounding through
Spark's decimal ``avg`` first would round twice and can turn 3.994 into 4.00,
which crosses the 4.00 threshold of the exclusives report.

Two ways to build it:

- :func:`average_ratings` from unified rows (one row per rating);
- :func:`average_ratings_from_totals` from per-film and per-title partial
  sums. Ratings are first reduced to one row per film with map-side partial
  aggregation, so a hot film costs no more than any other, and every title
  rule then runs on catalogue-sized tables. Both give identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numbers import floor_div
from reelscope.functions.titles import STORED_TITLE_WIDTH, stored_title
from reelscope.operators.conform import KEY_RULES, keyed_titles
from reelscope.operators.joins import broadcast_if_small


def half_up_hundredths(total: Column, count: Column) -> Column:
    """Mean of ``count`` values summing to ``total``, in hundredths, rounded
    half up with integer arithmetic; NULL when ``count`` is 0."""
    return F.when(count > 0, floor_div(total * 200 + count, count * 2))


def hundredths_to_decimal(h: Column, precision: int = 3) -> Column:
    """Hundredths as a two-place decimal."""
    return (h.cast("decimal(18,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def mean_decimal(total: Column, count: Column, rounding: str = "half_up") -> Column:
    """Two-place mean as ``DECIMAL(3,2)``, rounded ``half_up`` or cut off (``down``)."""
    if rounding not in ("half_up", "down"):
        raise ValueError(f"rounding must be 'half_up' or 'down', not {rounding!r}")
    if rounding == "down":
        return hundredths_to_decimal(F.when(count > 0, floor_div(total * 100, count)))
    return hundredths_to_decimal(half_up_hundredths(total, count))


def average_ratings(
    unified: DataFrame, width: int | None = STORED_TITLE_WIDTH, rounding: str = "half_up"
) -> DataFrame:
    """``avg_rating, year, title, company`` per (company, stored title, year)
    of unified rows; NULL title and NULL year group on their own."""
    grouped = unified.groupBy("company", stored_title(F.col("title"), width).alias("title"), "year").agg(
        F.sum("rating").alias("_s"), F.count("rating").alias("_n")
    )
    return grouped.select(mean_decimal(F.col("_s"), F.col("_n"), rounding).alias("avg_rating"), "year", "title", "company")


def rating_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Partial sums per ``keys``: ``_s`` sum of ratings, ``_n`` non-NULL
    ratings, ``_rows`` rows."""
    return df.groupBy(*keys).agg(
        F.sum("rating").alias("_s"), F.count("rating").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )


def provider_totals(
    ratings: DataFrame,
    titles: DataFrame,
    reviews: DataFrame,
    rule: str = "instalment",
    company: str = "netflix",
    keep_unrated: bool = False,
) -> DataFrame:
    """Per-title partial sums of both providers before year filling:
    ``company, key, year, _s, _n, _rows``.

    Dump ratings are summed per film, joined to the keyed title list (a film
    without a title line keeps a NULL key and year); review source ratings are
    summed per raw title and year and keyed afterwards. With ``keep_unrated``
    each title row of a film without ratings is kept with no ratings, as in the
    full-join ingest."""
    films = rating_totals(ratings, "movie_id")
    keyed = keyed_titles(titles, rule)
    dump = films.join(broadcast_if_small(keyed), "movie_id", "left").select(
        F.lit(company).alias("company"), "key", "year", "_s", "_n", "_rows"
    )
    if keep_unrated:
        unrated = keyed.join(films.select("movie_id"), "movie_id", "left_anti").select(
            F.lit(company).alias("company"),
            "key",
            "year",
            F.lit(None).cast("bigint").alias("_s"),
            F.lit(0).cast("bigint").alias("_n"),
            F.lit(1).cast("bigint").alias("_rows"),
        )
        dump = dump.unionByName(unrated)
    per_title = rating_totals(reviews, "company", "title", "year")
    review_side = per_title.select(
        "company", KEY_RULES[rule](F.col("title")).alias("key"), "year", "_s", "_n", "_rows"
    )
    return dump.unionByName(review_side)


def totals_from_parts(
    film_totals: DataFrame, titles: DataFrame, title_totals: DataFrame, rule: str = "instalment",
    company: str = "netflix",
) -> DataFrame:
    """Per-title partial sums (as :func:`provider_totals`) from already summed
    parts: per-film sums of the dump, the title list, and per raw title and
    year sums of review source ratings."""
    keyed = keyed_titles(titles, rule)
    dump = film_totals.join(keyed, "movie_id", "left").select(
        F.lit(company).alias("company"), "key", "year", "_s", "_n", "_rows"
    )
    review_side = title_totals.select(
        "company", KEY_RULES[rule](F.col("title")).alias("key"), "year", "_s", "_n", "_rows"
    )
    return dump.unionByName(review_side)


def average_ratings_from_totals(totals: DataFrame, width: int | None = STORED_TITLE_WIDTH) -> DataFrame:
    """The summary table from per-title partial sums (see
    :func:`provider_totals`), with years filled per key.

    The sums are already one row per (company, key, year), so a window per
    key holds a handful of rows even for the hottest title, and no second
    pass over the sums is needed."""
    return average_ratings_from_filled(fill_totals(totals), width)


def fill_totals(totals: DataFrame) -> DataFrame:
    """Per-title partial sums with NULL years filled by the earliest known
    year of their key (a window per key over catalogue-sized rows)."""
    per_key = Window.partitionBy("key")
    return totals.withColumn("year", F.coalesce("year", F.min("year").over(per_key)))


def average_ratings_from_filled(filled: DataFrame, width: int | None = STORED_TITLE_WIDTH) -> DataFrame:
    """The summary table from year-filled per-title partial sums."""
    grouped = filled.groupBy("company", stored_title(F.col("key"), width).alias("title"), "year").agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n")
    )
    return grouped.select(mean_decimal(F.col("_s"), F.col("_n")).alias("avg_rating"), "year", "title", "company")
