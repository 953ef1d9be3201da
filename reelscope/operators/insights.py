"""Catalogue questions answered from the summary table ``avg_ratings``.

The summary has one row per (company, stored title, year), so these reports
work on catalogue-sized data. Joins between the two catalogues are reduced to
per-title counts first: a title repeated on both sides would otherwise
multiply into all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numbers import floor_div
from reelscope.operators.summary import hundredths_to_decimal

WELL_RATED = 4


def _thousandths_share(num, den):
    """``num / den`` rounded half up to three places as ``DECIMAL(20,3)``;
    NULL when ``den`` is 0. Exact integer arithmetic."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", n * 2000 + d, F.when(den > 0, d * 2))
    return F.when(den > 0, (q.cast("decimal(38,0)") / F.lit(1000)).cast("decimal(20,3)"))


def catalog_size(avg: DataFrame, distinct: bool = False) -> DataFrame:
    """``company, n_titles``: summary rows with a title per company (a title
    with two years counts twice), or distinct titles with ``distinct=True``."""
    count = F.countDistinct("title") if distinct else F.count("title")
    return avg.groupBy("company").agg(count.cast("bigint").alias("n_titles"))


def catalog_overlap(avg: DataFrame, base: str = "amazon", other: str = "netflix") -> DataFrame:
    """Matching row pairs (equal non-NULL titles, years ignored) over all
    ``base`` rows, rounded half up to three places; can exceed 1."""
    per_title = avg.groupBy("title").agg(
        F.count_if(F.col("company") == base).alias("_a"), F.count_if(F.col("company") == other).alias("_b")
    )
    agg = per_title.agg(
        F.sum(F.when(F.col("title").isNotNull(), F.col("_a") * F.col("_b")).otherwise(0)).alias("_pairs"),
        F.sum("_a").alias("_base"),
    )
    col = f"percent_of_{base}_on_{other}"
    return agg.select(_thousandths_share(F.col("_pairs"), F.coalesce(F.col("_base"), F.lit(0))).alias(col))


def catalog_overlap_distinct(avg: DataFrame, base: str = "amazon", other: str = "netflix") -> DataFrame:
    """Share of distinct ``base`` titles that ``other`` also carries."""
    per_title = (
        avg.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.max(F.col("company") == base).alias("_a"),
            F.max(F.col("company") == other).alias("_b"),
        )
    )
    agg = per_title.agg(
        F.count_if(F.col("_a") & F.col("_b")).alias("_both"), F.count_if(F.col("_a")).alias("_base")
    )
    return agg.select(_thousandths_share(F.col("_both"), F.col("_base")).alias("share"))


def global_average(avg: DataFrame) -> DataFrame:
    """``company, global_avg_rating``: unweighted half-up mean of the title
    means, computed in hundredths."""
    h = (F.col("avg_rating") * 100).cast("bigint")
    agg = avg.groupBy("company").agg(F.sum(h).alias("_h"), F.count(h).alias("_n"))
    mean = F.when(F.col("_n") > 0, floor_div(F.col("_h") * 2 + F.col("_n"), F.col("_n") * 2))
    return agg.select("company", hundredths_to_decimal(mean).alias("global_avg_rating"))


def most_common_year(avg: DataFrame) -> DataFrame:
    """``company, year``: the year with most summary rows; ties go to the
    earliest year, and the NULL year (counting 0) wins only when alone."""
    per_year = avg.groupBy("company", "year").agg(F.count("year").alias("_c"))
    best = top_per_group(per_year, ["company"], [F.desc("_c"), F.asc_nulls_last("year")], 1, "_r")
    return best.select("company", "year")


def _carried_by(company: str) -> Column:
    """True on rows whose (non-NULL) title some ``company`` row also has.

    A window per title over the summary: a title has at most one row per
    company and year, so every window is small, and the summary is read
    once instead of being joined with itself."""
    per_title = Window.partitionBy("title")
    has = F.max((F.col("company") == company).cast("int")).over(per_title) == 1
    return F.col("title").isNotNull() & has


def best_exclusives(avg: DataFrame, base: str, other: str, min_rating: float = WELL_RATED) -> DataFrame:
    """``title, avg_rating`` of ``base`` rows rated at least ``min_rating``
    whose title no ``other`` row has; a NULL title never matches, so it stays."""
    rows = avg.where(F.col("company").isin(base, other)).select(
        "company", "title", "avg_rating", _carried_by(other).alias("_shared")
    )
    return rows.where(
        (F.col("company") == base) & (F.col("avg_rating") >= F.lit(min_rating)) & ~F.col("_shared")
    ).select("title", "avg_rating")


def exclusives_by_year(avg: DataFrame, companies=("amazon", "netflix"), min_rating: float = WELL_RATED) -> DataFrame:
    """Per company and year: exclusive summary rows, and how many of them are
    well rated."""
    a, b = companies
    rows = avg.where(F.col("company").isin(a, b)).select(
        "company", "year", "avg_rating", _carried_by(a).alias("_in_a"), _carried_by(b).alias("_in_b")
    )
    exclusive = F.when(F.col("company") == a, ~F.col("_in_b")).otherwise(~F.col("_in_a"))
    return (
        rows.where(exclusive)
        .groupBy("company", "year")
        .agg(
            F.count(F.lit(1)).alias("exclusive"),
            F.count_if(F.col("avg_rating") >= F.lit(min_rating)).alias("well_rated"),
        )
    )


def ratings_by_release_decade(avg: DataFrame) -> DataFrame:
    """Per company and release decade: summary rows and mean of title means."""
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return avg.groupBy("company", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n_titles"), F.avg(F.col("avg_rating").cast("double")).alias("mean_avg_rating")
    )


def only_in(a: DataFrame, b: DataFrame, key: str = "title") -> DataFrame:
    """Rows of ``a`` whose ``key`` equals no ``key`` of ``b``, duplicates
    kept; a NULL key never matches, so such rows stay."""
    return a.join(b.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def top_per_group(df: DataFrame, keys: list[str], order: list, k: int = 1, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` under ``order`` (column
    expressions), with their ``rank``. A rank filter after ``row_number`` is
    planned as a per-partition group limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
