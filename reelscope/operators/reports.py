"""Reports over ratings, reviews, the title list and deliveries.

Reports that need only counts per title work on the per-title partial sums
of :func:`reelscope.operators.summary.provider_totals` (columns ``company,
key, year, _s, _n, _rows``), which are catalogue-sized, instead of the
per-rating rows. Per-film and per-user reports aggregate the ratings directly
with map-side partial aggregation, so hot films and users do not pile up in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numbers import calendar_date, lenient_int
from reelscope.functions.titles import STORED_TITLE_WIDTH, instalment_number, series_key, stored_title
from reelscope.operators.joins import broadcast_if_small
from reelscope.sources.reviews import star_rating


# ---------------------------------------------------------------- ratings


def film_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: ratings, distinct raters, mean, span of valid dates and the
    number of impossible or missing dates."""
    d = calendar_date(F.col("rating_date"))
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_if(d.isNull()).alias("bad_dates"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per rater: ratings, distinct films, mean and span of valid dates."""
    d = calendar_date(F.col("rating_date"))
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_films"),
        F.avg("rating").alias("mean_rating"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


def latest_user_ratings(ratings_with_position: DataFrame) -> DataFrame:
    """One rating per (film, user): the one with the latest valid date
    (impossible or missing dates rank lowest), ties to the latest position
    ``(file_name, line_no)``; ``n_copies`` counts the pair's rows.

    A plain aggregation: the winner is the maximum of an ordered struct, so
    no window sorts the ratings."""
    order = F.struct(
        calendar_date(F.col("rating_date")).alias("d"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("rating"),
        F.col("rating_date"),
    )
    best = ratings_with_position.groupBy("movie_id", "user_id").agg(
        F.max(order).alias("_best"), F.count(F.lit(1)).alias("n_copies")
    )
    return best.select(
        "movie_id", "user_id", F.col("_best.rating").alias("rating"),
        F.col("_best.rating_date").alias("rating_date"), "n_copies",
    )


def unmatched_film_ids(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated film ids with no title line: rating rows and distinct raters."""
    listed = titles.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    per_film = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users")
    )
    return per_film.join(broadcast_if_small(listed), "movie_id", "left_anti")


def unrated_films(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Listed film ids without a valid rating, with their title-line count."""
    per_id = titles.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("title_lines")
    )
    rated = ratings.select("movie_id").distinct()
    return per_id.join(rated, "movie_id", "left_anti")


def conflicting_title_lines(titles: DataFrame) -> DataFrame:
    """Film ids described by two or more distinct (year, title) pairs."""
    return (
        titles.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct(F.struct("year", "title")).alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
    )


def latest_title_lines(titles_with_position: DataFrame) -> DataFrame:
    """One row per listed film id: year and title of its last line in
    ``(file_name, line_no)`` order, and the number of its lines."""
    order = F.struct("file_name", "line_no", "year", "title")
    best = (
        titles_with_position.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.max(order).alias("_last"), F.count(F.lit(1)).alias("n_lines"))
    )
    return best.select("movie_id", "_last.year", "_last.title", "n_lines")


def rating_histogram(ratings: DataFrame, titles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per company and rating value: rows of the unified ratings and their
    share of the company's rated rows.

    Dump rows count once per matching title line (a film listed twice counts
    twice, as in the unified rows), computed from per-film counts."""
    lines_per_film = titles.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_mult")
    )
    per_film = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_c"))
    dump = (
        per_film.join(lines_per_film, "movie_id", "left")
        .groupBy("rating")
        .agg(F.sum(F.col("_c") * F.coalesce("_mult", F.lit(1))).alias("n"))
        .select(F.lit("netflix").alias("company"), "rating", "n")
    )
    rev = (
        reviews.where(F.col("rating").isNotNull())
        .groupBy("company", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = dump.unionByName(rev)
    total = Window.partitionBy("company")
    return counts.select(
        "company", "rating", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.sum("n").over(total)).alias("share"),
    )


def monthly_rating_volume(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ratings and reviews per provider and calendar month, with mean rating."""
    dump = ratings.select(
        F.lit("netflix").alias("company"), calendar_date(F.col("rating_date")).alias("_d"), "rating"
    )
    rev = reviews.select(
        F.lit("amazon").alias("company"), calendar_date(F.col("review_date")).alias("_d"),
        star_rating().alias("rating"),
    ).where(F.col("rating").isNotNull())
    rows = dump.unionByName(rev).where(F.col("_d").isNotNull())
    return rows.groupBy("company", F.trunc("_d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


# ---------------------------------------------------------------- reviews


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Earliest delivery time per file."""
    return arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))


def latest_reviews(reviews: DataFrame, arrivals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review id: the version from the file with the latest first
    arrival; ties, and files never logged, go to the greatest file name (a
    file never logged ranks before any logged one)."""
    columns = columns or reviews.columns
    firsts = broadcast_if_small(first_arrivals(arrivals))
    payload = [c for c in columns if c != "review_id"]
    order = F.struct(F.col("first_arrival"), F.col("file_name").alias("_f"), F.struct(*payload).alias("_row"))
    best = (
        reviews.join(firsts, "file_name", "left")
        .groupBy("review_id")
        .agg(F.max(order).alias("_best"))
    )
    return best.select(*[F.col("review_id") if c == "review_id" else F.col(f"_best._row.{c}") for c in columns])


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once: copies, files, and distinct
    versions ignoring the file name. Only repeated ids are examined in full."""
    repeated = reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    content = [c for c in reviews.columns if c != "file_name"]
    rows = reviews.join(repeated, "review_id", "left_semi")
    stats = rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct(F.struct(*content)).alias("versions"),
    )
    return stats


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows without a title or a readable rating, with a reason."""
    reason = F.when(F.col("product_title").isNull(), F.lit("no_title")).when(
        star_rating().isNull(), F.lit("bad_rating")
    )
    return reviews.select(
        "file_name", "review_id", "product_title", "star_rating", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def _votes(col: str):
    return F.coalesce(lenient_int(F.col(col), "bigint"), F.lit(0))


def review_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, helpful and total votes, helpful share."""
    rated = reviews.select(star_rating().alias("rating"), _votes("helpful_votes").alias("_h"),
                           _votes("total_votes").alias("_t")).where(F.col("rating").isNotNull())
    agg = rated.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("_h").alias("helpful"), F.sum("_t").alias("total")
    )
    return agg.withColumn("helpful_share", F.when(F.col("total") != 0, F.col("helpful") / F.col("total")))


def verified_purchase_ratings(reviews: DataFrame) -> DataFrame:
    """Mean star rating per product category and verified-purchase flag."""
    r = star_rating()
    return reviews.groupBy("product_category", "verified_purchase").agg(
        F.count(F.lit(1)).alias("n"), F.count(r).alias("n_rated"), F.avg(r).alias("mean_rating")
    )


def reviewer_activity(latest: DataFrame) -> DataFrame:
    """Per reviewer over de-duplicated reviews: reviews, distinct products,
    mean star rating and span of valid review dates."""
    d = calendar_date(F.col("review_date"))
    return latest.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("product_id").alias("n_products"),
        F.avg(star_rating()).alias("mean_rating"),
        F.min(d).alias("first_review"),
        F.max(d).alias("last_review"),
    )


def delivery_audit(arrivals: DataFrame) -> DataFrame:
    """Per delivered file: kind, deliveries, first and last arrival, and
    whether a file of the same kind with a smaller name arrived later."""
    per_file = arrivals.groupBy("file_name").agg(
        F.min("kind").alias("kind"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    earlier = Window.partitionBy("kind").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.max("first_arrival").over(earlier)
    return per_file.select(
        "file_name", "kind", "deliveries", "first_arrival", "last_arrival",
        F.coalesce(latest_before > F.col("first_arrival"), F.lit(False)).alias("out_of_order"),
    )


# ---------------------------------------------------------------- keys


def year_conflicts(totals: DataFrame) -> DataFrame:
    """Keys whose known years differ; ``cross_company`` when the companies
    holding years do not all hold the same set."""
    known = totals.where(F.col("key").isNotNull() & F.col("year").isNotNull()).select("key", "company", "year").distinct()
    per_company = known.groupBy("key", "company").agg(F.array_sort(F.collect_set("year")).alias("_years"))
    sets = per_company.groupBy("key").agg(F.countDistinct("_years").alias("_sets"))
    stats = known.groupBy("key").agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.countDistinct("year").alias("n_years"),
    ).where(F.col("n_years") >= 2)
    return stats.join(sets, "key").select(
        "key", "min_year", "max_year", "n_years", (F.col("_sets") > 1).alias("cross_company")
    )


def title_match_report(totals: DataFrame, a: str = "amazon", b: str = "netflix") -> DataFrame:
    """Per key: each provider's rated rows and mean, and whether both carry it."""
    def part(c):
        return [
            F.sum(F.when(F.col("company") == c, F.col("_n")).otherwise(0)).alias(f"n_{c}"),
            F.sum(F.when(F.col("company") == c, F.col("_s"))).alias(f"_s_{c}"),
            F.max(F.col("company") == c).alias(f"_has_{c}"),
        ]
    agg = totals.groupBy(F.col("key").alias("title")).agg(*part(a), *part(b))
    def mean(c):
        return F.when(F.col(f"n_{c}") > 0, F.col(f"_s_{c}") / F.col(f"n_{c}")).alias(f"mean_{c}")
    return agg.select(
        "title", F.col(f"n_{a}").cast("bigint").alias(f"n_{a}"), mean(a),
        F.col(f"n_{b}").cast("bigint").alias(f"n_{b}"), mean(b),
        (F.col(f"_has_{a}") & F.col(f"_has_{b}")).alias("in_both"),
    )


def shared_title_rating_gap(totals: DataFrame, a: str = "amazon", b: str = "netflix") -> DataFrame:
    """Titles rated by both providers: each mean, the gap and the counts."""
    report = title_match_report(totals.where(F.col("key").isNotNull()), a, b)
    both = report.where((F.col(f"n_{a}") > 0) & (F.col(f"n_{b}") > 0))
    return both.select(
        "title", f"mean_{a}", f"mean_{b}", (F.col(f"mean_{a}") - F.col(f"mean_{b}")).alias("gap"),
        f"n_{a}", f"n_{b}",
    )


def top_titles_by_volume(totals: DataFrame, k: int = 10, width: int | None = STORED_TITLE_WIDTH) -> DataFrame:
    """Per company, the ``k`` stored titles with most rated rows (ties to the
    smaller title). The rank filter is planned as a per-partition group limit
    before the shuffle."""
    per_title = (
        totals.where(F.col("key").isNotNull())
        .groupBy("company", stored_title(F.col("key"), width).alias("title"))
        .agg(F.sum("_n").cast("bigint").alias("n"))
    )
    w = Window.partitionBy("company").orderBy(F.desc("n"), F.asc("title"))
    return (
        per_title.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("company", F.col("rank").cast("int").alias("rank"), "title", "n")
    )


def year_imputation_report(totals: DataFrame) -> DataFrame:
    """Per key: rows, rows with a year, rows filled, rows left without, and
    the fill year."""
    agg = totals.groupBy("key").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(F.col("year").isNotNull(), F.col("_rows")).otherwise(0)).alias("known"),
        F.min("year").alias("fill_year"),
    )
    missing = F.col("rows") - F.col("known")
    return agg.select(
        "key", F.col("rows").cast("bigint").alias("rows"), F.col("known").cast("bigint").alias("known"),
        F.when(F.col("fill_year").isNotNull(), missing).otherwise(0).cast("bigint").alias("filled"),
        F.when(F.col("fill_year").isNull(), missing).otherwise(0).cast("bigint").alias("still_missing"),
        "fill_year",
    )


def width_cut_collisions(totals: DataFrame, width: int = STORED_TITLE_WIDTH) -> DataFrame:
    """Stored titles shared by two or more distinct keys after the cut."""
    keys = totals.where(F.col("key").isNotNull()).select("company", "key").distinct()
    keys = keys.withColumn("stored", F.substring("key", 1, width))
    return (
        keys.groupBy("stored")
        .agg(F.countDistinct("key").alias("n_keys"), F.countDistinct("company").alias("companies"))
        .where(F.col("n_keys") >= 2)
    )


def company_summary(filled_totals: DataFrame, avg: DataFrame) -> DataFrame:
    """One row per provider: rows, rated rows, mean rating, rows with a year
    after filling, summary rows and the mean of title means."""
    rows = filled_totals.groupBy("company").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_n").cast("bigint").alias("n_rated"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
        F.sum(F.when(F.col("year").isNotNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("with_year"),
    )
    summ = avg.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_summary_rows"),
        F.avg(F.col("avg_rating").cast("double")).alias("mean_of_means"),
    )
    return rows.join(summ, "company", "full")


def late_ratings(parsed: DataFrame, years: int = 2, share: float = 0.1) -> DataFrame:
    """Valid ratings dated at least ``years`` calendar years before their
    block's ``share``-quantile rating year: back-dated or late-delivered
    rows worth checking (a few percent of late rows cannot move the
    quantile). The quantile year is exact and computed from counts per
    (block, year), a handful of rows per block, so a hot film's blocks cost
    no more than others."""
    rows = parsed.where(~F.col("is_header") & F.col("reason").isNull()).select(
        "movie_id", "block_no", "user_id", "rating", "rating_date",
        F.year(calendar_date(F.col("rating_date"))).alias("_y"),
    )
    per_year = rows.where(F.col("_y").isNotNull()).groupBy("block_no", "_y").agg(F.count(F.lit(1)).alias("_n"))
    block = Window.partitionBy("block_no")
    upto = block.orderBy("_y").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_year.select(
        "block_no", "_y", (F.sum("_n").over(upto) >= F.sum("_n").over(block) * share).alias("_reached")
    )
    quantile = cumulative.groupBy("block_no").agg(F.min(F.when(F.col("_reached"), F.col("_y"))).alias("_q"))
    return (
        rows.join(quantile, "block_no")
        .where(F.col("_y") <= F.col("_q") - years)
        .select(
            "movie_id", "block_no", "user_id", "rating", "rating_date",
            (F.col("_q") - F.col("_y")).alias("years_early"),
        )
    )


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, mean body length in words, and the share of
    bodies holding an HTML line break."""
    words = F.size(F.split(F.trim(F.coalesce("review_body", F.lit(""))), r"\s+"))
    body_words = F.when(F.trim(F.coalesce("review_body", F.lit(""))) == "", 0).otherwise(words)
    rated = reviews.select(
        star_rating().alias("rating"), body_words.alias("_w"),
        F.coalesce(F.col("review_body").contains("<br />"), F.lit(False)).cast("int").alias("_br"),
    ).where(F.col("rating").isNotNull())
    return rated.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("_w").alias("mean_words"), F.avg("_br").alias("share_with_breaks")
    )


def instalment_trend(title_totals: DataFrame) -> DataFrame:
    """Per series and instalment: ratings, their mean, and its change against the next lower
    instalment there is (NULL for the lowest). ``title_totals`` has partial sums ``_s, _n`` per
    raw ``title``; titles without a series or an instalment are left out.

    Sums per title come first, so title rules and the window see no single rating."""
    instalments = (
        title_totals.select(series_key("title").alias("series"), instalment_number("title").try_cast("bigint").alias("instalment"), "_s", "_n")
        .where("series != '' and instalment is not null").groupBy("series", "instalment").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("n"))
        .where("n > 0").select("series", "instalment", "n", (F.col("_s") / F.col("n")).alias("mean_rating"))
    )
    earlier = F.lag("mean_rating").over(Window.partitionBy("series").orderBy("instalment"))
    return instalments.withColumn("change", F.col("mean_rating") - earlier)
