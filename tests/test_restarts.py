"""Restarts, retries and late files on small made-up deliveries."""

from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelscope.operators.components import connected_components
from reelscope.operators.insights import _thousandths_share
from reelscope.session import run_folder
from reelscope.sources import tables
from reelscope.streaming import deliveries, restartable, views
from reelscope.streaming.merge import FilmTable
from tests import fixture_data as fx
from tests.conftest import lines_df

FILES = {"a": ["1:", "10,5,2005-01-01"], "b": ["2:"], "c": ["11,4,2005-01-01"]}
NOTICE = "file_name string, kind string, arrived_at timestamp"


def notice(spark, *names):
    return spark.createDataFrame([(n, "ratings") for n in names], "file_name string, kind string").withColumn(
        "arrived_at", F.lit("2006-01-01").cast("timestamp"))


@pytest.mark.parametrize("order", list(permutations("abc"))[::2])
def test_blocks_are_placed_whichever_file_finished_first(spark, order):
    out = run_folder(spark, "test_restart")
    for n in range(1, 4):
        ratings = restartable.ingest(spark, lines_df(spark, {k: FILES[k] for k in order[:n]}), out)
    assert sorted((r.user_id, r.movie_id) for r in ratings.collect()) == [(10, 1), (11, 2)]


def test_number_of_jobs_does_not_grow_with_the_files(spark):
    out = run_folder(spark, "test_many_files")
    lines = lines_df(spark, {f"f{k:02d}": [f"{k}:"] * (k % 2) + ["10,5,2005-01-01"] for k in range(1, 21)})
    with pytest.raises(restartable.StoppedIngest):
        restartable.ingest(spark, lines, out, files_per_job=1, stop_after_groups=1)
    ratings = restartable.ingest(spark, lines, out)
    assert sorted(r.movie_id for r in ratings.collect()) == sorted(k - 1 + k % 2 for k in range(1, 21))
    assert spark.read.parquet(f"{out}/finished").groupBy("run").count().count() == 2
    assert spark.read.parquet(f"{out}/ratings").where("run = 2").select("part").distinct().count() <= 8


def test_files_added_after_the_start_and_retried_batches(spark):
    dump, titles, reviews = fx.frames(spark)
    there = ["combined_1.txt"]
    out = f"{run_folder(spark, 'test_late_files')}/out"
    ingest = deliveries.DeliveryIngest(
        spark, lambda: dump.where(F.col("file_name").isin(there)), titles, reviews, out, expected_files=dump.select("file_name")
    )
    sink = views.SnapshotSink(f"{out}-daily")
    ingest(notice(spark, "combined_1.txt", "combined_2.txt"), 0)
    views.daily_counts(spark, out, sink, f"{out}-checkpoint")
    before = sum(r.n for r in sink.latest(spark).collect())
    ingest(notice(spark, "combined_1.txt", "combined_2.txt"), 0)
    views.daily_counts(spark, out, sink, f"{out}-checkpoint")
    assert sum(r.n for r in sink.latest(spark).collect()) == before == 4
    there.append("combined_2.txt")
    ingest(notice(spark), 1)
    assert ingest.part("ratings", views.RATINGS_SCHEMA).count() == 8


def test_details_wait_for_expected_files(spark):
    _, titles, reviews = fx.frames(spark)
    there = ["a", "c"]
    out = f"{run_folder(spark, 'test_expected_files')}/out"

    def lines():
        return lines_df(spark, {k: FILES[k] for k in there})

    with pytest.raises(ValueError, match="expected_files"):
        deliveries.DeliveryIngest(spark, lines, titles, reviews, out)
    ingest = deliveries.DeliveryIngest(spark, lines, titles, reviews, out, expected_files=spark.createDataFrame([(k,) for k in "abc"], "file_name string"))
    ingest(notice(spark, "a", "c"), 0)
    assert [r.user_id for r in ingest.part("ratings", views.RATINGS_SCHEMA).collect()] == [10]
    there.append("b")
    ingest(notice(spark, "b"), 1)
    assert sorted((r.user_id, r.movie_id) for r in ingest.part("ratings", views.RATINGS_SCHEMA).collect()) == [(10, 1), (11, 2)]


def test_reviews_and_titles_notified_early(spark):
    dump, titles, reviews = fx.frames(spark)
    there = [False]
    out = f"{run_folder(spark, 'test_early_notices')}/out"
    ingest = deliveries.DeliveryIngest(spark, dump, lambda: titles.where(F.lit(there[0])), lambda: reviews.where(F.lit(there[0])), out)
    names = [(r.file_name, kind) for kind, rows in (("titles", titles), ("reviews", reviews)) for r in rows.select("file_name").distinct().collect()]
    told = spark.createDataFrame(names, "file_name string, kind string").withColumn("arrived_at", F.lit("2006-01-01").cast("timestamp"))
    ingest(told, 0)
    there[0] = True
    ingest(told, 1)
    ingest(told, 2)
    assert ingest.part("reviews", "review_id string, batch_id int").count() == reviews.count()
    assert ingest.part("titles", "movie_id long, batch_id int").count() == titles.where("line != ''").count()


def test_weekly_counts_do_not_depend_on_part_files(spark):
    # One delivery with ratings of many weeks, then another long after.
    days = [f"2005-{1 + k % 9:02d}-15" for k in range(200)]
    counts = []
    for parts in (1, 4):
        out = f"{run_folder(spark, 'test_parts')}/out"
        for n, batch in enumerate((days, ["2005-12-30"])):
            spark.createDataFrame([(1, 1, 5, day, "f", k) for k, day in enumerate(batch)],
                                  "movie_id long, user_id long, rating int, rating_date string, file_name string, line_no long") \
                .repartitionByRange(parts, "rating_date").write.parquet(f"{out}/ratings/batch_id={n}")
        views.weekly_counts_watermarked(spark, out, f"{out}-weekly", f"{out}-checkpoint")
        counts.append(sum(r.n for r in spark.read.parquet(f"{out}-weekly").collect()))
    assert counts == [200, 200]


def test_weekly_watermark_drops_late_rows(spark):
    out = f"{run_folder(spark, 'test_weekly')}/out"
    for n, day in enumerate(["2005-03-01", "2005-09-01", "2001-02-02", "2005-12-20"]):
        spark.createDataFrame([(1, 1, 5, day, "f", n)], "movie_id long, user_id long, rating int, rating_date string, file_name string, line_no long") \
            .coalesce(1).write.parquet(f"{out}/ratings/batch_id={n}")
    views.weekly_counts_watermarked(spark, out, f"{out}-weekly", f"{out}-checkpoint")
    assert [str(r.week_start) for r in spark.read.parquet(f"{out}-weekly").orderBy("week_start").collect()] == ["2005-02-28", "2005-08-29"]


def test_late_rows_of_one_batch_are_dropped_by_delivery(spark):
    out = f"{run_folder(spark, 'test_weekly_deliveries')}/out"
    days = ["2005-03-01", "2005-09-01", "2001-02-02", "2005-12-20"]
    rows = [(1, 1, 5, day, f"f{n}", n, datetime(2006, 1, 1 + n)) for n, day in enumerate(days)]
    spark.createDataFrame(rows, "movie_id long, user_id long, rating int, rating_date string, file_name string, line_no long, entered timestamp") \
        .write.parquet(f"{out}/ratings/batch_id=0")
    views.weekly_counts_watermarked(spark, out, f"{out}-weekly", f"{out}-checkpoint")
    assert [str(r.week_start) for r in spark.read.parquet(f"{out}-weekly").orderBy("week_start").collect()] == ["2005-02-28", "2005-08-29"]


def test_shares_of_large_tables_are_exact(spark):
    df = spark.createDataFrame([(1000, 2000001), (1000, 2000000), (1, 0)], "n long, d long")
    assert [str(r[0]) for r in df.select(_thousandths_share(F.col("n"), F.col("d"))).collect()] == ["0.000", "0.001", "None"]


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(300)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(k, 0) for k in range(301)}


def test_title_lists_have_tables_of_their_own(spark):
    tables.ensure_database(spark, "market_merge_test")
    schema = "movie_id long, year int, title string, file_name string, line_no long"
    one = FilmTable(spark, "market_merge_test.films", "one").merge(spark.createDataFrame([(1, 2000, "A", "t", 1), (2, 2000, "B", "t", 2)], schema))
    assert one.count() == 2
    other = FilmTable(spark, "market_merge_test.films", "other")
    assert other.merge(spark.createDataFrame([(3, 2000, "C", "t", 1)], schema)).count() == 1
    assert [r.title for r in other.merge(spark.createDataFrame([(3, 2001, "Corrected", "t", 1)], schema)).collect()] == ["Corrected"]
