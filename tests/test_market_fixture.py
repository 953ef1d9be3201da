from decimal import Decimal

from reelscope.operators import conform, insights, summary
from reelscope.sources import rating_dump, reviews, title_list
from tests import fixture_data as fx


def _avg(spark, via_totals):
    dump, titles_raw, rev = fx.frames(spark)
    ratings = rating_dump.block_ratings(dump, chunk_lines=3)
    titles = title_list.title_list(titles_raw)
    revs = reviews.review_ratings(rev)
    if via_totals:
        return summary.average_ratings_from_totals(summary.provider_totals(ratings, titles, revs))
    return summary.average_ratings(conform.unify_providers(ratings, titles, revs))


def test_block_ratings(spark):
    dump, _, _ = fx.frames(spark)
    got = rating_dump.block_ratings(dump, chunk_lines=2).collect()
    assert len(got) == 8
    assert sorted((r.movie_id, r.user_id) for r in got) == [
        (1, 101), (1, 102), (2, 101), (4, 101), (12, 103), (12, 104), (12, 105), (99, 106)
    ]
    rejected = rating_dump.rejected_lines(dump, chunk_lines=2).collect()
    assert [(r.line, r.reason) for r in rejected] == [("900,5,2005-01-01", "orphan")]


def test_unify_keeps_rows(spark):
    dump, titles_raw, rev = fx.frames(spark)
    ratings = rating_dump.block_ratings(dump)
    unified = conform.unify_providers(ratings, title_list.title_list(titles_raw), reviews.review_ratings(rev))
    assert unified.count() == 14
    full = conform.catalog_ratings(ratings, title_list.title_list(titles_raw), how="full").collect()
    assert len(full) == 9 and [r.title for r in full if r.rating is None] == ["Unrated Film"]


def test_average_ratings_both_ways(spark):
    for via_totals in (False, True):
        got = {(r.company, r.title, r.year): r.avg_rating for r in _avg(spark, via_totals).collect()}
        assert got == fx.AVG


def test_six_questions(spark):
    avg = _avg(spark, True)
    assert {(r.company, r.n_titles) for r in insights.catalog_size(avg).collect()} == {("amazon", 4), ("netflix", 4)}
    assert insights.catalog_overlap(avg).collect()[0][0] == Decimal("1.000")
    assert insights.catalog_overlap_distinct(avg).collect()[0][0] == Decimal("0.333")
    assert {(r.company, r.global_avg_rating) for r in insights.global_average(avg).collect()} == {
        ("amazon", Decimal("3.75")), ("netflix", Decimal("3.57"))
    }
    assert {(r.company, r.year) for r in insights.most_common_year(avg).collect()} == {
        ("amazon", 2004), ("netflix", 2004)
    }
    q5 = insights.best_exclusives(avg, "amazon", "netflix").collect()
    assert [(r.title, r.avg_rating) for r in q5] == [("night ferry", Decimal("4.00"))]
    q6 = sorted((r.title, r.avg_rating) for r in insights.best_exclusives(avg, "netflix", "amazon").collect())
    assert q6 == [("north", Decimal("4.00")), ("salt iron 2", Decimal("4.33"))]


def test_only_in_and_top_per_group(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2), (None, 3), ("y", 4)], "title string, v int")
    b = spark.createDataFrame([("y",), (None,)], "title string")
    assert sorted(((r.title, r.v) for r in insights.only_in(a, b).collect()), key=repr) == sorted([("x", 1), (None, 3)], key=repr)
    from pyspark.sql import functions as F
    top = insights.top_per_group(a.fillna("z"), ["title"], [F.desc("v")], 1).collect()
    assert sorted((r.title, r.v) for r in top) == [("x", 1), ("y", 4), ("z", 3)]


def test_create_table_keeps_existing(spark):
    from reelscope import schemas
    from reelscope.sources import tables
    tables.ensure_database(spark, "market_fixture")
    t = tables.create_table(spark, "market_fixture.avg_ratings", schemas.AVG_RATINGS)
    assert t.count() == 0 and t.schema == schemas.AVG_RATINGS
    tables.load_table(spark, spark.createDataFrame([(None, 1999, "a", "b")], schemas.AVG_RATINGS),
                      "market_fixture.avg_ratings", mode="append")
    assert tables.create_table(spark, "market_fixture.avg_ratings", schemas.AVG_RATINGS).count() == 1


def test_film_table_merge_is_idempotent(spark):
    from tests.conftest import lines_df
    from reelscope.sources import tables, title_list
    from reelscope.streaming.merge import FilmTable

    tables.ensure_database(spark, "market_merge_test")
    films = FilmTable(spark, "market_merge_test.films")
    a = title_list.title_list(lines_df(spark, {"a.csv": ["1,1999,Old", "2,2000,Two"]}), with_position=True)
    b = title_list.title_list(lines_df(spark, {"b.csv": ["1,2004,New", "x,1,Bad"]}), with_position=True)
    films.merge(a)
    films.merge(b)
    once = sorted(map(tuple, spark.table("market_merge_test.films").collect()))
    films.merge(b)
    films.merge(a)
    again = sorted(map(tuple, spark.table("market_merge_test.films").collect()))
    assert once == again == [(1, 2004, "New", 2), (2, 2000, "Two", 1)]
