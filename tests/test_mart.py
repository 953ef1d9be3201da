import datetime

import pytest

from reelscope.operators import activity, history, mart
from reelscope.plans import ingest
from tests.conftest import lines_df

DAY = datetime.date(2005, 3, 1)
RATED = "company string, rater string, title string, year int, rated_on date, rating int"


def test_star_keeps_every_fact_and_finds_broken_keys(spark):
    rows = [("a", None, None, None, None, 4), ("a", "", "", 1999, DAY, None), ("a", "", "", 1999, DAY, None), ("b", "x", "", None, DAY, 2)]
    star = mart.star_tables(spark.createDataFrame(rows, RATED))
    mart.check_star(star)
    assert sorted(map(repr, mart.joined_star(star).collect())) == sorted(map(repr, spark.createDataFrame(rows, RATED).collect()))
    with pytest.raises(ValueError, match="several rows of titles"):
        mart.check_star(star | {"titles": star["titles"].union(star["titles"])})
    with pytest.raises(ValueError, match="without a row in days"):
        mart.check_star(star | {"days": star["days"].where("rated_on is not null")})


def test_cube_of_nothing_and_of_one_rater_in_two_years(spark):
    assert mart.rating_cube(spark.createDataFrame([], RATED)).count() == 0
    rows = [("a", "x", "t", 1999, DAY, 4), ("a", "x", "t", 1999, DAY.replace(year=2004), 1), ("a", "y", "t", None, None, None)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in mart.rating_cube(spark.createDataFrame(rows, RATED)).collect()}
    assert got["all", "all", "all"] == (2, 1, 2.5)
    assert got["a", "1990", "2004"] == (1, 1, 1.0)
    assert len(got) == 12


def test_later_ratings_change_no_earlier_features(spark):
    rows = [(1, 1, "2005-01-01", 5), (1, 1, "2005-01-01", 5), (2, 1, "2005-01-04", 2), (1, 2, "2005-01-04", 3), (1, 2, "2005-13-01", 3)]

    def features(rows):
        rated = activity.dated_distinct(spark.createDataFrame(rows, "movie_id long, user_id long, rating_date string, rating int"))
        return {tuple(r)[:2]: tuple(r)[4:] for r in activity.features_before(rated).collect()}

    got = features(rows)
    assert got == {(1, 1): (0, None, 0, None, None), (2, 1): (1, 5.0, 0, None, 3), (1, 2): (0, None, 1, 5.0, None)}
    later = features(rows + [(3, 1, "2005-01-04", 1), (2, 2, "2005-02-01", 1)])
    assert {k: later[k] for k in got} == got


def test_versions_of_a_review(spark):
    at = [datetime.datetime(2006, 1, d) for d in (1, 2, 3)]
    arrivals = spark.createDataFrame([("b", "reviews", at[0]), ("c", "reviews", at[1]), ("d", "reviews", at[2])],
                                     "file_name string, kind string, arrived_at timestamp")
    # File a was never logged, c repeats b, and d goes back to the text of a.
    reviews = spark.createDataFrame([("a", "r", "old"), ("b", "r", None), ("c", "r", None), ("d", "r", "old")],
                                    "file_name string, review_id string, review_body string")
    got = history.review_versions(reviews, arrivals).orderBy("version").collect()
    assert [tuple(r) for r in got] == [("r", 1, None, at[0], "old"), ("r", 2, at[0], at[2], None), ("r", 3, at[2], None, "old")]


def test_second_run_replaces_the_first(spark, tmp_path):
    for k, line in enumerate(["1,4,2005-01-01", "2,3,2005-01-02", "no rating"]):
        folder = f"{tmp_path}/{k}"
        lines_df(spark, {"f": ["7:", line]}).write.parquet(f"{folder}/rating_lines.parquet")
        rows = ingest.read_block_ratings(spark, folder).collect()
        assert [r.user_id for r in rows] == [[1], [2], []][k]
        assert spark.table(f"{ingest.DATABASE}.block_ratings").count() == len(rows)
    assert spark.table(f"{ingest.DATABASE}.rejected_lines").count() == 1


def test_files_are_evenly_filled(spark, data_root):
    rows = ingest.even_rating_files(spark, f"{data_root}/sf0.001", files=4).collect()
    total = sum(r.n_rows for r in rows)
    assert total == ingest.unify_ratings(spark, f"{data_root}/sf0.001").count()
    assert [r.file_no for r in rows] == [1, 2, 3, 4]
    assert all(abs(r.n_rows - total / 4) <= total / 400 + 100 for r in rows)
