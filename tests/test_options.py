"""Options of the readers, title rules and means that differ from the defaults."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelscope.functions.titles import instalment_key, series_key
from reelscope.operators.summary import mean_decimal
from reelscope.session import run_folder
from reelscope.sources import rating_dump, reviews, title_list
from tests.conftest import lines_df


def test_titles_with_commas_and_accents_come_back_whole(spark):
    folder = run_folder(spark, "test_options").removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/titles.csv", "w", encoding="iso-8859-1") as fh:
        fh.write("1,2004,Été, Hiver: Season 1\n2,1999,Café\n")
    got = title_list.read_title_files(spark, folder, commas="keep", encoding="ISO-8859-1").collect()
    assert sorted(map(tuple, got)) == [(1, 2004, "Été, Hiver: Season 1"), (2, 1999, "Café")]


def test_strict_instalments_and_joined_words(spark):
    titles = ["Rampart two", "Salt: Season ninth", "Salt  Iron", "Salt: Season 2", None]
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select(
        "t", instalment_key("t").alias("loose"), instalment_key("t", strict=True).alias("strict"), series_key("t", to="").alias("joined")
    ).collect()
    found = {r.t: r for r in rows}
    assert found["Rampart two"].loose == "ram 2" and found["Rampart two"].strict == "rampart two"
    assert found["Salt: Season ninth"].strict == "salt 9"
    assert found["Salt: Season 2"].strict == found["Salt: Season 2"].loose == "salt 2"
    assert found["Salt  Iron"].joined == "saltiron"
    assert found[None].strict is None


def test_means_cut_off_or_rounded(spark):
    row = spark.range(1).select(
        mean_decimal(F.lit(11), F.lit(3)).alias("up"), mean_decimal(F.lit(11), F.lit(3), "down").alias("down")
    ).first()
    assert (row.up, row.down) == (Decimal("3.67"), Decimal("3.66"))


def test_malformed_dump_lines_can_end_the_job(spark):
    # Made-up dump lines; the last one has no readable rating.
    good = ["1:", "101,5,2005-01-02", ""]
    assert rating_dump.block_ratings(lines_df(spark, {"a": good}), on_error="fail").count() == 1
    with pytest.raises(Exception, match="bad_rating in a line"):
        rating_dump.block_ratings(lines_df(spark, {"a": [*good, "102,x,2005-01-02"]}), on_error="fail").collect()


def test_review_columns_in_another_order_are_refused(spark):
    folder = run_folder(spark, "test_options").removeprefix("file:")
    os.makedirs(folder)
    names = reviews.schemas.REVIEW_COLUMNS
    with open(f"{folder}/a.tsv", "w") as fh:
        fh.write("\t".join(reversed(names)) + "\n" + "\t".join("x" for _ in names) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        reviews.read_review_files(spark, folder).collect()
