"""Readers over raw files written by the test, and table loading modes."""

import gzip
import os

from reelscope.session import run_folder
from reelscope.sources import reviews, tables, title_list
from tests.conftest import lines_df


def _local(spark, name):
    path = run_folder(spark, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(local, exist_ok=True)
    return local


def test_title_files_parse_like_the_table(spark):
    lines = ["1,2004,Harbor Lights", "4,NULL,North, South: Season 1", "", "x9,1999,Broken Id", "7,2001,"]
    folder = _local(spark, "test_titles")
    with open(f"{folder}/movie_titles.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(map(tuple, title_list.read_title_files(spark, folder).collect()), key=repr)
    want = sorted(map(tuple, title_list.title_list(lines_df(spark, {"t": lines})).collect()), key=repr)
    assert got == want
    assert (4, None, "North") in got and (None, 1999, "Broken Id") in got and (7, 2001, None) in got


def test_review_tsv_plain_and_gzip(spark):
    folder = _local(spark, "test_reviews")
    header = "\t".join(["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
                        "product_category", "star_rating", "helpful_votes", "total_votes", "vine",
                        "verified_purchase", "review_headline", "review_body", "review_date"])
    # Made-up review rows; the second title opens a quote that never closes.
    row1 = "\t".join(["US", "1", "R1", "B1", "9", "Night Ferry (2004)", "Video", "5", "0", "0", "N", "Y", "h", "b", "2005-01-01"])
    row2 = "\t".join(["US", "2", "R2", "B2", "9", '"Paper Kite', "Video", " 4", "1", "2", "N", "N", "h", "b", "2005-01-02"])
    with open(f"{folder}/a.tsv", "w") as fh:
        fh.write(header + "\n" + row1 + "\n")
    with gzip.open(f"{folder}/b.tsv.gz", "wt") as fh:
        fh.write(header + "\n" + row2 + "\n")
    rows = reviews.review_ratings(reviews.read_review_files(spark, folder)).collect()
    assert sorted((r.title, r.rating, r.year) for r in rows) == [('"Paper Kite', 4, None), ("Night Ferry (2004)", 5, 2004)]


def test_load_table_modes(spark):
    tables.ensure_database(spark, "market_test")
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    tables.load_table(spark, df, "market_test.t")
    tables.load_table(spark, df, "market_test.t", mode="append")
    assert spark.table("market_test.t").count() == 2
    tables.load_table(spark, df, "market_test.t")
    assert spark.table("market_test.t").count() == 1


def test_dump_text_with_crlf_and_blank_lines(spark):
    from reelscope.sources import rating_dump

    # Made-up dump text with CRLF line ends, a blank line and a block that
    # continues into the second file.
    folder = _local(spark, "test_dump_text")
    files = {"a.txt": ["1:", "101,5,2005-01-02", "", "2:", "102,4,2005-01-03"], "b.txt": ["103,3,2005-01-04", "3:", "104,x,2005-01-05"]}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    parsed = rating_dump.parse_dump_text(spark, folder)
    got = sorted((r.movie_id, r.user_id, r.rating, r.rating_date) for r in rating_dump.ratings_of(parsed).collect())
    table = rating_dump.block_ratings(lines_df(spark, files))
    want = sorted((r.movie_id, r.user_id, r.rating, r.rating_date) for r in table.collect())
    assert got == want == [(1, 101, 5, "2005-01-02"), (2, 102, 4, "2005-01-03"), (2, 103, 3, "2005-01-04")]
    reasons = sorted((r.line_no, r.reason) for r in rating_dump.rejected_of(parsed).collect())
    assert reasons == [(3, "bad_rating"), (3, "blank")]
