"""A small market made up for the tests: a rating dump that starts with an
orphan detail and continues a block across files, a title list with a
comma-cut title, and reviews with a bad rating and a non-year parenthesis.
Expected values were derived by hand from the rules."""

from decimal import Decimal

DUMP = {
    "combined_1.txt": [
        "900,5,2005-01-01",
        "1:",
        "101,5,2005-01-02",
        "102,4,2005-01-03",
        "2:",
        "101,3,2004-06-01",
        "12:",
        "103,5,2005-02-01",
    ],
    "combined_2.txt": [
        "104,4,2005-02-02",
        "105,4,2005-02-03",
        "3:",
        "4:",
        "101,4,2003-03-03",
        "99:",
        "106,2,2005-05-05",
    ],
}

TITLES = [
    "1,2004,Harbor Lights",
    "2,1999,Harbor Lights",
    "3,2001,Unrated Film",
    "4,NULL,North, South: Season 1",
    "12,2004,Salt & Iron: Season 2",
]

REVIEWS = [
    ("Harbor Lights [VHS]", "4"),
    ("Harbor Lights (2004)", "5"),
    ("Night Ferry (2004)", "4"),
    ("Night Ferry", "4"),
    ("Paper Kite (12)", "2"),
    ("Paper Kite", "n/a"),
]

D = Decimal
AVG = {
    ("amazon", "harbor lights", 1999): D("4.00"),
    ("amazon", "harbor lights", 2004): D("5.00"),
    ("amazon", "night ferry", 2004): D("4.00"),
    ("amazon", "paper kite", None): D("2.00"),
    ("netflix", "harbor lights", 1999): D("3.00"),
    ("netflix", "harbor lights", 2004): D("4.50"),
    ("netflix", "north", None): D("4.00"),
    ("netflix", "salt iron 2", 2004): D("4.33"),
    ("netflix", None, None): D("2.00"),
}


def frames(spark):
    from tests.conftest import lines_df

    dump = lines_df(spark, DUMP)
    titles = lines_df(spark, {"titles.csv": TITLES})
    cols = ["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
            "product_category", "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
            "review_headline", "review_body", "review_date"]
    rows = []
    for i, (t, s) in enumerate(REVIEWS):
        rows.append(("r.tsv" if i < 3 else "r.tsv.gz", "US", str(i), f"R{i}", "B1", "1", t, "Video", s,
                     "0", "0", "N", "Y", "h", "b", "2005-01-01"))
    reviews = spark.createDataFrame(rows, "file_name string, " + ", ".join(f"{c} string" for c in cols))
    return dump, titles, reviews
