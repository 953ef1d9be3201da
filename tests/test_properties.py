"""Properties: title rules agree across engines on random titles; year filling
never changes a known year; exclusives share no title with the other side."""

import random

import duckdb
from pyspark.sql import functions as F

from reelscope.functions.titles import instalment_key, instalment_number, release_year, series_key
from reelscope.operators import insights
from reelscope.plans import inputs, sql_base

TOKENS = [
    "Season", "season", "SEASONS", "Part", "part", "Series", "Vol.", "Volume", "vol", "Volumes", "one", "Two",
    "fourteen", "Fourteenth", "nineth", "ninth", "twentieth", "1", "2", "02", "10", "123", "(1999)", "(12)",
    "(2004)", "[VHS]", "[Blu-ray]", "|", "-", ":", "&", ",", ".", "Café", "naïve", "Sunset", "Set", "Edition",
    "the", "The", "Complete", "Night", "Ferry", "Revolution", "DVD", "Collection", "movie", "  ", " ", "_",
]


def _random_titles(n, seed):
    rng = random.Random(seed)
    titles = []
    for _ in range(n):
        parts = [rng.choice(TOKENS) for _ in range(rng.randint(1, 7))]
        sep = [rng.choice([" ", " ", " ", "", "  "]) for _ in parts]
        titles.append("".join(p + s for p, s in zip(parts, sep)))
    return titles


def test_title_rules_agree_with_sql_on_random_titles(spark):
    titles = _random_titles(600, 13) + [None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = {
        (r.t, r.i, r.s, r.n, r.y)
        for r in df.select(
            "t", instalment_key("t").alias("i"), series_key("t").alias("s"),
            instalment_number("t").alias("n"), release_year("t").alias("y"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("CREATE TABLE raw (t VARCHAR)")
    con.executemany("INSERT INTO raw VALUES (?)", [(t,) for t in titles])
    want = set(con.sql(
        f"SELECT t, {sql_base.instalment_key('t')}, {sql_base.series_key('t')}, "
        f"{sql_base.instalment_number('t')}, {sql_base.release_year('t')} FROM raw"
    ).fetchall())
    assert got == want, sorted(got ^ want, key=repr)[:6]
    for _, i, s, _, _ in got:
        for key in (i, s):
            assert key is None or (key == key.strip() and "  " not in key)


def test_known_years_never_change_and_rows_are_kept(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    unified = inputs.unified(spark, sf_dir)
    unfilled = inputs.totals(spark, sf_dir)
    assert unified.count() == unfilled.agg(F.sum("_rows")).first()[0]
    known = unfilled.where(F.col("year").isNotNull()).groupBy("company", "key", "year").agg(F.sum("_rows").alias("n"))
    after = unified.groupBy("company", F.col("title").alias("key"), "year").agg(F.count(F.lit(1)).alias("m"))
    joined = known.join(after, ["company", "key", "year"], "left")
    assert joined.where(F.col("m").isNull() | (F.col("m") < F.col("n"))).count() == 0


def test_exclusives_share_no_title(spark, data_root):
    avg = inputs.avg_ratings(spark, f"{data_root}/sf0.01")
    for base, other in (("amazon", "netflix"), ("netflix", "amazon")):
        ex = insights.best_exclusives(avg, base, other).where(F.col("title").isNotNull())
        theirs = avg.where(F.col("company") == other).select("title")
        assert ex.join(theirs, "title").count() == 0
        assert ex.where(F.col("avg_rating") < 4).count() == 0
