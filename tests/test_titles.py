from pyspark.sql import functions as F

from reelscope.functions.titles import instalment_key, instalment_number, release_year, series_key

# (raw title, instalment key, series key); each row pins one rule of the keys.
CASES = [
    ("Harbor Lights", "harbor lights", "harbor lights"),
    ("Harbor Lights (1999) [VHS]", "harbor lights", "harbor lights"),
    ("Salt & Iron: Season 14", "salt iron 14", "salt iron"),
    ("Salt & Iron - The Complete Second Season", "salt iron the complete 2", "salt iron"),
    ("Night Ferry, Part Two", "night ferry 2", "night ferry"),
    ("Night Ferry (Season 3)", "night ferry 3", "night ferry"),
    ("Night Ferry Volume 3", "night ferry 3", "night ferry"),
    ("Night Ferry: Vol. 3", "night ferry vol 3", "night ferry vol 3"),
    ("Night Ferry: Seasons 1 & 2", "night ferry seasons 1 2", "night ferry"),
    ("Night Ferry: Series 1 and 2", "night ferry and 2 1", "night ferry"),
    ("Night Ferry: Season 1: Part 2", "night ferry 1", "night ferry season 1"),
    ("Night Ferry Season Fourteen", "night ferry teen 4", "night ferry"),
    ("Night Ferry: Fourteenth Season", "night ferry 14", "night ferry"),
    ("Night Ferry: Ninth Season", "night ferry ninth season", "night ferry"),
    ("Night Ferry Season  2", "night ferry season 2 2", "night ferry season 2"),
    ("Night Ferry Season 2 (2004)", "night ferry 2", "night ferry season 2"),
    ("Quiet Revolution 2", "quiet re 2", "quiet revolution 2"),
    ("The Four Seasons", "the s 4", "the four seasons"),
    ("Sunset Road", "sunset road", "sun"),
    ("Café Half-Moon_2", "caf halfmoon2", "caf halfmoon2"),
    ("Left|Right", "left", "left"),
    ("(500) Miles", "", ""),
    (None, None, None),
]


def test_title_keys(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", instalment_key("t").alias("i"), series_key("t").alias("s")).collect()
    assert [(r.t, r.i, r.s) for r in got] == CASES


def test_instalment_numbers(spark):
    cases = [
        ("Salt & Iron - The Complete Second Season", "2"),
        ("Night Ferry Season Fourteen", "4"),
        ("Quiet Revolution 2", "2"),
        ("Night Ferry: Vol. 3", None),
        ("Night Ferry: Seasons 1 & 2", None),
        ("Harbor Lights", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    got = df.select("want", instalment_number("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_release_year(spark):
    cases = [
        ("A (1999)", 1999),
        ("A (1999) (2004)", 1999),
        ("A", None),
        ("A 1999", None),
        ("A [1999]", None),
        ("A (3000)", None),
        ("A (12) (1999)", None),
        ("A (12345)", 1234),
        ("A (3000) (1999)", 1999),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want int")
    got = df.select("want", release_year("t").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_keys_are_native_expressions(spark):
    df = spark.createDataFrame([("Night Ferry: Season 2",)], "t string")
    plan = df.select(instalment_key("t"), series_key("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert df.select(F.lit(1)).count() == 1
