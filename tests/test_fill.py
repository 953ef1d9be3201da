import random

import pandas as pd

from reelscope.operators.fill import forward_fill


def _expected(rows, groups):
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["g", "t"] if groups else ["t"])
    pdf["want"] = pdf.groupby("g")["v"].ffill() if groups else pdf["v"].ffill()
    return {(r.g, r.t): (None if pd.isna(r.want) else int(r.want)) for r in pdf.itertuples()}


def test_forward_fill_matches_pandas(spark):
    # Made-up rows: two groups, sparse values, a skewed order key.
    rng = random.Random(9)
    rows = []
    for g in ("a", "b"):
        for t in rng.sample(range(10**6), 3000):
            rows.append((g, t if rng.random() < 0.8 else t * 1000, rng.randrange(100) if rng.random() < 0.05 else None))
    df = spark.createDataFrame(rows, "g string, t long, v long")
    for groups in ((), ("g",)):
        if not groups:
            df1 = df.where("g = 'a'")
            want = _expected([r for r in rows if r[0] == "a"], False)
        else:
            df1 = df
            want = _expected(rows, True)
        got = {(r.g, r.t): r.filled for r in forward_fill(df1, "v", "t", groups, chunks=16, out="filled").collect()}
        assert got == want


def test_forward_fill_on_events(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.01/events.parquet")
    first_type = events.select("event_type").where("event_type IS NOT NULL").orderBy("event_type").first()[0]
    marked = events.selectExpr("event_id", f"CASE WHEN event_type = '{first_type}' THEN event_id END AS header")
    got = {r.event_id: r.block for r in forward_fill(marked, "header", "event_id", chunks=32, out="block").collect()}
    pdf = marked.toPandas().sort_values("event_id")
    pdf["want"] = pdf["header"].ffill()
    want = {r.event_id: (None if pd.isna(r.want) else int(r.want)) for r in pdf.itertuples()}
    assert got == want
