"""Later rating files: checks, merging and late rows, against plain Python over small made-up files."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from reelscope.operators import lateness
from reelscope.plans import feeds
from reelscope.sources import rating_dump, rating_feed

DAY = dt.timedelta(days=1)


def made_up_feed(seed):
    """Files with blocks across their ends, some without a header, arriving out of order."""
    rng = random.Random(seed)
    rows, film = [], 0
    start = dt.datetime(2006, 1, 2)
    for n in range(9):
        arrived = start + rng.choice([0, 0, 7, 7, 40]) * DAY + n * 5 * DAY
        for line_no in range(1, rng.randrange(4, 12)):
            if n != 4 and rng.random() < 0.25:
                film += 1
                line = f"{film}:"
            else:
                day = start + (n * 5 - rng.choice([1, 3, 20, 90])) * DAY
                line = rng.choice([f"{rng.randrange(5)},{rng.randrange(1, 6)},{day:%Y-%m-%d}"] * 8 + ["", "1;2;3", "7,x,2005-01-01", "7,4,2005-02-30", "7,4"])
            rows.append((f"feed/{n}", line_no, line, arrived))
    return rows


def placed(rows):
    """Valid ratings, each with its film, file and position and the file of its header."""
    film = header = None
    for file, line_no, line, _ in sorted(rows):
        if ":" in line:
            film, header = int(line[:-1]), file
        elif film and (m := re.fullmatch(r"(\d+),([1-5])(?:,(.*))?", line)):
            yield film, int(m[1]), int(m[2]), m[3], header, file, line_no


def calendar(text):
    try:
        return dt.date.fromisoformat(text or "")
    except ValueError:
        return None


@pytest.mark.parametrize("seed", range(4))
def test_late_rows(spark, seed):
    rows = made_up_feed(seed)
    arrived = {file: at for file, _, _, at in rows}
    entered = [(max(at for f, at in arrived.items() if header <= f <= file), calendar(day)) for *_, day, header, file, _ in placed(rows) if calendar(day)]
    want = {}
    for delay in (7, 30):
        for at, day in entered:
            latest = max((d for other, d in entered if other < at), default=None)
            monday = day - day.weekday() * DAY
            late = latest is not None and monday + 7 * DAY <= latest - delay * DAY
            want.setdefault((delay, monday), [0, 0])[late] += 1
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp").repartition(3)
    parsed = rating_dump.parse_dump(lines).where("not is_header and reason is null")
    got = lateness.watermark_drops(parsed, lateness.entry_times(lines), [7, 30]).collect()
    assert {(r.delay_days, r.week): [r.n_counted, r.n_dropped] for r in got} == want


def test_loaded_feed(spark, tmp_path):
    rows = made_up_feed(7)
    dump = [("dump", 1, "1:"), ("dump", 2, "1,5,2006-01-09"), ("dump", 3, "2,5,2001-01-01"), ("dump", 4, "3,1,2030-01-01"), ("dump", 5, "3,2")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp").write.parquet(f"{tmp_path}/rating_feed.parquet")
    spark.createDataFrame(dump, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    refused = {file for file, _, line, _ in rows if not re.match(r"\d+:|\d+,\d", line)}
    assert 0 < len(refused) < 9
    best = {}
    for source, table in enumerate((dump, rows)):
        for film, user, rating, day, _, file, line_no in placed([(*r[:3], None) for r in table]):
            if file not in refused:
                key = (calendar(day) or dt.date.min, source, file, line_no)
                best[film, user] = max(best.get((film, user), (key,)), (key, rating, day))
    got = {(r.movie_id, r.user_id): (r.rating, r.rating_date, r.from_feed) for r in feeds.load_rating_feed(spark, str(tmp_path)).collect()}
    assert got == {k: (rating, day, bool(key[1])) for k, (key, rating, day) in best.items()}


def test_merging_again_changes_nothing(spark):
    rows = [(1, 1, 5, "2005-01-01", False, "a", 1), (1, 1, 3, "2005-01-01", True, "b", 1), (1, 2, 4, None, False, "a", 2), (1, 2, 2, "2005-13-01", False, "a", 1)]
    table = spark.createDataFrame(rows, rating_feed.STORED)
    once = rating_feed.merge_ratings(table.limit(0), table)
    assert sorted(map(tuple, once.collect())) == [rows[1], rows[2]]
    assert sorted(map(tuple, rating_feed.merge_ratings(once, table).collect())) == [rows[1], rows[2]]


def test_strict_check_stops(spark, tmp_path):
    rows = [("b", 1, "1:"), ("b", 2, " 7 , 5 ,"), ("b", 3, "1x:"), ("a", 1, "+3:x"), ("a", 2, "1,-2")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    lines.write.parquet(f"{tmp_path}/rating_feed.parquet")
    with pytest.raises(ValueError, match="b, line 3: malformed line '1x:'"):
        feeds.strict_feed_check(spark, str(tmp_path), on_error="fail")
    rating_feed.stop_at_refused(rating_feed.check_files(lines.where(F.col("file_name") == "a")))
