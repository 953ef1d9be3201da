"""Delivery-driven ingest on the hand-made market, files arriving out of order."""

import json
import os

from pyspark.sql import functions as F

from reelscope.sources import rating_dump, tables
from reelscope.session import run_folder
from reelscope.streaming import deliveries
from tests import fixture_data as fx
from tests.counting import counted


def _notify(folder, arrivals, offset):
    # Made-up delivery notifications, one file per arrival, oldest first.
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    for seq, (name, kind, at) in enumerate(arrivals, start=offset):
        path = os.path.join(local, f"n{seq:04d}.json")
        with open(path, "w") as fh:
            fh.write(json.dumps({"file_name": name, "kind": kind, "arrived_at": at}) + "\n")
        os.utime(path, (1_000_000 + seq, 1_000_000 + seq))


def test_out_of_order_deliveries_end_equal_to_batch(spark):
    dump, titles, reviews = fx.frames(spark)
    root = run_folder(spark, "test_deliveries")
    tables.ensure_database(spark, "market_stream_test")
    handler = deliveries.DeliveryIngest(
        spark, dump, titles, reviews, f"{root}/out", summary_table="market_stream_test.avg_ratings"
    )
    arrivals = [
        ("combined_2.txt", "ratings", "2006-01-01T00:00:00"),
        ("r.tsv", "reviews", "2006-01-02T00:00:00"),
        ("titles.csv", "titles", "2006-01-03T00:00:00"),
        ("combined_2.txt", "ratings", "2006-01-04T00:00:00"),
        ("combined_1.txt", "ratings", "2006-01-05T00:00:00"),
        ("r.tsv.gz", "reviews", "2006-01-06T00:00:00"),
    ]
    first, rest = arrivals[:3], arrivals[3:]
    for offset, part in ((0, first), (len(first), rest)):
        _notify(f"{root}/landing", part, offset)
        deliveries.start_ingest(
            deliveries.notification_stream(spark, f"{root}/landing"), handler, f"{root}/checkpoint"
        ).awaitTermination()
        if offset == 0:
            # Only combined_2 has arrived: its leading details wait for combined_1.
            early = handler.part("ratings", "movie_id bigint, user_id bigint, batch_id int").collect()
            assert sorted((r.movie_id, r.user_id) for r in early) == [(4, 101), (99, 106)]
    got = sorted(tuple(r) for r in handler.part(
        "ratings", "movie_id bigint, user_id bigint, rating int, rating_date string, batch_id int").collect())
    want = sorted(tuple(r) for r in rating_dump.block_ratings(dump).collect())
    assert got == want
    avg = {(r.company, r.title, r.year): r.avg_rating for r in spark.table("market_stream_test.avg_ratings").collect()}
    assert avg == fx.AVG


def test_waiting_deliveries_are_taken_together(spark):
    dump, titles, reviews = fx.frames(spark)
    root = run_folder(spark, "test_waiting_deliveries")
    handler = deliveries.DeliveryIngest(spark, dump, titles, reviews, f"{root}/out")
    names = ["combined_2.txt", "r.tsv", "combined_1.txt", "titles.csv", "combined_2.txt"]
    kinds = {"r.tsv": "reviews", "titles.csv": "titles"}
    _notify(f"{root}/landing", [(n, kinds.get(n, "ratings"), f"2006-01-0{k}T00:00:00") for k, n in enumerate(names, 1)], 0)
    query = deliveries.start_ingest(deliveries.notification_stream(spark, f"{root}/landing"), handler, f"{root}/checkpoint")
    query.awaitTermination()
    ratings = spark.read.parquet(f"{root}/out/ratings")
    assert [r.batch_id for r in ratings.select("batch_id").distinct().collect()] == [0]
    assert ratings.count() == rating_dump.block_ratings(dump).count()
    # Details at the start of the second file enter with the first, which holds their header.
    entered = {(r.file_name, r.entered.day) for r in ratings.collect()}
    assert entered == {("combined_1.txt", 3), ("combined_2.txt", 1), ("combined_2.txt", 3)}


def test_new_files_are_searched_for_headers_once(spark, monkeypatch):
    dump, titles, reviews = fx.frames(spark)
    read = spark.sparkContext.accumulator(0)
    summary = rating_dump.file_summary
    monkeypatch.setattr(rating_dump, "file_summary", lambda lines: summary(counted(lines, read)))
    handler = deliveries.DeliveryIngest(spark, dump, titles, reviews, run_folder(spark, "test_headers"))
    names = [r.file_name for r in dump.select("file_name").distinct().collect()]
    arrivals = spark.createDataFrame([(n, "ratings") for n in names], "file_name string, kind string")
    handler(arrivals.withColumn("arrived_at", F.to_timestamp(F.lit("2006-01-01"))), 0)
    assert read.value == dump.count()


def test_each_batch_of_deliveries_reads_the_dump_to_parse_it_only(spark):
    dump, titles, reviews = fx.frames(spark)
    read = spark.sparkContext.accumulator(0)
    handler = deliveries.DeliveryIngest(spark, counted(dump, read), titles, reviews, run_folder(spark, "test_few_reads"))
    for batch, name in enumerate(["combined_1.txt", "combined_2.txt"]):
        arrivals = spark.createDataFrame([(name, "ratings")], "file_name string, kind string")
        handler(arrivals.withColumn("arrived_at", F.to_timestamp(F.lit("2006-01-01"))), batch)
    assert spark.read.parquet(f"{handler.out}/ratings").count() == rating_dump.block_ratings(dump).count()
    # One search for headers, and two passes of the parser for each batch.
    assert read.value <= 5 * dump.count()


def test_review_deliveries_read_no_rating_lines(spark):
    dump, titles, reviews = fx.frames(spark)
    read = spark.sparkContext.accumulator(0)
    handler = deliveries.DeliveryIngest(spark, counted(dump, read), titles, reviews, run_folder(spark, "test_reviews_only"))
    arrivals = spark.createDataFrame([("r.tsv", "reviews")], "file_name string, kind string")
    handler(arrivals.withColumn("arrived_at", F.to_timestamp(F.lit("2006-01-01"))), 0)
    taken = spark.read.parquet(f"{handler.out}/reviews").count()
    assert taken == reviews.where("file_name = 'r.tsv'").count() > 0
    assert read.value == 0
