"""How many rows a watermark drops, counted exactly from the order in which files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.numbers import calendar_date
from reelscope.operators.blocks import is_header


def entry_times(lines: DataFrame) -> DataFrame:
    """When the rows of each file enter a stream: ``own_entry`` for those below a header of
    the file, and ``lead_entry`` for those before it. The latter have to wait until every
    file from their header's on is there.

    ``lines`` has ``file_name, line, arrived_at``. The windows run over one row per file."""
    return file_entries(lines.groupBy("file_name").agg(F.min("arrived_at").alias("own_entry"), F.bool_or(is_header(F.col("line"))).alias("has_header")))


def file_entries(files: DataFrame) -> DataFrame:
    """As :func:`entry_times`, for one row per file: ``file_name, own_entry, has_header``."""
    by_name = Window.orderBy("file_name")
    block = files.withColumn("block", F.count_if("has_header").over(by_name))
    since_header = Window.partitionBy("block").orderBy("file_name")
    known = block.withColumn("complete", F.max("own_entry").over(since_header))
    return known.select("file_name", "own_entry", F.greatest("own_entry", F.lag("complete").over(by_name)).alias("lead_entry"))


def watermark_drops(ratings: DataFrame, entries: DataFrame, delays: list[int]) -> DataFrame:
    """Per delay in days and rating week: the rows that a weekly stream counts, and those
    that it drops because their week had ended by the watermark.

    ``ratings`` has ``file_name, in_file_block, rating_date``; rows without a valid date are
    left out. Rows that enter at the same time form one batch. Its watermark is the latest
    date of all earlier batches less the delay."""
    daily = ratings.groupBy("file_name", "in_file_block", calendar_date("rating_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    entered = daily.where("day is not null").join(entries, "file_name").select(
        F.when(F.col("in_file_block"), F.col("own_entry")).otherwise(F.col("lead_entry")).alias("entry"), "day", "n"
    )
    # One row per batch.
    earlier = Window.orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    latest = entered.groupBy("entry").agg(F.max("day").alias("last")).select("entry", F.max("last").over(earlier).alias("latest"))
    week = F.date_trunc("week", "day").cast("date")
    late = F.coalesce(F.date_add(week, 7) <= F.date_sub("latest", F.col("delay_days")), F.lit(False))
    return (
        entered.join(latest, "entry").withColumn("delay_days", F.explode(F.array(*map(F.lit, delays))))
        .select("delay_days", week.alias("week"), "n", late.alias("late")).groupBy("delay_days", "week")
        .agg(F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).alias("n_counted"), F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("n_dropped"))
    )
