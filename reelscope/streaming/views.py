"""Streams over the folders appended by :class:`~reelscope.streaming.deliveries.DeliveryIngest`.

Each is an ordinary Structured Streaming query over the Parquet file source:

- running count, sum and mean per provider and instalment key (complete-mode
  stateful aggregation);
- ratings per rating day, late rows included (no watermark);
- ratings per rating week with an event-time watermark, so rows arriving
  later than the watermark allows are dropped (append mode);
- the review table upserted by review id (``foreachBatch`` merge).

Snapshot sinks write each batch's result to ``batch_id=N`` with overwrite,
so the latest batch holds the current state and retries are idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.functions.numbers import calendar_date
from reelscope.functions.titles import instalment_key
from reelscope.sources import reviews as review_source

RATINGS_SCHEMA = "movie_id bigint, user_id bigint, rating int, rating_date string, file_name string, line_no bigint, batch_id int"
REVIEW_ROW_COLUMNS = ["file_name", "first_arrival", "review_id", "product_title", "star_rating", "review_date"]


def ratings_stream(spark: SparkSession, out: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{out}/ratings")


def review_rows_stream(spark: SparkSession, out: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{out}/reviews")


class SnapshotSink:
    """``foreachBatch`` sink that stores each batch's full result."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest complete snapshot."""
        df = spark.read.parquet(self.path)
        last = df.agg(F.max("batch_id")).first()[0]
        return df.where(F.col("batch_id") == last).drop("batch_id")


def _run(df: DataFrame, sink, checkpoint: str, mode: str = "complete") -> StreamingQuery:
    q = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def running_title_averages(
    spark: SparkSession, out: str, keyed_films: DataFrame, review_schema, sink: SnapshotSink, checkpoint: str
) -> StreamingQuery:
    """Running count, sum and mean per (company, instalment key).

    ``keyed_films`` (``movie_id, key``) is the title list keyed once, joined
    to the rating stream as a static table (a film listed twice counts
    twice, as in the batch join)."""
    dump = ratings_stream(spark, out).join(keyed_films, "movie_id", "left").select(
        F.lit("netflix").alias("company"), F.col("key").alias("title"), "rating"
    )
    rev = review_rows_stream(spark, out, review_schema).select(
        F.lit("amazon").alias("company"),
        instalment_key(F.col("product_title")).alias("title"),
        review_source.star_rating().alias("rating"),
    )
    agg = dump.unionByName(rev).groupBy("company", "title").agg(
        F.count("rating").alias("n"), F.sum("rating").cast("bigint").alias("total")
    )
    return _run(agg, sink, checkpoint)


def daily_counts(spark: SparkSession, out: str, sink: SnapshotSink, checkpoint: str) -> StreamingQuery:
    """Ratings per valid rating day; every row counts however late."""
    days = ratings_stream(spark, out).select(calendar_date(F.col("rating_date")).alias("day"), "rating")
    agg = days.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
    return _run(agg, sink, checkpoint)


DAYS_SCHEMA = "day timestamp, n long, total long, batch_id int"


def _in_time(days: DataFrame, latest: datetime | None, delay: str) -> DataFrame:
    """Those ``days`` of one batch (``entered, day``) whose week had not ended by the watermark
    when they entered: the latest day of all earlier deliveries, or of the batches before
    (``latest``), less ``delay``."""
    earlier = Window.orderBy("entered").rowsBetween(Window.unboundedPreceding, -1)
    # One row per delivery.
    seen = days.groupBy("entered").agg(F.max("day").alias("last")).select(
        F.col("entered").alias("_entered"),
        F.greatest(F.max("last").over(earlier), F.lit(latest).cast("timestamp")).alias("_latest"),
    )
    week_end = F.date_trunc("week", "day") + F.expr("interval 7 days")
    late = F.coalesce(week_end <= F.col("_latest") - F.expr(f"interval {delay}"), F.lit(False))
    return days.join(seen, F.col("entered").eqNullSafe(F.col("_entered"))).where(~late)


def _stage_days(spark: SparkSession, out: str, delay: str) -> str:
    """Ratings per valid day of each finished batch, without late ones, as one file per batch
    in the order of the batches; returns their folder. A batch has at most one row per day,
    which always fits one file."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = files.Path(out)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def finished(name: str, batch: int) -> bool:
        return system.exists(files.Path(f"{out}/{name}/batch_id={batch}/_SUCCESS"))

    found = [f.getPath().getName() for f in system.globStatus(files.Path(f"{out}/ratings/batch_id=*")) or []]
    staged = f"{out}/rating_days"
    for batch in sorted(int(name.split("=")[1]) for name in found):
        if finished("ratings", batch) and not finished("rating_days", batch):
            before = spark.read.schema(DAYS_SCHEMA).parquet(staged).where(F.col("batch_id") < batch) if system.exists(files.Path(staged)) else None
            latest = before and before.agg(F.max("day")).first()[0]
            day = F.to_timestamp(calendar_date(F.col("rating_date"))).alias("day")
            rows = spark.read.schema("rating int, rating_date string, entered timestamp").parquet(f"{out}/ratings/batch_id={batch}")
            entered = rows.select("entered", day, "rating").where("day is not null").groupBy("entered", "day").agg(
                F.count(F.lit(1)).alias("n"), F.sum("rating").cast("long").alias("total")
            )
            days = _in_time(entered, latest, delay).groupBy("day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            days.coalesce(1).write.mode("overwrite").parquet(f"{staged}/batch_id={batch}")
    return staged


def weekly_counts_watermarked(
    spark: SparkSession, out: str, path: str, checkpoint: str, delay: str = "28 days"
) -> StreamingQuery:
    """Ratings per rating week (weeks start on Monday), appended once the
    event-time watermark (latest rating date seen minus ``delay``) passes the
    week's end; rows later than that are dropped.

    Lateness is judged by delivery, also where a batch holds many of them, so a delivery
    never makes its own rows late. Each micro-batch then takes one whole batch of
    deliveries, oldest first."""
    days = (
        spark.readStream.schema(DAYS_SCHEMA).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").parquet(_stage_days(spark, out, delay))
    )
    weekly = (
        days.withWatermark("day", delay)
        .groupBy(F.window("day", "7 days", "7 days", "-3 days").alias("w"))
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
        .select(F.to_date(F.col("w.start")).alias("week_start"), "n", "mean_rating")
    )
    q = (
        weekly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


class ReviewUpsert:
    """``foreachBatch`` merge of review rows into a table keyed by review id.

    The table is hashed into ``buckets`` by review id. A batch rewrites only
    the buckets its rows touch: each touched bucket's current rows plus the
    batch's rows, keeping per review id the row from the file with the
    latest first arrival (ties to the greatest file name), written as
    ``data/v=N/bucket=b``. A manifest row per rewritten bucket
    (``manifest/batch_id=N``) then makes that version current. Batch N reads
    only manifests of earlier batches, so a retried batch rewrites the same
    version."""

    COLUMNS = ["review_id", "file_name", "product_title", "star_rating", "review_date"]
    MANIFEST = "bucket int, version int, batch_id int"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _current_versions(self, before: int | None = None) -> dict[int, int]:
        """Latest version per bucket (a bounded map: one entry per bucket)."""
        if not self._exists(f"{self.path}/manifest"):
            return {}
        m = self.spark.read.schema(self.MANIFEST).parquet(f"{self.path}/manifest")
        if before is not None:
            m = m.where(F.col("batch_id") < before)
        return {r.bucket: r.version for r in m.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/data/v={v}/bucket={b}" for b, v in sorted(versions.items())]
        if not paths:
            return None
        return self.spark.read.schema(
            "first_arrival timestamp, review_id string, file_name string, product_title string, "
            "star_rating string, review_date string"
        ).parquet(*paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("review_id"), F.lit(self.buckets)).cast("int")
        rows = batch.select("first_arrival", *self.COLUMNS).withColumn("bucket", bucket)
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        current = self._current_versions(before=batch_id)
        prev = self._read({b: v for b, v in current.items() if b in touched})
        merged = rows if prev is None else prev.withColumn("bucket", bucket).unionByName(rows)
        order = F.struct("first_arrival", "file_name", F.struct(*self.COLUMNS[1:]).alias("_row"))
        best = merged.groupBy("bucket", "review_id").agg(F.max(order).alias("_b"))
        table = best.select(
            "bucket", F.col("_b.first_arrival").alias("first_arrival"), "review_id",
            *[F.col(f"_b._row.{c}").alias(c) for c in self.COLUMNS[1:]],
        )
        table.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/v={batch_id}")
        manifest = self.spark.createDataFrame([(b, batch_id) for b in touched], "bucket int, version int")
        manifest.write.mode("overwrite").parquet(f"{self.path}/manifest/batch_id={batch_id}")

    def current(self) -> DataFrame:
        table = self._read(self._current_versions())
        return table.select(*self.COLUMNS)


def upsert_reviews(spark: SparkSession, out: str, review_schema, upsert: ReviewUpsert, checkpoint: str) -> StreamingQuery:
    stream = review_rows_stream(spark, out, review_schema)
    return _run(stream, upsert, checkpoint, mode="append")
