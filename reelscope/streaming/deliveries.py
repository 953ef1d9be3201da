"""Ingest files as they are delivered.

A delivery notification is a row ``file_name, kind, arrived_at`` (kind
``ratings``, ``titles`` or ``reviews``), as a storage event feed produces.
One Structured Streaming query reads the notifications in arrival order and
hands each micro-batch to :class:`DeliveryIngest`, which

- skips files it has already taken (re-deliveries change nothing);
- appends the new files' rows to per-batch folders ``<out>/<part>/batch_id=N``
  (review rows, title rows);
- parses new rating-dump files and appends their ratings, with the time at which each
  entered. A detail line at the
  start of a file belongs to the last header of an earlier file in name
  order, so it is held back until every dump file between that header and
  it has arrived; rows once emitted are never withdrawn;
- optionally merges the batch's per-film and per-title sums into a state and
  refreshes the ``avg_ratings`` table from it.

Every output of batch N has its own ``batch_id=N`` folder, and the state read by
batch N is that of batches ``< N``. A batch re-run after a failure leaves the
folders it had finished as they are and writes the others. Streams that read the
folders therefore see the files of each batch once.
Downstream streams (running aggregates, windows, upserts) read the appended
folders with the file source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope import schemas
from reelscope.operators import lateness, summary
from reelscope.session import checkpoint_root, written
from reelscope.sources import rating_dump, reviews, tables, title_list

NOTIFICATIONS = schemas.FILE_ARRIVALS

RATING_COLUMNS = ["movie_id", "user_id", "rating", "rating_date", "file_name", "line_no", "entered"]

FILES_PER_BATCH = 1000


def notification_stream(spark: SparkSession, landing: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Delivery notifications (JSON lines files) from a landing folder, oldest
    file first. Those that wait are taken together, as each batch reads the delivered
    tables anew."""
    reader = spark.readStream.schema(NOTIFICATIONS).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing)


class DeliveryIngest:
    """``foreachBatch`` handler turning delivered files into appended rows.

    ``rating_lines``, ``title_lines`` and ``review_rows`` hold the delivered files'
    content keyed by ``file_name`` (line tables and review rows). Each is a table,
    or a function that reads it anew for each batch where files are added while the
    stream runs. A notification whose file has no rows there yet is kept and tried again
    with each later batch.

    ``expected_files`` names all rating files that are to come (``file_name``), as a table or a
    function. Details at the start of a file wait for every expected file between their
    header and them. It is needed where rating files are added later; otherwise the files
    in ``rating_lines`` are all there will be."""

    def __init__(
        self,
        spark: SparkSession,
        rating_lines: DataFrame | Callable[[], DataFrame],
        title_lines: DataFrame | Callable[[], DataFrame],
        review_rows: DataFrame | Callable[[], DataFrame],
        out: str,
        summary_table: str | None = None,
        expected_files: DataFrame | Callable[[], DataFrame] | None = None,
    ):
        if callable(rating_lines) and expected_files is None:
            raise ValueError("expected_files is needed where rating files are added later")
        self.spark = spark
        self.sources = {"ratings": rating_lines, "titles": title_lines, "reviews": review_rows}
        self.out = out.rstrip("/")
        self.summary_table = summary_table
        self.expected_files = expected_files
        self._headers: DataFrame | None = None
        checkpoint_root(spark)

    def rating_files(self) -> DataFrame:
        """Names of all rating files, whether they have arrived or not."""
        if self.expected_files is None:
            return self._last_headers().select("file_name")
        names = self.expected_files() if callable(self.expected_files) else self.expected_files
        return names.select("file_name").distinct()

    def _last_headers(self, names: list[str] | None = None) -> DataFrame:
        """The last header of each rating file, or of those in ``names``. A fixed table is
        searched once for all batches."""
        wanted = F.lit(True) if names is None else F.col("file_name").isin(names)
        if callable(self.sources["ratings"]):
            return rating_dump.file_summary(self.source("ratings").where(wanted))
        if self._headers is None:
            self._headers = written(rating_dump.file_summary(self.source("ratings")), "dump_headers")
        return self._headers.where(wanted)

    def _present(self, told: dict[str, list[str]]) -> list[str]:
        """Those of the files told of, by kind, that have rows in their source."""
        fixed_dump = not callable(self.sources["ratings"])
        return [
            r.file_name for kind, names in told.items() if names
            for r in (self._last_headers() if kind == "ratings" and fixed_dump else self.source(kind))
            .where(F.col("file_name").isin(names)).select("file_name").distinct().collect()
        ]

    def source(self, kind: str) -> DataFrame:
        """The delivered content of one kind, as it is now."""
        source = self.sources[kind]
        return source() if callable(source) else source

    # ----------------------------------------------------------- state access

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def part(self, name: str, schema, before: int | None = None) -> DataFrame:
        """Rows of output ``name`` from all batches (or those before ``before``)."""
        path = f"{self.out}/{name}"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema).drop("batch_id")
        df = self.spark.read.schema(schema).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        path = f"{self.out}/{name}/batch_id={batch_id}"
        if not self._exists(f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)

    # ----------------------------------------------------------- the handler

    RECEIVED = "file_name string, kind string, first_arrival timestamp, last_hdr struct<p:bigint,id:bigint>, batch_id int"
    DONE = "file_name string, batch_id int"
    AWAITED = "file_name string, kind string, arrived_at timestamp, batch_id int"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        received_before = self.part("received", self.RECEIVED, before=batch_id)
        waiting = self.part("awaited", self.AWAITED, before=batch_id)
        arrivals = batch.select(*waiting.columns).unionByName(waiting).groupBy("file_name").agg(F.min("kind").alias("kind"), F.min("arrived_at").alias("first_arrival"))
        told = arrivals.join(received_before.select("file_name"), "file_name", "left_anti")
        rating_lines = self.source("ratings")
        # The batch's new files are a handful of names: take them to the driver
        # so each source scan is pruned by a pushed-down file filter.
        kinds = {r.file_name: r.kind for r in told.select("file_name", "kind").collect()}
        present = self._present({k: [f for f, kind in kinds.items() if kind == k] for k in self.sources})
        there = F.col("file_name").isin(present)
        self._write(told.where(~there).select("file_name", "kind", F.col("first_arrival").alias("arrived_at")), "awaited", batch_id)
        new = told.where(there)
        by_kind = {k: [f for f in present if kinds[f] == k] for k in self.sources}

        new_summaries = self._last_headers(by_kind["ratings"]) if by_kind["ratings"] else self.spark.createDataFrame([], "file_name string, last_hdr struct<p:bigint,id:bigint>")
        # Written once: finding the last headers takes a pass over all new lines.
        received = written(
            new.join(new_summaries, "file_name", "left").select("file_name", "kind", "first_arrival", "last_hdr"), "new_deliveries"
        )
        received_now = received_before.unionByName(received)
        self._ingest_ratings(batch_id, by_kind["ratings"], received_now, rating_lines)
        if by_kind["titles"]:
            rows = title_list.title_list(
                self.source("titles").where(F.col("file_name").isin(by_kind["titles"])), with_position=True
            )
            self._write(rows, "titles", batch_id)
        if by_kind["reviews"]:
            firsts = received.where(F.col("kind") == "reviews").select("file_name", "first_arrival")
            rows = self.source("reviews").where(F.col("file_name").isin(by_kind["reviews"])).join(
                firsts, "file_name"
            )
            self._write(rows, "reviews", batch_id)
        if self.summary_table:
            self._refresh_summary(batch_id)
        self._write(received, "received", batch_id)

    def _ingest_ratings(
        self, batch_id: int, new_files: list[str], received_now: DataFrame, rating_lines: DataFrame
    ) -> None:
        done_before = self.part("leading_done", self.DONE, before=batch_id)
        got = received_now.where(F.col("kind") == "ratings").select("file_name", "first_arrival", "last_hdr", F.lit(True).alias("_got"))
        # As long as no rating file has come, the lines aren't searched for file names.
        names = self.spark.createDataFrame([], "file_name string") if got.isEmpty() else self.rating_files()
        files = names.join(got, "file_name", "left")
        earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
        missing_before = F.max(F.when(F.col("_got").isNull(), F.col("file_name"))).over(earlier)
        header_before = F.last(
            F.when(F.col("last_hdr").isNotNull(), F.struct(F.col("file_name").alias("f"), F.col("last_hdr").alias("h"))),
            ignorenulls=True,
        ).over(earlier)
        placed = files.select(
            "file_name", "_got", missing_before.alias("_gap"), header_before.alias("_hb")
        ).select(
            "file_name",
            "_got",
            (F.col("_gap").isNull() | (F.col("_hb").isNotNull() & (F.col("_hb.f") > F.col("_gap")))).alias("resolved"),
            F.col("_hb.h").alias("enter_hdr"),
        )
        leading = (
            placed.where(F.col("_got") & F.col("resolved"))
            .join(done_before, "file_name", "left_anti")
            .select("file_name")
        )
        lead_names = [r.file_name for r in leading.collect()]
        todo = sorted(set(new_files) | set(lead_names))
        if todo:
            lines = rating_lines.where(F.col("file_name").isin(todo))
            parsed = rating_dump.parse_dump(lines, entering=placed.where(F.col("file_name").isin(todo)))
            keep = (F.col("in_file_block") & F.col("file_name").isin(new_files)) | (
                ~F.col("in_file_block") & F.col("file_name").isin(lead_names)
            )
            entries = lateness.file_entries(
                files.select("file_name", F.col("first_arrival").alias("own_entry"), F.col("last_hdr").isNotNull().alias("has_header"))
            )
            entered = F.when(F.col("in_file_block"), F.col("own_entry")).otherwise(F.col("lead_entry"))
            valid = parsed.where(keep & ~F.col("is_header") & F.col("reason").isNull())
            rows = valid.join(entries, "file_name", "left").withColumn("entered", entered)
        else:
            rows = self.spark.createDataFrame([], schemas.USER_RATINGS).withColumn(
                "file_name", F.lit(None).cast("string")
            ).withColumn("line_no", F.lit(None).cast("bigint")).withColumn("entered", F.lit(None).cast("timestamp"))
        self._write(rows.select(*RATING_COLUMNS), "ratings", batch_id)
        self._write(self.spark.createDataFrame([(n,) for n in lead_names], "file_name string"), "leading_done", batch_id)

    # ----------------------------------------------------------- summary state

    FILM_STATE = "movie_id bigint, _s bigint, _n bigint, _rows bigint"
    TITLE_STATE = "company string, title string, year int, _s bigint, _n bigint, _rows bigint"

    def _state(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """The newest committed state snapshot written before ``batch_id``."""
        for b in range(batch_id - 1, -1, -1):
            path = f"{self.out}/{name}/batch_id={b}"
            if self._exists(f"{path}/_SUCCESS"):
                return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def _merge_state(self, name: str, schema: str, delta: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        """State snapshot N = snapshot N-1 plus this batch's sums, by key.
        The state is catalogue-sized (one row per film or per title and
        year), so each batch rewrites it whole and reads only one snapshot."""
        merged = self._state(name, schema, batch_id).unionByName(delta).groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in ("_s", "_n", "_rows")]
        )
        self._write(merged, name, batch_id)
        return self.spark.read.schema(schema).parquet(f"{self.out}/{name}/batch_id={batch_id}")

    def _refresh_summary(self, batch_id: int) -> None:
        """Merge this batch's per-film and per-title sums into the state and
        refresh the summary table from it (years filled over all rows seen)."""
        ratings = self.spark.read.parquet(f"{self.out}/ratings/batch_id={batch_id}")
        films = self._merge_state(
            "state_film_totals", self.FILM_STATE, summary.rating_totals(ratings, "movie_id"), ["movie_id"], batch_id
        )
        rev_path = f"{self.out}/reviews/batch_id={batch_id}"
        if self._exists(rev_path):
            rev = reviews.review_ratings(self.spark.read.parquet(rev_path))
            delta = summary.rating_totals(rev, "company", "title", "year")
        else:
            delta = self.spark.createDataFrame([], self.TITLE_STATE)
        revs = self._merge_state("state_title_totals", self.TITLE_STATE, delta, ["company", "title", "year"], batch_id)
        titles = self.part(
            "titles", "movie_id bigint, year int, title string, file_name string, line_no bigint, batch_id int",
            before=batch_id + 1,
        )
        totals = summary.totals_from_parts(films, titles, revs)
        tables.replace_table(self.spark, summary.average_ratings_from_totals(totals), self.summary_table)


def start_ingest(
    notifications: DataFrame, handler: DeliveryIngest, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the delivery ingest stream with its checkpoint folder."""
    writer = notifications.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
