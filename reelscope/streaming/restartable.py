"""Batch ingest of the rating dump that can be stopped and resumed.

Files are taken in name order, a group of files per Spark job. Each group's
ratings are written to a folder of their own, and only then is each file recorded as finished, together with its last header and the header that
was open when it began. A resumed run works out the open header of every file
from all files before it. It skips finished files, except those that now begin
in another block because an earlier file has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.sources import rating_dump


class StoppedIngest(RuntimeError):
    """Raised when a run is asked to stop after some groups."""


MOST_JOBS = 8

HEADER = "struct<p:bigint,id:bigint>"
FINISHED = f"file_name string, last_hdr {HEADER}, enter_hdr {HEADER}, run int"


def _finished(spark: SparkSession, out: str) -> DataFrame:
    """The latest record of each finished file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{out}/finished")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], FINISHED)
    records = spark.read.schema(FINISHED).parquet(f"{out}/finished")
    return records.groupBy("file_name").agg(F.max_by(F.struct("last_hdr", "enter_hdr", "run"), "run").alias("r")).select("file_name", "r.*")


def ingest(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    files_per_job: int | None = None,
    stop_after_groups: int | None = None,
) -> DataFrame:
    """Ingest (or resume ingesting) the dump ``lines`` into ``out``; returns
    the ratings once every file is finished. A restart redoes at most
    ``files_per_job`` files that had been begun. By default that is an eighth of the
    files to do: each job searches ``lines`` for its files, so their number stays fixed
    however many files there are."""
    out = out.rstrip("/")
    # The list of file names is metadata (one entry per file).
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    done = {r.file_name: r for r in _finished(spark, out).collect()}
    run = 1 + max((r.run for r in done.values()), default=0)
    fresh = lines.where(~F.col("file_name").isin(list(done))) if done else lines
    last = {r.file_name: r.last_hdr for r in rating_dump.file_summary(fresh).collect()} | {n: r.last_hdr for n, r in done.items()}
    entering, carry = {}, None
    for name in names:
        entering[name] = carry
        carry = last[name] if last.get(name) is not None else carry
    # A header's place differs between runs where files are added; its film decides.
    film = {name: header and header.id for name, header in entering.items()}
    todo = [n for n in names if n not in done or film[n] != (done[n].enter_hdr and done[n].enter_hdr.id)
            or (entering[n] is None) != (done[n].enter_hdr is None)]
    files_per_job = files_per_job or max(1, -(-len(todo) // MOST_JOBS))
    for g, start in enumerate(range(0, len(todo), files_per_job)):
        if stop_after_groups is not None and g >= stop_after_groups:
            raise StoppedIngest(f"stopped after {g} groups")
        group = todo[start:start + files_per_job]
        opened = spark.createDataFrame([(n, entering[n]) for n in group], f"file_name string, enter_hdr {HEADER}")
        parsed = rating_dump.parse_dump(lines.where(F.col("file_name").isin(group)), entering=opened)
        (
            rating_dump.ratings_of(parsed, with_position=True)
            .write.mode("overwrite")
            .parquet(f"{out}/ratings/run={run}/part={g}")
        )
        record = spark.createDataFrame([(n, last.get(n), entering[n], run) for n in group], FINISHED)
        record.write.mode("append").parquet(f"{out}/finished")
    current = _finished(spark, out).select("file_name", "run")
    return (
        spark.read.schema("movie_id bigint, user_id bigint, rating int, rating_date string, file_name string, run int, part int")
        .parquet(f"{out}/ratings").join(current, ["file_name", "run"], "left_semi")
        .select("movie_id", "user_id", "rating", "rating_date")
    )
