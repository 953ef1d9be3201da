"""The whole market study: raw deliveries to published tables and six
exported answers, as a sequence of restartable stages.

Stages hand data over through storage. Each stage output is a folder that
Spark's committer marks complete with ``_SUCCESS`` when its write job
commits, so a rerun can tell finished stages (skipped) from half-written
ones (rewritten from scratch). Tables are replaced, never appended to.

1. ingest: parse the rating dump (ratings and the quarantine), the title list
   and the reviews into Parquet;
2. unify: union both providers, key titles, fill years, write Parquet;
3. publish: register the unified Parquet as an external table, load the
   typed ``ratings`` table (titles cut to 60 characters) and ``avg_ratings``;
4. export: the six answers as pipe-separated text, one folder each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.titles import stored_title
from reelscope.operators import conform, insights, summary
from reelscope.plans import inputs, sql_base
from reelscope.session import run_folder
from reelscope.sources import rating_dump, reviews, sinks, tables, title_list

STAGES = ["ingest", "unify", "publish", "export"]
QUESTIONS = [
    "catalog_size",
    "catalog_overlap",
    "global_average",
    "most_common_year",
    "best_exclusives_amazon",
    "best_exclusives_netflix",
]


class StoppedRun(RuntimeError):
    """Raised when a run is asked to stop after a given stage."""


@dataclass
class StudyInputs:
    """Input locations: line tables (Parquet) or raw files (``fmt="text"``:
    dump text files, title list text, review TSV files plain or gzip)."""

    rating_lines: str
    title_lines: str
    reviews: str
    fmt: str = "table"

    @classmethod
    def from_folder(cls, data_dir: str) -> StudyInputs:
        d = data_dir.rstrip("/")
        return cls(f"{d}/rating_lines.parquet", f"{d}/title_lines.parquet", f"{d}/reviews.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A stage output folder whose write job committed."""
    return _exists(spark, f"{folder}/_SUCCESS")


def _mark(spark: SparkSession, out: str, stage: str) -> None:
    spark.range(1).write.mode("overwrite").parquet(f"{out}/_stages/{stage}")


def _done(spark: SparkSession, out: str, stage: str) -> bool:
    return is_complete(spark, f"{out}/_stages/{stage}")


def _write_once(spark: SparkSession, df_fn, path: str) -> None:
    """Write ``df_fn()`` to ``path`` unless a committed output is there; a
    half-written folder is replaced."""
    if not is_complete(spark, path):
        sinks.write_parquet(df_fn(), path)


def _read_inputs(spark: SparkSession, src: StudyInputs):
    if src.fmt == "text":
        parsed = rating_dump.parse_dump_text(spark, src.rating_lines)
        titles = title_list.read_title_files(spark, src.title_lines)
        revs = reviews.read_review_files(spark, src.reviews)
    else:
        parsed = rating_dump.parse_dump(spark.read.parquet(src.rating_lines))
        titles = title_list.title_list(spark.read.parquet(src.title_lines))
        revs = spark.read.parquet(src.reviews)
    return parsed, titles, revs


def ingest(spark: SparkSession, src: StudyInputs, out: str) -> None:
    """Parse both providers' inputs into Parquet. The dump is parsed once
    into ``dump/outcome=rating`` (ratings) and ``dump/outcome=rejected``
    (the quarantine)."""
    parsed, titles, revs = _read_inputs(spark, src)
    if not is_complete(spark, f"{out}/dump"):
        rating_dump.write_outcomes(parsed, f"{out}/dump")
    _write_once(spark, lambda: titles, f"{out}/titles")
    _write_once(spark, lambda: reviews.review_ratings(revs), f"{out}/review_ratings")


def unify(spark: SparkSession, out: str) -> None:
    """Stage 2: unify both providers' staged ratings into Parquet."""
    _write_once(
        spark,
        lambda: conform.unify_providers(
            rating_dump.read_outcome_ratings(spark, f"{out}/dump/outcome=rating"),
            spark.read.parquet(f"{out}/titles"),
            spark.read.parquet(f"{out}/review_ratings"),
        ).select("company", "title", "year", "rating"),
        f"{out}/unified",
    )


def publish(spark: SparkSession, out: str, database: str) -> None:
    """External table over the unified folder, then the typed tables."""
    tables.ensure_database(spark, database)
    ext = tables.register_external(spark, f"{database}.unified_ratings", f"{out}/unified")
    ratings = ext.select(
        F.col("rating").cast("int").alias("rating"),
        F.col("year").cast("int").alias("year"),
        stored_title(F.col("title")).alias("title"),
        F.col("company"),
    )
    loaded = tables.replace_table(spark, ratings, f"{database}.ratings")
    tables.replace_table(spark, summary.average_ratings(loaded, width=None), f"{database}.avg_ratings")


def _published(spark: SparkSession, out: str, database: str) -> bool:
    """Whether the catalog's tables stand for the run in ``out``. Publishing registers
    the external table first, so its folder tells whose run was published last."""
    names = [f"{database}.{name}" for name in ("unified_ratings", "ratings", "avg_ratings")]
    if not all(map(spark.catalog.tableExists, names)):
        return False
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {names[0]}").where("col_name = 'Location'").first()
    return place is not None and place.data_type.endswith(f"{out}/unified")


def answers(avg: DataFrame) -> dict[str, DataFrame]:
    """The six answers over a summary table."""
    return {
        "catalog_size": insights.catalog_size(avg),
        "catalog_overlap": insights.catalog_overlap(avg),
        "global_average": insights.global_average(avg),
        "most_common_year": insights.most_common_year(avg),
        "best_exclusives_amazon": insights.best_exclusives(avg, "amazon", "netflix"),
        "best_exclusives_netflix": insights.best_exclusives(avg, "netflix", "amazon"),
    }


def export(spark: SparkSession, out: str, database: str) -> None:
    """Stage 4: export the six answers from the published summary table."""
    avg = spark.table(f"{database}.avg_ratings")
    for name, df in answers(avg).items():
        sinks.export_delimited(df, f"{out}/exports/{name}")


def run(
    spark: SparkSession,
    src: StudyInputs,
    out: str,
    database: str = "market",
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) the study into ``out``; returns the ``avg_ratings``
    table. Finished stages are skipped; ``stop_after`` ends the run after
    the named stage by raising :class:`StoppedRun`."""
    steps = {
        "ingest": lambda: ingest(spark, src, out),
        "unify": lambda: unify(spark, out),
        "publish": lambda: publish(spark, out, database),
        "export": lambda: export(spark, out, database),
    }
    for stage in STAGES:
        # Catalog entries may be gone, or stand for another run, after a restart.
        if not _done(spark, out, stage) or (stage == "publish" and not _published(spark, out, database)):
            steps[stage]()
            _mark(spark, out, stage)
        if stage == stop_after:
            raise StoppedRun(stage)
    return spark.table(f"{database}.avg_ratings")


def exported_lines(spark: SparkSession, out: str) -> DataFrame:
    """``question, line`` for every exported answer line."""
    parts = [
        spark.read.text(f"{out}/exports/{q}").select(F.lit(q).alias("question"), F.col("value").alias("line"))
        for q in QUESTIONS
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Jobs over a folder of raw tables.


def market_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean run from the raw tables; returns the ``avg_ratings`` rows."""
    return run(spark, StudyInputs.from_folder(data_dir), run_folder(spark, "market_study"))


def market_study_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after ingest, resumed and stopped after publishing, then
    resumed to the end; equal to one clean run."""
    src = StudyInputs.from_folder(data_dir)
    out = run_folder(spark, "market_study_rerun")
    for stop in ("ingest", "publish", None):
        try:
            result = run(spark, src, out, stop_after=stop)
        except StoppedRun:
            continue
    return result


def publish_rating_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify, publish twice (a rerun must not change the tables), and return
    the rows of the loaded ``ratings`` table."""
    src = StudyInputs.from_folder(data_dir)
    out = run_folder(spark, "publish_rating_tables")
    ingest(spark, src, out)
    unify(spark, out)
    publish(spark, out, "market")
    publish(spark, out, "market")
    return spark.table("market.ratings")


def export_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six answers exported as text; returns the exported lines."""
    out = run_folder(spark, "export_insights")
    run(spark, StudyInputs.from_folder(data_dir), out)
    return exported_lines(spark, out)


def partitioned_summary_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary partitioned by company, sorted by title inside each
    file, and read the 'netflix' partition back by partition filter."""
    out = run_folder(spark, "avg_ratings_by_company")
    avg = inputs.avg_ratings(spark, data_dir)
    # Sorting each task's rows by (company, title) satisfies the writer's
    # per-partition ordering, so files come out sorted by title without a
    # shuffle that would put a whole company into one task.
    (
        avg.sortWithinPartitions("company", "title")
        .write.mode("overwrite")
        .partitionBy("company")
        .parquet(out)
    )
    back = spark.read.parquet(out).where(F.col("company") == "netflix")
    return back.select("avg_rating", "year", "title", "company")


# Reference SQL (DuckDB) stating what each job returns, for tests.
MARKET_STUDY_SQL = sql_base.BASE + "\nSELECT avg_rating, year, title, company FROM avg_ratings"
MARKET_STUDY_RERUN_SQL = MARKET_STUDY_SQL
PUBLISH_RATING_TABLES_SQL = sql_base.BASE + "\nSELECT rating, year, substr(title, 1, 60) AS title, company FROM unified"
PARTITIONED_SUMMARY_LAYOUT_SQL = (
    sql_base.BASE + "\nSELECT avg_rating, year, title, company FROM avg_ratings WHERE company = 'netflix'"
)
_TXT = "COALESCE(CAST({} AS VARCHAR), '')"
EXPORT_INSIGHTS_SQL = sql_base.BASE + f"""
, a AS (SELECT * FROM avg_ratings WHERE company = 'amazon'),
  b AS (SELECT * FROM avg_ratings WHERE company = 'netflix'),
  q1 AS (SELECT company, COUNT(title) AS n_titles FROM avg_ratings GROUP BY company),
  q2 AS (SELECT CASE WHEN base > 0 THEN CAST(((2000 * pairs + base) // (2 * base)) / 1000.0 AS DECIMAL(20,3)) END AS v
         FROM (SELECT COUNT(*) AS pairs FROM a JOIN b ON a.title = b.title), (SELECT COUNT(*) AS base FROM a)),
  h AS (SELECT company, CAST(avg_rating * 100 AS BIGINT) AS h FROM avg_ratings),
  q3 AS (SELECT company, CASE WHEN COUNT(h) > 0
                THEN CAST(((2 * SUM(h) + COUNT(h)) // (2 * COUNT(h))) / 100.0 AS DECIMAL(3,2)) END AS g
         FROM h GROUP BY company),
  q4 AS (SELECT company, year FROM (
           SELECT company, year, ROW_NUMBER() OVER (PARTITION BY company ORDER BY COUNT(year) DESC,
                  year ASC NULLS LAST) AS rn FROM avg_ratings GROUP BY company, year) WHERE rn = 1),
  q5 AS (SELECT x.title, x.avg_rating FROM a x WHERE x.avg_rating >= 4
         AND NOT EXISTS (SELECT 1 FROM b y WHERE y.title = x.title)),
  q6 AS (SELECT x.title, x.avg_rating FROM b x WHERE x.avg_rating >= 4
         AND NOT EXISTS (SELECT 1 FROM a y WHERE y.title = x.title))
SELECT 'catalog_size' AS question, {_TXT.format("company")} || '|' || {_TXT.format("n_titles")} AS line FROM q1
UNION ALL SELECT 'catalog_overlap', {_TXT.format("v")} FROM q2
UNION ALL SELECT 'global_average', {_TXT.format("company")} || '|' || {_TXT.format("g")} FROM q3
UNION ALL SELECT 'most_common_year', {_TXT.format("company")} || '|' || {_TXT.format("year")} FROM q4
UNION ALL SELECT 'best_exclusives_amazon', {_TXT.format("title")} || '|' || {_TXT.format("avg_rating")} FROM q5
UNION ALL SELECT 'best_exclusives_netflix', {_TXT.format("title")} || '|' || {_TXT.format("avg_rating")} FROM q6"""
