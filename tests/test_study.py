"""The whole run, its restart behaviour and its side outputs."""

import pytest
from pyspark.sql import functions as F

from reelscope.plans import catalog, ingest, study
from reelscope.session import run_folder
from tests.compare import diff, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


def test_market_study_equals_summary(spark, sf_dir):
    got = rows_of_spark(study.market_study(spark, sf_dir))
    want = rows_of_sql(sf_dir, catalog.AVERAGE_RATINGS_SQL)
    assert got == want, diff(got, want)


def test_rerun_with_half_written_stage(spark, sf_dir):
    src = study.StudyInputs.from_folder(sf_dir)
    out = run_folder(spark, "test_rerun")
    with pytest.raises(study.StoppedRun):
        study.run(spark, src, out, stop_after="ingest")
    # Simulate a unify write that died before committing: files, no _SUCCESS.
    spark.range(3).write.mode("overwrite").parquet(f"{out}/unified")
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/unified/_SUCCESS")
    fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(fs_path, False)
    assert not study.is_complete(spark, f"{out}/unified")
    result = study.run(spark, src, out)
    again = study.run(spark, src, out)
    want = rows_of_sql(sf_dir, catalog.AVERAGE_RATINGS_SQL)
    assert rows_of_spark(result) == want
    assert rows_of_spark(again) == want
    unified = spark.read.parquet(f"{out}/unified")
    assert rows_of_spark(unified) == rows_of_sql(sf_dir, ingest.UNIFY_RATINGS_SQL)


def test_exports_match_answers(spark, sf_dir):
    lines = study.export_insights(spark, sf_dir)
    got = {}
    for r in lines.collect():
        got.setdefault(r.question, []).append(r.line)
    assert set(got) == set(study.QUESTIONS)
    assert all("|" in line for line in got["best_exclusives_netflix"])
    assert all(line.split("|")[1].count(".") == 1 and len(line.split("|")[1].split(".")[1]) == 2
               for line in got["best_exclusives_amazon"])
    [overlap] = got["catalog_overlap"]
    assert len(overlap.split(".")[1]) == 3


def test_publish_twice_is_idempotent(spark, sf_dir):
    rows = study.publish_rating_tables(spark, sf_dir)
    unified = rows_of_sql(sf_dir, ingest.UNIFY_RATINGS_SQL.replace(
        "SELECT company, title, year, rating FROM unified",
        "SELECT rating, year, substr(title, 1, 60), company FROM unified"))
    assert rows_of_spark(rows) == unified
    assert rows_of_spark(spark.table("market.avg_ratings")) == rows_of_sql(sf_dir, catalog.AVERAGE_RATINGS_SQL)


def test_partitioned_layout_prunes(spark, sf_dir):
    df = study.partitioned_summary_layout(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(company" in plan
    want = rows_of_sql(sf_dir, catalog.AVERAGE_RATINGS_SQL)
    want = type(want)({k: v for k, v in want.items() if k[3] == "netflix"})
    assert rows_of_spark(df) == want
    assert df.where(F.col("company") != "netflix").count() == 0


def test_finished_publishing_is_skipped(spark, sf_dir, monkeypatch):
    published = []
    publish = study.publish
    monkeypatch.setattr(study, "publish", lambda spark, out, database: (published.append(out), publish(spark, out, database)))
    src = study.StudyInputs.from_folder(sf_dir)
    first, second = run_folder(spark, "test_publish"), run_folder(spark, "test_publish")
    for out in (first, first, second, first):
        study.run(spark, src, out, database="skipped")
    # The tables are written again only where another run took their place.
    assert published == [first, second, first]
