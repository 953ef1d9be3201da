"""The corpus pipeline on made-up documents: odd rows, clashing columns and whole runs."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def made_up_texts(n, words=60):
    rng = random.Random(2)
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words)) for _ in range(n)]


def rows_of(pairs):
    return [(k, t, "en", "web", len(t or "")) for k, t in pairs]


def staged(spark, docs, folder):
    """The table after the first four stages, and its size after each."""
    sizes = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        sizes.append(docs.count())
    return docs, sizes


def test_missing_and_repeated_ids(spark, tmp_path):
    texts = made_up_texts(6)
    pairs = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (None, texts[4]), (None, texts[5]), (None, texts[0]), (4, None)]
    spark.createDataFrame([(1, 1, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    # The clashing column has equal values, which must not be taken for keys.
    docs = spark.createDataFrame(rows_of(pairs), SCHEMA).withColumn(corpus_pipeline.KEY, F.lit(7))
    docs, sizes = staged(spark, docs, tmp_path)
    assert sizes == [9, 9, 7, 7]
    kept = sorted(((r.doc_id or 9, r.text or "") for r in docs.collect()))
    assert kept == sorted([(1, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (9, texts[4]), (9, texts[5]), (4, "")])


def test_whole_run(spark, tmp_path):
    texts = made_up_texts(12)
    # Made-up insults; the labels teach them.
    toxic = [f"{t} you idiot" for t in made_up_texts(30, 8)]
    pairs = list(enumerate([*texts, *toxic]))
    spark.createDataFrame(rows_of(pairs), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 12)) for k, _ in pairs], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(12))
    assert len({r.sequence_id for r in packed}) == 1 + sum(r.length for r in packed) // 4096


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_stage_counts_only_its_own_rows(spark, tmp_path):
    texts = [f"shared line\n{t}" for t in made_up_texts(12)]
    spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert not corpus_pipeline.drop_lines(spark, docs.where("doc_id < 5"), "").where("text not like 'shared line%'").collect()
    keyed = corpus_pipeline.with_row_keys(docs)
    assert not corpus_pipeline.drop_lines(spark, keyed.where("doc_id < 5"), "").where("text not like 'shared line%'").collect()
    assert corpus_pipeline.drop_lines(spark, keyed, "").where("text like 'shared line%'").count() == 0
