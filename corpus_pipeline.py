"""Turn the raw ``documents`` table into packed training sequences.

Each stage takes what the one before it kept. Its result is written as Parquet and
read again, so that a lost executor never costs more than one stage.

Rows are told apart by the column ``corpus_row``, which the first stage adds, as ids may
be missing or repeated. Its values follow the ids, so the row of smallest id counts as the
original. A column of that name which no stage made is replaced. Texts that are NULL or
empty pass every stage, and an empty table gives an empty result. Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import line_runs, ngram_join, packing, repeated_spans, toxicity
from reelscope.session import free_shuffles, load_table, run_folder


KEY = "corpus_row"
_MADE = {"made_by": "corpus_pipeline"}


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique key in the order of ``doc_id``, NULL last.

    Where every row has an id of its own, that is the key. Otherwise the table is sorted
    and written first, so that a row has the same key wherever it is read."""
    if KEY in docs.columns and docs.schema[KEY].metadata == _MADE:
        return docs
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(KEY, F.col("doc_id").cast("long").alias(KEY, metadata=_MADE))
    folder = run_folder(docs.sparkSession, "row-keys")
    order = [F.asc_nulls_last("doc_id"), F.asc(KEY)]
    sorted_rows = docs.withColumn(KEY, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    keyed = sorted_rows.withColumn(KEY, F.monotonically_increasing_id().alias(KEY, metadata=_MADE))
    keyed.write.parquet(folder)
    return docs.sparkSession.read.schema(keyed.schema).parquet(folder)


def _key_batches(docs: DataFrame) -> list[DataFrame]:
    """``docs`` as four tables of successive keys. Where rows lie in key order, each of
    these reads only its own part of the files."""
    cuts = docs.agg(F.percentile_approx(KEY, [0.25, 0.5, 0.75])).first()[0] or []
    key = F.col(KEY)
    limits = sorted(set(cuts))
    first = [docs.where(key <= limits[0])] if limits else [docs]
    return first + [docs.where((key > low) & (key <= high)) for low, high in zip(limits, limits[1:])] + [docs.where(key > x) for x in limits[-1:]]


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the texts in ``kept``, and ``n_chars`` as their length."""
    return (
        docs.drop("text", "n_chars").join(texts.select(KEY, F.col("kept").cast("string").alias("text")), KEY)
        .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
    )


def _chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(keys, KEY, "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    docs = with_row_keys(docs)
    scores = toxicity.score_documents(docs, load_table(spark, sf_dir, "labels"), key_col=KEY)
    return _chosen(docs, scores.where("predicted = 0"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    free_shuffles(spark)
    docs = with_row_keys(docs)
    return _with_text(docs, line_runs.drop_common_lines(_key_batches(docs), id_col=KEY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and all documents without words."""
    free_shuffles(spark)
    docs = with_row_keys(docs)
    return _chosen(docs, ngram_join.link_documents(docs, id_col=KEY).where(f"{KEY} = component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand in an earlier one."""
    free_shuffles(spark)
    docs = with_row_keys(docs)
    return _with_text(docs, repeated_spans.remove_repeats(docs, id_col=KEY, whole_characters=True))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, each with its place in a training sequence."""
    free_shuffles(spark)
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
