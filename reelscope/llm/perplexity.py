"""Tell clean text from junk by its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of runs of four characters.
Characters are folded into 64 classes: letters regardless of case, one class for upper
case, and classes for digits, white space, single punctuation marks and parts of other
characters. There are at most 64**4 runs, so the counts of a corpus of any size fit
into one table, which is sent to all tasks. Counting is shared out by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.sides import ids_side
from reelscope.session import run_folder

ORDER = 4
CLASSES = 64


def _classes() -> np.ndarray:
    """The class of each byte. Class 0 stands before a text."""
    table = np.zeros(256, np.uint32)
    table[:32] = 1
    table[ord(" ")], table[ord("\n")] = 2, 3
    table[33:127] = 4
    for k, mark in enumerate(".,;:!?'\"()-/|#%$&*@=_<>", 5):
        table[ord(mark)] = k
    table[ord("0"):ord("9") + 1] = 28
    table[ord("A"):ord("Z") + 1] = 29
    table[ord("a"):ord("z") + 1] = np.arange(30, 56)
    table[128:] = 56 + np.arange(128) % 8
    return table


_CLASS = _classes()


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
    label_col: str = "quality", quantile: float = 0.99, margin: float = 1.5,
) -> DataFrame:
    """Perplexity of every text under a model of the texts labelled 1. One row per input
    row: the id, the language, ``perplexity``, ``threshold`` and ``kept``.

    A text is kept if its perplexity is at most ``margin`` times the ``quantile`` of the
    trusted texts of its language, or of all trusted texts where its language has none.
    NULL is a language of its own. Texts without characters have no perplexity and are
    kept, and so is everything if no text is trusted. Other columns are ignored."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).cast("binary").alias("text"))
    trusted = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct().checkpoint()
    counts = (
        texts.join(ids_side(trusted), "id", "left_semi").select("text").mapInArrow(_runs, "run long, n long")
        .groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    )
    costs = spark.sparkContext.broadcast(kneser_ney_costs(counts["run"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [float(np.exp(costs.value[runs].mean(dtype=np.float64))) if len(runs := _runs_of(text)) else None
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("language"), pa.array(found, pa.float64())], names=["id", "language", "perplexity"]
            )

    kinds = dict(docs.dtypes)
    schema = f"id {kinds[id_col]}, language {kinds[language_col]}, perplexity double"
    folder = run_folder(spark, "perplexity")
    texts.mapInArrow(scored, schema).write.parquet(f"{folder}/scores")
    scores = spark.read.schema(schema).parquet(f"{folder}/scores")
    known = scores.join(trusted, "id", "left_semi")
    limit = F.lit(margin) * F.percentile_approx("perplexity", quantile, 10_000)
    own = known.groupBy(F.col("language").alias("of")).agg(limit.alias("own"))
    overall = known.agg(limit.alias("overall"))
    return (
        scores.join(own, F.col("language").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(overall))
        .withColumn("threshold", F.coalesce("own", "overall"))
        .select(F.col("id").alias(id_col), F.col("language").alias(language_col), "perplexity", "threshold",
                F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))
    )


def _runs_of(text: pa.BinaryScalar) -> np.ndarray:
    """The run of classes that ends at each byte of ``text``, as one number."""
    if not text.is_valid:
        return np.empty(0, np.int64)
    codes = np.concatenate((np.zeros(ORDER - 1, np.uint32), _CLASS[np.frombuffer(text.as_buffer(), np.uint8)]))
    return ((codes[:-3] * CLASSES + codes[1:-2]) * CLASSES + codes[2:-1]) * CLASSES + codes[3:]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 2000):
            runs, n = np.unique(np.concatenate([_runs_of(t) for t in batch.column("text")[low:low + 2000]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["run", "n"])


def kneser_ney_costs(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Negative log probability of the last class of every possible run, given the
    classes before it. Shorter runs count the different classes seen before them."""
    orders = [(runs, counts)]
    for order in range(ORDER - 1, 0, -1):
        orders.append(np.unique(orders[-1][0] % CLASSES ** order, return_counts=True))
    probability = np.full(CLASSES, 1 / CLASSES)
    for order, (found, n) in enumerate(reversed(orders), 1):
        once, twice, thrice, more = (max(1, int((n == k).sum())) for k in (1, 2, 3, 4))
        y = once / (once + 2 * twice)
        discounts = np.clip([0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * more / thrice], 0.05, [1, 0.95, 1.9, 2.85])
        taken = discounts[np.minimum(n, 3)]
        context = found // CLASSES
        contexts = CLASSES ** (order - 1)
        total = np.bincount(context, n, contexts)
        saved = np.bincount(context, taken, contexts)
        seen = total > 0
        weight = np.where(seen, saved / np.where(seen, total, 1), 1.0)
        # The shorter run is the longer one without its first class.
        shorter = probability if order == 1 else np.tile(probability, CLASSES)
        probability = shorter * np.repeat(weight, CLASSES)
        probability[found] += (n - taken) / total[context]
    return -np.log(probability).astype(np.float32)
