"""Reject text that is repetitive or random, by how well it compresses.

How far a text shrinks depends on its length, so texts are compared with those of about
their length. What is usual there comes from the whole corpus: each group of copies and
near copies counts as one text, and bands of length are fitted together with their
neighbours, so no text sets its own limit. Texts are also compressed in chunks of one
size, so that a repetitive or random stretch inside of a long text shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.shingles import MULTIPLIER, WordHashes, mixed, windows
from reelscope.llm.sides import ids_side
from reelscope.session import run_folder

CHUNK = 2048
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8
NEAR_WIDTH = 3
# Near copies agree in most of their minimum hashes, and hardly any two share none.
SEEDS = np.arange(1, 9, dtype=np.uint64) * np.uint64(MULTIPLIER)
# Texts that a band is judged by at least, and steps of the logarithm of their ratios.
FITTED_TEXTS = 200
STEPS = 500
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, "
    "ratio double, low double, high double, digest long, mins array<long>"
)


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, repeat_percent: int = 30,
    spread: float = 5.0, chunk_limits: tuple[float, float] = (1.3, 4.0),
) -> DataFrame:
    """Measure every text and decide whether to keep it. One row per input row: the id,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    (words in 8-word windows that occur twice), ``base_failed``, ``kept`` and ``ratio``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``repeat_percent`` of them in repeated windows. Others are kept if their ratio lies
    within ``spread`` times the interquartile range (at least a tenth of the median)
    around the median for their length, and all their chunks within ``chunk_limits``. The
    end of a text is in a full chunk too; texts shorter than half a chunk have none. Bands
    are a quarter of a doubling of length wide. A NULL text has no words and fails.
    Other columns are ignored."""
    schema = f"id {dict(docs.dtypes)[id_col]}, {_MEASURES}"
    folder = run_folder(docs.sparkSession, "compression")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(_measured, schema).write.parquet(folder)
    measures = (
        docs.sparkSession.read.schema(schema).parquet(folder)
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))
        .withColumn("band", F.floor(4 * F.log2(F.col("n_bytes") + 1)))
    )
    bands = docs.sparkSession.createDataFrame(_limits(measures.where(~F.col("base_failed")), spread), "band long, usual double, reach double")
    fits = (F.abs(F.col("ratio") - F.col("usual")) <= F.col("reach")) & (F.col("low") >= chunk_limits[0]) & (F.col("high") <= chunk_limits[1])
    return measures.join(F.broadcast(bands), "band", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"), "ratio",
    )


def _limits(measures: DataFrame, spread: float) -> list[tuple[int, float, float]]:
    """Band, usual ratio and allowed distance from it, for each band of ``measures``."""
    texts = measures.groupBy("digest").agg(F.first("band").alias("band"), F.first("ratio").alias("ratio"), F.first("mins").alias("mins")).checkpoint()
    members = texts.select("digest", F.posexplode("mins").alias("seed", "least"))
    crowds = members.groupBy("seed", "least").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    alike = members.join(ids_side(crowds), ["seed", "least"]).groupBy("digest").agg((F.sum("n") / len(SEEDS)).alias("alike"))
    counts = (
        texts.join(alike, "digest", "left").groupBy("band", F.round(STEPS * F.log("ratio")).cast("long").alias("step"))
        .agg(F.sum(1 / F.greatest(F.lit(1.0), F.coalesce("alike", F.lit(1.0)))).alias("weight")).orderBy("band", "step").collect()
    )
    if not counts:
        return []
    band, step, weight = (np.array(c, float) for c in zip(*counts, strict=True))
    return fitted_limits(band, np.exp(step / STEPS), weight, spread)


def fitted_limits(band: np.ndarray, ratio: np.ndarray, weight: np.ndarray, spread: float) -> list[tuple[int, float, float]]:
    """Limits for each band from the nearest bands that hold ``FITTED_TEXTS`` texts, its
    direct neighbours at least. A line through the medians of these bands, with the median of
    all slopes between two of them, takes out how ratios change with length."""
    bands = np.unique(band)
    middle = np.array([quantiles(ratio[band == b], weight[band == b], [0.5])[0] for b in bands])
    total = np.array([weight[band == b].sum() for b in bands])
    limits = []
    for b in bands:
        far = np.abs(bands - b)
        reach = max(1, next((d for d in np.unique(far) if total[far <= d].sum() >= FITTED_TEXTS), far.max()))
        near = np.flatnonzero(far <= reach)
        i, j = (near[k] for k in np.triu_indices(len(near), 1))
        slope = quantiles((middle[j] - middle[i]) / (bands[j] - bands[i]), total[i] * total[j], [0.5])[0] if len(i) else 0.0
        used = np.abs(band - b) <= reach
        low, usual, high = quantiles(ratio[used] - slope * (band[used] - b), weight[used], [0.25, 0.5, 0.75])
        limits.append((int(b), float(usual), float(max(spread * (high - low), usual / 10))))
    return limits


def quantiles(values: np.ndarray, weights: np.ndarray, shares: list[float]) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    below = np.cumsum(weights[order])
    return values[order][np.minimum(np.searchsorted(below, np.array(shares) * below[-1]), len(values) - 1)]


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WIDTH) -> int:
    """Number of words inside of word windows that occur twice or more."""
    found = windows(hashes, width)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(found), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:len(found)] += again
    edges[width:] -= again
    return int((edges.cumsum()[:-1] > 0).sum())


def chunks_of(text: bytes) -> list[bytes]:
    """The chunks of a text. The last one reaches back so that it is as long as the others.
    Texts of less than half a chunk have none, as their limits depend on their length."""
    if len(text) <= CHUNK:
        return [text] if len(text) > CHUNK // 2 else []
    return [text[k:k + CHUNK] for k in range(0, len(text) - CHUNK, CHUNK)] + [text[-CHUNK:]]


def least_hashes(hashes: np.ndarray) -> list[int]:
    """The least hash of all short word windows, for each of ``SEEDS``."""
    found = windows(hashes, NEAR_WIDTH)
    return [int(mixed(found ^ seed).min() >> np.uint64(1)) for seed in SEEDS] if len(found) else []


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache, compressor = WordHashes(), zstandard.ZstdCompressor(level=3)

    def ratio(data: bytes) -> float:
        return len(data) / len(compressor.compress(data))

    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or b""
            words = text.split()
            joined = b"".join(words)
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            hashes = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
            chunks = [ratio(chunk) for chunk in chunks_of(text)] or [2.0]
            rows.append((
                len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                repeated_words(hashes), len(text), ratio(text), min(chunks), max(chunks), xxhash.xxh3_64_intdigest(text) >> 1, least_hashes(hashes),
            ))
        names = [f.split()[0] for f in _MEASURES.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.float64()] * 3 + [pa.int64(), pa.list_(pa.int64())]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *names])
