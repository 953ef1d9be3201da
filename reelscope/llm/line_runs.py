"""Remove lines that many documents share.

The lines seen so far are kept as sorted runs of ``(key, documents)``, one run for
each batch of documents. When a level holds ``fan_in`` runs they are merged into one
run of the next level, so a line is rewritten only as often as there are levels. Once
all batches are added, the runs are summed up: lines whose documents reach the limit go
from every batch, the others stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.batches import lean
from reelscope.session import run_folder


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip().lower()


class LineRuns:
    """Levelled runs of line hashes under ``folder``. ``runs`` lists them as
    ``(level, path)``; pass the list again to go on with an earlier store."""

    def __init__(self, spark: SparkSession, folder: str, runs: list[tuple[int, str]] | None = None, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.runs = list(runs or [])
        self.written = len(self.runs)

    def add(self, keys: DataFrame) -> None:
        """Add the lines of one batch: a row ``key`` for each document and line."""
        self._write(0, keys.groupBy("key").agg(F.count(F.lit(1)).alias("documents")))
        level = 0
        while len(full := [path for at, path in self.runs if at == level]) >= self.fan_in:
            self._write(level + 1, self._merged(full))
            self.runs = [run for run in self.runs if run[1] not in full]
            level += 1

    def common(self, min_documents: int) -> DataFrame:
        """Keys of the lines found in at least ``min_documents`` documents."""
        return self._merged([path for _, path in self.runs]).where(F.col("documents") >= min_documents).select("key")

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("key long, documents long").parquet(*paths)
        return runs.groupBy("key").agg(F.sum("documents").alias("documents"))

    def _write(self, level: int, counts: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        counts.repartitionByRange("key").sortWithinPartitions("key").write.parquet(path)
        self.runs.append((level, path))
        self.written += 1


def drop_common_lines(
    batches: list[DataFrame], id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_chars: int = 1,
) -> DataFrame:
    """Drop each line whose key has at least ``min_chars`` characters and is found
    in at least ``min_documents`` documents of all ``batches``. One row per input row:
    the id, ``n_lines``, ``n_dropped`` and ``kept``, the other lines joined by line ends.

    A NULL or empty text is one empty line. Every row counts as a document, also one
    that repeats another or has no id. Other columns are ignored."""
    spark = batches[0].sparkSession
    folder = run_folder(spark, "line-runs")
    store = LineRuns(spark, folder)
    texts = [b.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")) for b in batches]
    for n, batch in enumerate(texts):
        batch.mapInArrow(lambda rows: _keys(rows, min_chars), "id long, key long").write.parquet(f"{folder}/keys-{n}")
        store.add(spark.read.schema("id long, key long").parquet(f"{folder}/keys-{n}"))
    keys = spark.read.schema("id long, key long").parquet(*(f"{folder}/keys-{n}" for n in range(len(texts))))
    marked = (
        keys.join(store.common(min_documents), "key")
        .groupBy(F.col("id").alias("marked")).agg(F.collect_set("key").alias("common"))
    )
    whole = texts[0]
    for batch in texts[1:]:
        whole = whole.unionByName(batch)
    return (
        whole.join(marked, F.col("id").eqNullSafe(F.col("marked")), "left").select("id", "text", "common")
        .mapInArrow(_cleaned, "id long, n_lines long, n_dropped long, kept binary")
        .select(F.col("id").alias(id_col), "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept"))
    )


def _hash(key: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(key)
    return value - (1 << 64) if value >> 63 else value


@lean
def _keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """The distinct line keys of each document, as hashes."""
    for batch in batches:
        at, keys = [], []
        for n, text in enumerate(batch.column("text")):
            found = {line_key(x) for x in (text.as_py() or b"").split(b"\n")}
            hashes = [_hash(x) for x in found if len(x) >= min_chars and (min_chars < 2 or len(x.decode()) >= min_chars)]
            keys += hashes
            at += [n] * len(hashes)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())), pa.array(keys, pa.int64())], names=["id", "key"])


@lean
def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, dropped, kept = [], [], []
        for text, common in zip(batch.column("text"), batch.column("common").to_pylist(), strict=True):
            text = text.as_py() or b""
            own = text.split(b"\n")
            rest = own
            if common:
                gone = set(common)
                rest = [x for x in own if not (key := line_key(x)) or _hash(key) not in gone]
            lines.append(len(own))
            dropped.append(len(own) - len(rest))
            kept.append(text if len(rest) == len(own) else b"\n".join(rest))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "n_lines", "n_dropped", "kept"],
        )
