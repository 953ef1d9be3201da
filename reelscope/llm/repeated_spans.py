"""Remove passages that stand earlier in the corpus, by a blockwise suffix sort.

Two suffixes that tie on their first ``width`` bytes start with the same passage.
Sorting all suffixes of a corpus would move every text ``width`` times over, so the
order is found by blocks, with the help of a cover sample:

* The sample is chosen by content: of the short strings inside each window of
  ``width`` bytes, the one with the smallest hash. As with a difference cover, equal
  windows hold a sampled position at the same offset. About one position in 35 is
  sampled.
* The sample's rank stands for the long tie: suffixes next to each other that reach
  the same sampled position form a run, and one hash ranks the run's whole content.
* Suffixes fall into blocks by the string at their sampled position. A block is
  sorted by content rank and place. All but the first run of a rank are repeats.
  Only where one block holds several ranks, its first runs are compared suffix by
  suffix.

The result is exact up to collisions of 64-bit hashes, and no task holds more than a
bounded piece of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.batches import lean
from reelscope.llm.shingles import MULTIPLIER, mixed, text_buffer
from reelscope.session import free_shuffles, written

ANCHOR = 32
PIECE = 1 << 18
_LAST = (1 << 63) - 1
_RUN = "block long, content long, doc long, text_no long, start long, length int, repeats boolean"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100,
                   whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``width`` bytes (over 32) that also
    starts earlier: in a document of smaller id, or further left in the same one. One
    row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the other bytes in order.

    A NULL text is empty. Rows without an id come after all others. Rows that share an
    id are ordered by a checksum of their texts, and equal rows don't repeat each
    other. Other columns are ignored.

    With ``whole_characters``, characters that are covered in part stay, so that
    ``kept`` is text again."""
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_no"),
        F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("id"),
    )
    runs = texts.drop("id").mapInArrow(lambda batches: _runs(batches, width), _RUN)
    place = ["doc", "text_no", "start"]
    block = Window.partitionBy("block")
    by_content = block.orderBy("content", *place)
    found = written(
        runs.withColumn("previous", F.lag("content").over(by_content))
        .withColumn("neighbour", F.lag(F.struct(*place)).over(by_content))
        .withColumn("several", F.max("content").over(block) != F.min("content").over(block))
        .withColumn("leads", F.col("previous").isNull() | (F.col("previous") != F.col("content")))
        .withColumn("repeats", F.col("repeats") | (~F.col("leads") & (F.col("neighbour") != F.struct(*place))))
        .where(F.col("repeats") | (F.col("leads") & F.col("several")))
        .select("block", *place, "length", "repeats"), "repeated-runs"
    )
    # Each step shuffles about as much as all texts hold, so none keeps its files for the next.
    free_shuffles(spark)
    # First runs of blocks with several ranks: sort the suffixes of one block at a time.
    # The runs carry their bytes to their block, and are taken apart only there.
    open_runs = written(
        found.where(~F.col("repeats")).groupBy("doc", "text_no")
        .agg(F.collect_list(F.struct("block", "start", "length")).alias("runs")), "open-runs"
    )
    by_place = Window.partitionBy("block", "content").orderBy(*place)
    repeated = (
        texts.drop("id").join(open_runs, ["doc", "text_no"])
        .select("doc", "text_no", "text", F.explode("runs").alias("run"))
        .select("doc", "text_no", "run.*", F.expr(f"substring(text, run.start + 1, run.length + {width - 1})").alias("bytes"))
        .repartition("block")
        .select("block", "doc", "text_no", F.col("start").alias("first"), "bytes", F.explode(F.expr("sequence(0, length - 1)")).alias("at"))
        .select("block", "doc", "text_no", (F.col("first") + F.col("at")).alias("start"),
                F.xxhash64(F.expr(f"substring(bytes, at + 1, {width})")).alias("content"))
        .withColumn("neighbour", F.lag(F.struct(*place)).over(by_place))
        .where(F.col("neighbour") != F.struct(*place)).select(*place, F.lit(1).alias("length"))
    )
    gone = written(
        found.where("repeats").select(*place, "length").unionByName(repeated)
        .groupBy("doc", "text_no").agg(F.collect_list(F.struct("start", "length")).alias("runs")), "removed-runs"
    )
    free_shuffles(spark)
    schema = f"id {dict(docs.dtypes)[id_col]}, n_bytes long, n_removed long, n_spans long, kept binary"
    return (
        texts.join(gone, ["doc", "text_no"], "left").select("id", "text", "runs")
        .mapInArrow(lambda batches: _cut(batches, width, whole_characters), schema).withColumnRenamed("id", id_col)
    )


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up = np.full(size, MULTIPLIER, np.uint64)
    down = np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``_hash_between`` reads the hash of any substring."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(2 * PIECE)[0][: len(data)], out=sums[1:])
    return sums


def _hash_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _powers(2 * PIECE)[1][start])


@lean
def _runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes that reach the same sampled position."""
    for batch in batches:
        data, bounds = text_buffer(batch.column("text"))
        parts = [_runs_of(data, bounds, at, width) for at in range(int(bounds[0]), int(bounds[-1]) - width + 1, PIECE)]
        if not parts:
            continue
        block, content, start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
        row = np.searchsorted(bounds, start, side="right") - 1
        doc, text_no = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "text_no"))
        start = start - bounds[row]
        # A run that this batch holds in an earlier place needs no other: it is spread by its place.
        order = np.lexsort((start, text_no, doc, content))
        same = np.concatenate(([False], content[order][1:] == content[order][:-1]))
        same &= np.concatenate(([False], (np.diff(doc[order]) != 0) | (np.diff(text_no[order]) != 0) | (np.diff(start[order]) != 0)))
        repeats = np.zeros(len(order), bool)
        repeats[order] = same
        block = np.where(repeats, mixed((doc ^ (start << 20)).view(np.uint64)), block)
        for low in range(0, len(block), 200_000):
            cut = slice(low, low + 200_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[cut]) for x in (block.view(np.int64), content.view(np.int64), doc, text_no, start, length.astype(np.int32), repeats)],
                names=["block", "content", "doc", "text_no", "start", "length", "repeats"],
            )


def _runs_of(data: np.ndarray, bounds: np.ndarray, at: int, width: int) -> tuple[np.ndarray, ...]:
    """The runs among the suffixes that start in ``data[at:at + PIECE]``."""
    piece = data[at:min(at + PIECE + width - 1, int(bounds[-1]))]
    sums = _sums(piece)
    places = np.arange(len(piece) + 1)
    short = _hash_between(sums, places[:-ANCHOR], places[ANCHOR:])
    low_bits = np.uint64(2 * PIECE - 1)
    least = (short & ~low_bits) | places[:len(short)].astype(np.uint64)
    reach, span = 1, width - ANCHOR + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    sampled = (least & low_bits).astype(np.int64)
    first, last = np.searchsorted(bounds, [at, at + len(sampled)], side="right")
    ends = np.clip(bounds[first:last + 1] - at, 0, len(sampled))
    inside = np.ones(len(sampled), bool)
    for end in (bounds[first:last + 1] - at).tolist():
        inside[max(0, end - width + 1):max(0, end)] = False
    breaks = np.ones(len(sampled), bool)
    breaks[1:] = (sampled[1:] != sampled[:-1]) | (inside[1:] != inside[:-1])
    breaks[ends[ends < len(sampled)]] = True
    starts = np.flatnonzero(breaks)
    lengths = np.diff(np.append(starts, len(sampled)))
    starts, lengths = starts[inside[starts]], lengths[inside[starts]]
    content = _hash_between(sums, starts, starts + lengths + width - 1)
    content = mixed(content + lengths.astype(np.uint64))
    return short[sampled[starts]], content, starts + at, lengths


@lean
def _cut(batches: Iterator[pa.RecordBatch], width: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Cut the bytes under the given runs out of each text."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            whole = text.as_py() or b""
            if not runs.is_valid:
                removed.append(0)
                spans.append(0)
                kept.append(whole)
                continue
            starts, lengths = (runs.values.field(c).to_numpy().astype(np.int64) for c in ("start", "length"))
            order = np.argsort(starts)
            starts, ends = starts[order], np.maximum.accumulate((starts + lengths + width - 1)[order])
            opens = np.concatenate(([True], starts[1:] > ends[:-1]))
            closes = np.append(opens[1:], True)
            cuts = list(zip(starts[opens].tolist(), ends[closes].tolist(), strict=True))
            if whole_characters:
                cuts = [_inner_characters(whole, *cut) for cut in cuts]
            removed.append(sum(end - start for start, end in cuts))
            spans.append(len(cuts))
            edges = [0, *(x for cut in cuts for x in cut), len(whole)]
            kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        sizes = [len(x.as_buffer()) if x.is_valid else 0 for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _inner_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that begins and ends between UTF-8 characters."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
