"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

The documents and their n-grams form a sparse 0/1 incidence matrix ``A``. Two
documents share as many n-grams as their cell in ``A A'`` says. The join computes
the cells that can reach the wanted similarity and no others:

1. One pass summarises each document: set size, a digest of the set, a few
   minimum hashes, and how often each n-gram occurs in the corpus (hashed counters
   of a fixed size). Documents with equal sets become one row of the matrix.
2. Rows that agree in a minimum hash are held against a few drawn rows of their group,
   so a large group of near copies is joined up by few cells for each of its rows.
3. The columns of each row are ordered from rare to common. Two sets that are
   similar enough must share a column among the first ``n - ceil(t n) + 1`` of each.
   Only these columns are dealt out, by column, and those that hold no two rows
   still apart are dropped. In the others, each row brings a sketch of its whole set:
   1024 bits, each flipped by the columns that fall on it. Two sets differ in at least
   as many columns as their sketches do in bits, so sizes and sketches discard most
   pairs where they meet. Rows outside the main group of a common column are first
   held against the one of it with the nearest sketch, which joins up most that belong
   there. The pairs still apart accumulate the number of dealt columns they share, and
   those whose count rules the similarity out are discarded.
4. The exact overlap is then counted for the remaining cells.

The answer is exact: every pair at or above the threshold is linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.batches import lean
from reelscope.llm.shingles import MULTIPLIER, WordHashes, mixed, shingle_set, text_buffer
from reelscope.llm.sides import ids_side
from reelscope.operators.components import connected_components
from reelscope.session import free_shuffles, run_folder, stored

COUNTERS = 1 << 21
SLICE = 1 << 16
MIN_HASHES = 32
GROUPINGS = 4
ROUNDS = 3
BLOCK_ROWS = 2000
SKETCH_BITS = 1024
LONG_COLUMN = 64
_SUMMARY = "id long, n_shingles long, digest binary, mins array<int>, sketch binary, slice int, counts binary"
_POSTING = "column long, id long, component long, size int"


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
    percent: int = 75, posting_rows: int = 100_000,
) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least
    ``percent`` / 100. One row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.

    Texts that are NULL or without words have no n-grams and link with nothing.
    Rows that share an id count as one document that links where any of them
    does. A row with a NULL id gets a NULL component. Other columns are ignored.

    ``posting_rows`` bounds the rows of one column that meet in one task: a more
    common column is cut into square blocks of that size."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    folder = run_folder(spark, "ngram-join")
    texts.mapInArrow(lambda batches: _summaries(batches, width), _SUMMARY).write.parquet(f"{folder}/summaries")
    summary = spark.read.schema(_SUMMARY).parquet(f"{folder}/summaries")
    rows = summary.where("slice is null").select("id", "n_shingles", "digest", "mins", "sketch")
    common = spark.sparkContext.broadcast(_column_counts(summary))

    # One matrix row for each distinct set; its smallest id stands for it.
    classes = stored(
        rows.where("n_shingles > 0 and id is not null").groupBy("digest")
        .agg(F.min("id").alias("row"), F.min("mins").alias("mins"), F.min("sketch").alias("sketch"))
    )
    joined = spark.createDataFrame([], "id long, component long")
    for draw in range(ROUNDS):
        stars = stored(_drawn_pairs(classes, joined, draw))
        if stars.isEmpty():
            break
        joined = _joined_up(joined, _similar(texts, stars, width, percent))
    # The driver's memory grows with the steps it has seen, until it collects garbage.
    free_shuffles(spark)

    marked = stored(_labelled(classes, joined).select("id", "component").distinct())
    postings = texts.join(ids_side(marked), "id").mapInArrow(
        lambda batches: _postings(batches, width, percent, common.value, posting_rows), _POSTING
    )
    meeting = stored(postings.repartition("column").sortWithinPartitions("column").mapInArrow(
        lambda batches: _whole_columns(batches, _apart), _POSTING
    ))
    nearest = stored(_by_column(meeting, _labelled(classes, joined)).mapInArrow(
        lambda batches: _whole_columns(batches, lambda rows: _nearest(rows, percent)), "a long, b long"
    ).distinct())
    if not nearest.isEmpty():
        joined = _joined_up(joined, _similar(texts, nearest, width, percent))
    free_shuffles(spark)
    cells = (
        _by_column(meeting, _labelled(classes, joined))
        .mapInArrow(lambda batches: _whole_columns(batches, lambda rows: _pairs(rows, percent)), "a long, b long, larger long, total long")
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.max("larger").alias("larger"), F.max("total").alias("total"))
        # Past the dealt columns, a row has fewer than percent / 100 of its size left to share.
        .withColumn("most", F.col("shared") + F.ceil(F.lit(percent) * F.col("larger") / 100) - 1)
        .where(F.lit(100) * F.col("most") >= F.lit(percent) * (F.col("total") - F.col("most")))
        .select("a", "b")
    )
    links = _similar(texts, stored(cells), width, percent).unionByName(
        # Two different texts under one id tie their classes together.
        rows.where("n_shingles > 0").join(classes.select("digest", "row"), "digest")
        .where("id != row").select(F.col("row").alias("a"), F.col("id").alias("b")).distinct()
    )
    labels = _joined_up(joined, links)
    return (
        rows.join(labels, "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def _joined_up(joined: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``joined`` with more ``links (a, b)``. Each row's tie to its component
    stands for the links found before, so these aren't followed again."""
    return connected_components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links))


def _drawn_pairs(classes: DataFrame, joined: DataFrame, draw: int) -> DataFrame:
    """Pairs of a row and another of those that share a minimum hash with it, if the two
    are not joined up yet and agree in half of all minimum hashes. The first time, the
    other is the smallest, as copies tend to follow their original; later it is drawn.
    What this misses is left to the columns."""
    rows = classes.join(joined, classes["row"] == joined["id"], "left").select("row", "mins", F.coalesce("component", "row").alias("component"))
    keyed = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(GROUPINGS - 1))).alias("k")).withColumn("least", F.expr("mins[k]"))
    drawn = keyed.groupBy("k", "least").agg(
        F.min_by(F.struct("row", "mins", "component"), F.xxhash64("row", "k", F.lit(draw)) if draw else F.col("row")).alias("other"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("k", "least", "other")
    agreeing = F.expr(f"size(filter(zip_with(mins, other.mins, (x, y) -> x = y), same -> same)) >= {MIN_HASHES // 2}")
    return (
        keyed.join(drawn, ["k", "least"]).where((F.col("component") != F.col("other.component")) & agreeing)
        .select(F.least("row", "other.row").alias("a"), F.greatest("row", "other.row").alias("b")).distinct()
    )


def _labelled(classes: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of ``classes`` with the component that each is joined up in so far."""
    return classes.join(joined, classes["row"] == joined["id"], "left").select(
        F.col("row").alias("id"), F.coalesce("component", "row").alias("component"), "sketch"
    )


def _by_column(meeting: DataFrame, labelled: DataFrame) -> DataFrame:
    rows = meeting.drop("component").join(labelled, "id").select("column", "id", "component", "size", "sketch")
    return rows.repartition("column").sortWithinPartitions("column")


@lean
def _summaries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A summary row for each document, then this task's counts of hashed columns."""
    cache, counts = WordHashes(), np.zeros(COUNTERS, np.uint32)
    spread = mixed(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        sizes, digests, mins, sketches, columns = [], [], [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py(), width, cache)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            mins.append((_least(spread, found) >> np.uint64(33)).astype(np.int32) if len(found) else None)
            sketches.append(_sketch(found))
            columns.append(_counter(found))
        if columns:
            counts += np.bincount(np.concatenate(columns), minlength=COUNTERS).astype(np.uint32)
        yield _batch(_SUMMARY_SCHEMA, [batch.column("id"), sizes, digests, mins, sketches, [None] * len(sizes), [None] * len(sizes)])
    slices = range(COUNTERS // SLICE)
    none = [None] * len(slices)
    yield _batch(_SUMMARY_SCHEMA, [none, none, none, none, none, list(slices), [counts[k * SLICE:(k + 1) * SLICE].tobytes() for k in slices]])


_SUMMARY_SCHEMA = pa.schema([
    ("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("mins", pa.list_(pa.int32())),
    ("sketch", pa.binary()), ("slice", pa.int32()), ("counts", pa.binary()),
])
_POSTING_SCHEMA = pa.schema([
    ("column", pa.int64()), ("id", pa.int64()), ("component", pa.int64()), ("size", pa.int32()),
])


def _least(seeds: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The smallest product of each seed with any of ``columns``, a slice of them at a time."""
    return np.minimum.reduce([np.multiply.outer(seeds, columns[low:low + SLICE]).min(1) for low in range(0, len(columns), SLICE)])


def _counter(columns: np.ndarray) -> np.ndarray:
    """The counter that each hashed column falls on."""
    return (columns >> np.uint64(43)).astype(np.int64)


def _sketch(columns: np.ndarray) -> bytes:
    """Whether an odd number of ``columns`` falls on each bit."""
    bits = (columns % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS) & 1 == 1).tobytes()


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


def _column_counts(summary: DataFrame) -> np.ndarray:
    """Corpus-wide counts of the hashed columns, less the usual load of a counter.
    Their number is fixed, so they fit the driver and a broadcast at any size."""

    @lean
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[k] = totals.get(k, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([v.tobytes() for v in totals.values()], pa.binary())], names=["slice", "counts"]
        )

    parts = summary.where("slice is not null").select("slice", "counts").repartition("slice")
    counts = np.zeros(COUNTERS, np.uint32)
    for r in parts.mapInArrow(added, "slice int, counts binary").toLocalIterator():
        counts[r.slice * SLICE:(r.slice + 1) * SLICE] = np.minimum(np.frombuffer(r.counts, np.uint64), (1 << 32) - 1)
    usual = np.uint32(np.median(counts))
    return np.maximum(counts, usual) - usual


@lean
def _postings(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, common: np.ndarray, posting_rows: int
) -> Iterator[pa.RecordBatch]:
    """The columns of each row that a similar row must share one of."""
    cache = WordHashes()
    for batch in batches:
        parts = []
        for i, text in enumerate(batch.column("text")):
            found = shingle_set(text.as_py(), width, cache)
            size = len(found)
            if not size:
                continue
            load = common[_counter(found)]
            first = np.argsort(load, kind="stable")[: size - -(-percent * size // 100) + 1]
            columns = found[first]
            if load[first[-1]] > posting_rows:
                columns = _in_blocks(columns, load[first], posting_rows, int(found[0]))
            parts.append((columns, np.full(len(columns), i), np.full(len(columns), size, np.int32)))
        if not parts:
            continue
        columns, doc, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        for low in range(0, len(columns), 200_000):
            cut = slice(low, low + 200_000)
            of = pa.array(doc[cut])
            yield _batch(_POSTING_SCHEMA, [
                pa.array(columns[cut].view(np.int64)), batch.column("id").take(of), batch.column("component").take(of),
                pa.array(sizes[cut]),
            ])


def _in_blocks(columns: np.ndarray, loads: np.ndarray, posting_rows: int, seed: int) -> np.ndarray:
    """Deal a column of too many rows out to a triangle of blocks: rows are split
    into groups, and each pair of groups meets under a key of its own."""
    keys = []
    for column, load in zip(columns.tolist(), loads.tolist(), strict=True):
        groups = load // posting_rows + 1
        own = seed % groups
        for other in range(groups):
            pair = 0 if groups == 1 else 1 + min(own, other) * groups + max(own, other)
            keys.append((column + pair * MULTIPLIER) & 0xFFFFFFFFFFFFFFFF)
    return np.array(keys, np.uint64)


@lean
def _whole_columns(
    batches: Iterator[pa.RecordBatch], act: Callable[[list[np.ndarray]], Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """``act`` on the rows of whole columns. Rows arrive sorted by column; a column that
    runs on into the next batch is held back."""
    held = None
    for batch in batches:
        rows = [_sketches(c) if c.type == pa.binary() else c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        end = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        held = [x[end:] for x in rows]
        if end:
            yield from act([x[:end] for x in rows])
    if held is not None and len(held[0]):
        yield from act(held)


def _sketches(column: pa.Array) -> np.ndarray:
    data, ends = text_buffer(column)
    return np.frombuffer(data[ends[0]:ends[-1]].tobytes(), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _column_ends(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each column starts, its number of rows, and whether they are still apart."""
    column, component = rows[0], rows[2]
    starts = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
    apart = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
    return starts, np.diff(np.append(starts, len(column))), apart


def _apart(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The columns that hold rows which are not joined up yet."""
    _, lengths, apart = _column_ends(rows)
    kept = np.repeat(apart, lengths)
    if kept.any():
        yield _batch(_POSTING_SCHEMA, [pa.array(x[kept]) for x in rows])


def _long_columns(rows: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """In each long column, most rows are one group that is joined up already. Yields
    each of the others with that group, and with the others after it."""
    starts, lengths, apart = _column_ends(rows)
    long = apart & (lengths > LONG_COLUMN)
    for start, length in zip(starts[long], lengths[long], strict=True):
        own = rows[2][start:start + length]
        names, sizes = np.unique(own, return_counts=True)
        largest = own == names[sizes.argmax()]
        group, others = start + np.flatnonzero(largest), start + np.flatnonzero(~largest)
        for k, other in enumerate(others):
            yield other, group, others[k + 1:]


def _nearest(rows: list[np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    """For each row outside the main group of a long column, the row of it with the nearest sketch."""
    found = []
    for other, group, _ in _long_columns(rows):
        _, b, differing = _possible(rows, np.full(len(group), other), group, percent)
        if len(b):
            found.append((other, b[differing.argmin()]))
    if found:
        a, b = rows[1][np.array(found).T]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _pairs(rows: list[np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that share a column and may be similar enough."""
    starts, lengths, apart = _column_ends(rows)
    kept = np.flatnonzero(np.repeat(apart & (lengths <= LONG_COLUMN), lengths))
    left = np.repeat(lengths, lengths)[kept] - (kept - np.repeat(starts, lengths)[kept]) - 1
    a = b = kept
    while len(a):
        a, b, left = (x[left > 0] for x in (a, b, left))
        b, left = b + 1, left - 1
        yield from _cells(rows, a, b, percent)
    for other, group, others in _long_columns(rows):
        met = np.concatenate((group, others))
        yield from _cells(rows, np.full(len(met), other), met, percent)


def _cells(rows: list[np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    a, b, _ = _possible(rows, a, b, percent)
    if len(a):
        (a, b), (na, nb) = rows[1][[a, b]], rows[3][[a, b]].astype(np.int64)
        columns = (np.minimum(a, b), np.maximum(a, b), np.maximum(na, nb), na + nb)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "b", "larger", "total"])


def _possible(rows: list[np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that are not joined up yet and whose sizes and sketches allow the similarity,
    with the number of bits in which the sketches differ."""
    _, _, component, size, sketch = rows
    na, nb = size[a].astype(np.int64), size[b].astype(np.int64)
    fits = (component[a] != component[b]) & (100 * np.minimum(na, nb) >= percent * np.maximum(na, nb))
    a, b, total = a[fits], b[fits], (na + nb)[fits]
    differing = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
    fits = (100 + percent) * (total - differing) >= 2 * percent * total
    return a[fits], b[fits], differing[fits]


def _similar(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the stored ``pairs (a, b)`` whose sets are similar enough, by their exact
    overlap. Rows are dealt into blocks, and each set is sent once to every pair of
    blocks that needs it, however many pairs of rows meet there."""
    ids = stored(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct())
    blocks = ids.count() // BLOCK_ROWS + 1

    @lean
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            found = [shingle_set(x.as_py(), width, cache).view(np.int64) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], names=["id", "columns"])

    def compared(cells: pa.Table, rows: pa.Table) -> pa.Table:
        columns = {}
        for k, found in zip(rows["id"].to_pylist(), rows["columns"], strict=True):
            columns.setdefault(k, []).append(found.values.to_numpy())
        linked = [
            (a, b) for a, b in zip(cells["a"].to_pylist(), cells["b"].to_pylist(), strict=True)
            if any(_reaches(x, y, percent) for x in columns.get(a, ()) for y in columns.get(b, ()))
        ]
        return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})

    cells = pairs.select("a", "b", F.pmod(F.xxhash64("a"), F.lit(blocks)).alias("i"), F.pmod(F.xxhash64("b"), F.lit(blocks)).alias("j"))
    needed = (
        cells.select(F.col("i").alias("of_i"), F.col("j").alias("of_j"), F.col("a").alias("id"))
        .unionByName(cells.select(F.col("i").alias("of_i"), F.col("j").alias("of_j"), F.col("b").alias("id"))).distinct()
    )
    rows = texts.join(ids_side(ids), "id", "left_semi").mapInArrow(sets, "id long, columns array<long>").join(needed, "id")
    return cells.groupBy("i", "j").cogroup(rows.groupBy("of_i", "of_j")).applyInArrow(compared, "a long, b long")


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets, sorted as unsigned numbers, have the wanted similarity."""
    both = np.concatenate((x, y))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 0 < shared and 100 * shared >= percent * (len(both) - shared)
