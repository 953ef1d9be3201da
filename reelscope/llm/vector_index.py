"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut in half, and each half has a codebook of its own. The products of the
two codebooks form a grid of cells far finer than either. A vector lies in the cell of
its nearest codes and looks for partners there and in the other cells whose border is
near. How far to go follows from the cosine limit: partners just at the limit are made up
for a sample of vectors, and the search goes far enough to find the target share of them,
and of the true partners of some. So it doesn't depend on how common near copies are.
What the visited cells hold is verified by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.components import connected_components
from reelscope.session import checkpoint_root

_FOUND = "row long, n_links long, root long"


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98,
    target_recall: float = 0.999, sample: int = 4096, probes: int = 256, block: int = 4000,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``. One row per input
    row: the id, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is its own id).

    Vectors that are NULL, zero, of another length than most, or that hold NULL or
    non-finite numbers link with nothing, and so do rows without a label or an id. Equal
    vectors are one entry of the index. ``sample`` entries fit the codebooks and
    ``probes`` of them the search; all entries are indexed. A cell of more than ``block``
    entries is searched in square blocks. Other columns are ignored."""
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).alias("label")).withColumn(
        "usable", F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
                             & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    )
    usable = rows.where("usable")
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = length.n if length else 0
    entries = (
        usable.where(F.size("v") == size).groupBy("label", "v").agg(F.min("id").cast("long").alias("row"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    drawn = [r.v for r in entries.orderBy(F.xxhash64("row")).limit(sample).select("v").collect()]
    if drawn:
        grid = Grid(np.array(drawn), max(1, round((entries.count() / 400) ** 0.5)), cosine)
        grid.reach = _measured_reach(entries, grid, probes, target_recall)
        found = _search(entries, grid, block).checkpoint()
        links = found.groupBy("row").agg(F.sum("n_links").alias("n_links"))
        joined = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
        entries = entries.join(links, "row", "left").join(joined.withColumnRenamed("id", "row"), "row", "left")
    else:
        entries = entries.withColumns({"n_links": F.lit(0), "component": F.col("row")})
    marked = entries.select("label", "v", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "row").alias("component"), F.lit(True).alias("usable"))
    return rows.join(marked, ["label", "v", "usable"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


class Grid:
    """Two codebooks, each for one half of the vectors."""

    def __init__(self, drawn: np.ndarray, codes: int, cosine: float):
        self.cosine, self.reach = cosine, 0.0
        drawn = unit(drawn)
        self.books = [nearest_means(half, codes) for half in self.halves(drawn)]
        # There may be fewer codes than asked for.
        self.codes = len(self.books[1])
        self.gaps = [distances(book, book) for book in self.books]
        self.drawn = drawn

    @staticmethod
    def halves(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return v[:, : (v.shape[1] + 1) // 2], v[:, (v.shape[1] + 1) // 2:]

    def detours(self, v: np.ndarray) -> list[np.ndarray]:
        """How far each half is from the border between its nearest code and each other one."""
        found = []
        for half, book, gaps in zip(self.halves(v), self.books, self.gaps, strict=True):
            far = distances(half, book) ** 2
            gap = gaps[far.argmin(1)]
            found.append(np.where(gap > 0, (far - far.min(1, keepdims=True)) / np.where(gap > 0, 2 * gap, 1), 0))
        return found

    def homes(self, v: np.ndarray) -> np.ndarray:
        a, b = (distances(half, book).argmin(1) for half, book in zip(self.halves(v), self.books, strict=True))
        return a * self.codes + b

    def detour_to(self, v: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The detour of each vector to the cell given for it."""
        a, b = self.detours(v)
        at = np.arange(len(v))
        return np.hypot(a[at, cells // self.codes], b[at, cells % self.codes])

    def detour_between(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """The detour after which one of two partners comes to the cell of the other."""
        return np.minimum(self.detour_to(v, self.homes(w)), self.detour_to(w, self.homes(v)))

    def visited(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of each visit.

        The codes of both halves are walked from the nearest on. For each code of the
        first half, the walk through the second ends where the detour of the cell exceeds
        the reach. So the work follows the visits, not the number of cells."""
        a, b = self.detours(v)
        order = np.argsort(b, axis=1, kind="stable")
        row, first = np.nonzero(a <= self.reach)
        rows, cells = [], []
        for rank in range(self.codes):
            second = order[row, rank]
            near = np.hypot(a[row, first], b[row, second]) <= self.reach
            row, first, second = row[near], first[near], second[near]
            if not len(row):
                break
            rows.append(row)
            cells.append(first * self.codes + second)
        return np.concatenate(rows), np.concatenate(cells)


def unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def distances(v: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((v * v).sum(1)[:, None] - 2 * v @ codes.T + (codes * codes).sum(1), 0))


def nearest_means(v: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Codes that lie in the middle of the vectors nearest to them."""
    codes = min(codes, len(v))
    book = v[np.linspace(0, len(v) - 1, codes).astype(int)]
    for _ in range(rounds):
        own = distances(v, book).argmin(1)
        for k in range(codes):
            if (own == k).any():
                book[k] = v[own == k].mean(0)
    return book


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def reach_at_limit(grid: Grid, target: float, least: int = 20_000) -> float:
    """The detour that finds the target share of partners whose cosine is just the limit.
    They differ from the sample in any direction, or in that of another vector of it."""
    rng = np.random.default_rng(0)
    reach = 0.0
    for along in (False, True):
        detours = []
        for _ in range(-(-least // len(grid.drawn))):
            v = grid.drawn
            aside = v[rng.permutation(len(v))] if along else rng.normal(size=v.shape)
            aside = aside - (aside * v).sum(1, keepdims=True) * v
            size = np.linalg.norm(aside, axis=1, keepdims=True)
            v, aside = v[size[:, 0] > 1e-6], (aside / np.maximum(size, 1e-6))[size[:, 0] > 1e-6]
            if len(v):
                detours.append(grid.detour_between(v, grid.cosine * v + (1 - grid.cosine ** 2) ** 0.5 * aside))
        if detours:
            reach = max(reach, float(np.quantile(np.concatenate(detours), target)))
    return reach


def _measured_reach(entries: DataFrame, grid: Grid, probes: int, target: float) -> float:
    """The detour that finds the target share of partners at the cosine limit, and of the
    true partners of a sample. Each vector of the sample counts alike."""
    sample = grid.drawn[:probes]

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v = unit(_matrix(batch.column("v")))
            cosines = sample @ v.T
            # A vector finds itself and its multiples at home.
            query, partner = np.nonzero((cosines >= grid.cosine) & (cosines < 1 - 1e-9))
            detour = np.ceil(1000 * grid.detour_between(sample[query], v[partner])).astype(np.int64)
            found, n = np.unique(np.stack([query, detour]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(n)], names=["probe", "step", "n"])

    counts = entries.select("v").mapInArrow(needed, "probe long, step long, n long").groupBy("probe", "step").agg(F.sum("n").alias("n")).collect()
    reach = reach_at_limit(grid, target)
    if counts:
        probe, step, n = np.array(counts).T
        order = np.argsort(step, kind="stable")
        share = np.cumsum((n / np.bincount(probe, n)[probe])[order])
        reach = max(reach, step[order][min(int(np.searchsorted(share, target * share[-1])), len(step) - 1)] / 1000)
    return reach


def _search(entries: DataFrame, grid: Grid, block: int) -> DataFrame:
    """Per searched block and entry: its links there, and the smallest entry it is tied to."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                v = unit(_matrix(part.column("v")))
                row, cell = grid.visited(v)
                home = grid.homes(v)[row] == cell
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(home)], names=[*taken.schema.names, "cell", "home"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in entries.dtypes)
    visited = entries.mapInArrow(visits, f"{kinds}, cell long, home boolean")
    held = entries.select("label", "v").mapInArrow(lambda batches: _cells(batches, grid), f"label {dict(entries.dtypes)['label']}, cell long")
    sizes = held.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = visited.join(sizes, ["label", "cell"])
    # Visitors of group a meet the holders of group b in block (a, b).
    asking = dealt.withColumn("a", own).withColumn("b", F.explode(every)).withColumn("asks", F.lit(True))
    holding = dealt.where("home").withColumn("b", own).withColumn("a", F.explode(every)).withColumn("asks", F.lit(False))
    return asking.unionByName(holding).groupBy("label", "cell", "a", "b").applyInArrow(lambda table: _linked(table, grid), _FOUND)


def _cells(batches: Iterator[pa.RecordBatch], grid: Grid) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = grid.homes(unit(_matrix(batch.column("v")))) if len(batch) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(cells)], names=["label", "cell"])


def _linked(table: pa.Table, grid: Grid) -> pa.Table:
    """Compare those who ask in a cell with those it holds."""
    table = table.combine_chunks()
    asks = table["asks"].to_numpy()
    row, copies = table["row"].to_numpy(), table["copies"].to_numpy()
    v = unit(_matrix(table["v"].chunk(0)))
    asking, holding = np.flatnonzero(asks), np.flatnonzero(~asks)
    hits = [np.empty((2, 0), np.int64)]
    for low in range(0, len(asking), 1000):
        some = asking[low:low + 1000]
        q, h = np.nonzero(v[some] @ v[holding].T >= grid.cosine)
        hits.append(np.stack([some[q], holding[h]]))
    q, h = np.concatenate(hits, axis=1)
    other = row[q] != row[h]
    q, h = q[other], h[other]
    links = np.bincount(q, copies[h], len(row))
    # A partner that doesn't come to the asker's own cell would not count this link itself.
    away = np.flatnonzero(~table["home"].to_numpy()[q])
    if len(away):
        missed = away[grid.detour_to(v[h[away]], grid.homes(v[q[away]])) > grid.reach]
        links += np.bincount(h[missed], copies[q[missed]], len(row))
    root = row.copy()
    while len(q):
        before = root.copy()
        np.minimum.at(root, q, before[h])
        np.minimum.at(root, h, root[q])
        if (root == before).all():
            break
    used = np.unique(np.concatenate((q, h)))
    return pa.table({"row": row[used], "n_links": links[used].astype(np.int64), "root": root[used]})
