"""Exact search for the highest inner products with a metric tree of three levels.

Inner products become distances once each vector gets one more entry that brings all
vectors to the same norm: the higher the product, the nearer the vector. The tree then
prunes by the triangle inequality:

* The root holds routing vectors with their covering radii. Their number grows with the
  square root of the table and has an upper limit, so the root fits every task.
* Each routing vector has a node, or several where many vectors lie near it. A node is one
  group of rows and has a bounded size.
* A node consists of pages. A page has a routing vector of its own, a covering radius and
  the distance to its parent, and stores each entry's distance to it.

A query first searches the nodes of its nearest routing vector. Its ``k``-th best product
so far then rules out most other nodes by their radii. Inside a node it takes the pages
best first, and stops where no page can hold anything better. Stored distances rule out
pages and entries before anything is computed for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import run_folder

NODE_ROWS = 16_384
PAGE_ROWS = 512
QUERIES = 4096
MOST_ROUTES = 1024
_EXACT = float(1 << 53)
_LEAST = -(1 << 63)
_PAGE = "node int, block int, page array<double>, radius double, to_parent double, extent double, ids array<long>, entries array<long>, distances array<double>"
_HIT = "query_id long, vec_id long, score long"


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors of other ids, fewer
    if there are fewer: ``query_id``, ``rank`` (from 1), the partner's id and ``score``.
    Ties go to the smaller id. Queries are the rows for which ``is_query`` holds.

    Entries c are rounded to the integers floor(``scale`` * c) first, and scores are exact.
    Scores beyond 64 bits count as the nearest 64-bit number.

    Vectors that are NULL or empty, or hold NULL or non-finite entries, take no part, and
    neither do rows without an id or of another length than most. Repeated rows are found
    each time; of query rows that share an id only the smallest vector counts. Other
    columns are ignored."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    folder = run_folder(spark, "metric-tree")
    usable = rows.where(F.size("v") == (common.size if common else 1)).select("id", "asks", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))
    usable.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(usable.schema).parquet(f"{folder}/rows")

    # A query never needs more than k + 1 of equal vectors, its own row included.
    copies = Window.partitionBy("x").orderBy("id")
    entries = rows.select("id", "x").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "x")
    norms = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double"))
    n, largest = rows.agg(F.count(F.lit(1)), F.max(norms)).first()
    routes = min(MOST_ROUTES, max(1, round(n ** 0.5 / 8)))
    drawn = [r.x for r in rows.orderBy(F.xxhash64("id"), "x").limit(4 * routes).select("x").collect()]
    if not drawn:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    drawn = np.unique(np.array(drawn, float), axis=0)
    root = lifted(np.random.default_rng(0).permutation(drawn)[:routes], largest)
    pages = _grow(entries, root, largest, f"{folder}/pages")
    # At most one row for each routing vector.
    extents = np.zeros(len(root))
    for node, extent in pages.groupBy("node").agg(F.max("extent")).collect():
        extents[node] = extent

    queries = rows.where("asks").groupBy("id").agg(F.min("x").alias("x"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)

    first = _search(queries.withColumn("least", F.lit(None).cast("long")), pages, root, extents, k + 1, largest, home=True)
    best(first).write.parquet(f"{folder}/first")
    first = spark.read.schema(f"{_HIT}, rank int").parquet(f"{folder}/first")
    least = first.where(F.col("rank") == k + 1).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    further = _search(queries.join(least, "id", "left"), pages, root, extents, k + 1, largest, home=False)
    others = best(first.drop("rank").unionByName(further)).where(F.col("query_id") != F.col("vec_id"))
    return others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_id").alias(id_col), "score"
    )


def lifted(x: np.ndarray, largest: float) -> np.ndarray:
    """``x`` with one more entry that brings each row's squared norm to ``largest``."""
    return np.column_stack((x, np.sqrt(np.maximum(largest - (x * x).sum(1), 0))))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(rows: Column | str, most: int) -> Column:
    return F.ceil(F.col(rows) / most).cast("int")


def _grow(entries: DataFrame, root: np.ndarray, largest: float, path: str) -> DataFrame:
    """The pages of all nodes, written to ``path``. A routing vector with more than
    ``NODE_ROWS`` entries has several nodes, which its entries are dealt to at random."""

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                far = distances(lifted(_matrix(part.column("x")).astype(float), largest), root)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(far.argmin(1).astype(np.int32))], names=["id", "x", "node"])

    placed = entries.mapInArrow(routed, "id long, x array<long>, node int")
    sizes = placed.groupBy("node").count().select("node", _blocks("count", NODE_ROWS).alias("blocks"))
    # At most one row for each routing vector.
    dealt = placed.join(F.broadcast(sizes), "node").withColumn("block", F.pmod(F.xxhash64("id", "x"), F.col("blocks")).cast("int"))
    dealt.select("node", "block", "id", "x").groupBy("node", "block").applyInArrow(lambda table: _pages(table, root, largest), _PAGE).write.parquet(path)
    return entries.sparkSession.read.schema(_PAGE).parquet(path)


def _pages(table: pa.Table, root: np.ndarray, largest: float) -> pa.Table:
    """Cut one node into pages of entries that lie near the same routing vector."""
    table = table.combine_chunks()
    ids, x = table["id"].to_numpy(), _matrix(table["x"].chunk(0))
    node, block = table["node"][0].as_py(), table["block"][0].as_py()
    points = lifted(x.astype(float), largest)
    # A fixed sample of the node gives the routing vectors.
    chosen = np.argsort((ids * 0x9E3779B1) & 0xFFFFFFFF, kind="stable")[:-(-len(ids) // (PAGE_ROWS // 2))]
    routes = points[chosen]
    near = np.concatenate([distances(points[low:low + 2000], routes).argmin(1) for low in range(0, len(points), 2000)])
    far = np.linalg.norm(points - routes[near], axis=1)
    to_root = np.linalg.norm(points - root[node], axis=1)
    order = np.lexsort((ids, far, near))
    pages = []
    for own in np.split(order, np.flatnonzero(np.diff(near[order])) + 1):
        route = routes[near[own[0]]]
        for part in np.split(own, range(PAGE_ROWS, len(own), PAGE_ROWS)):
            pages.append({
                "node": node, "block": block, "page": route, "radius": far[part[-1]], "to_parent": float(np.linalg.norm(route - root[node])),
                "extent": to_root[part].max(), "ids": ids[part], "entries": x[part].ravel(), "distances": far[part],
            })
    return pa.Table.from_pylist(pages, pa.schema([
        ("node", pa.int32()), ("block", pa.int32()), ("page", pa.list_(pa.float64())), ("radius", pa.float64()), ("to_parent", pa.float64()),
        ("extent", pa.float64()), ("ids", pa.list_(pa.int64())), ("entries", pa.list_(pa.int64())), ("distances", pa.list_(pa.float64())),
    ]))


def _reach(least: np.ndarray, squares: np.ndarray, largest: float) -> np.ndarray:
    """How far a vector may be from each query to reach the product ``least`` with it,
    with a margin for rounding."""
    total = squares + largest
    return np.where(least == _LEAST, np.inf, np.sqrt(np.maximum(total - 2.0 * least, 0) + 1e-9 * total))


def _search(queries: DataFrame, pages: DataFrame, root: np.ndarray, extents: np.ndarray, k: int, largest: float, home: bool) -> DataFrame:
    """The ``k`` best entries of each node for each query that visits it: its nearest node
    or, if ``home`` is not set, all others that may hold products of ``least`` or more."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                x = _matrix(part.column("x")).astype(float)
                far = distances(np.column_stack((x, np.zeros(len(x)))), root)
                nearest = np.arange(len(root)) == far.argmin(1)[:, None]
                if not home:
                    least = part.column("least").fill_null(_LEAST).to_numpy()
                    nearest = ~nearest & (far - extents <= _reach(least, (x * x).sum(1), largest)[:, None])
                row, node = np.nonzero(nearest)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(node.astype(np.int32)), pa.array(far[row, node])],
                    names=[*part.schema.names, "node", "to_parent"],
                )

    asking = queries.select("id", "x", "least").mapInArrow(visits, "id long, x array<long>, least long, node int, to_parent double")
    # Each node meets the queries that visit it in groups of bounded size. Both tables of
    # sizes have at most one row for each routing vector.
    groups = asking.groupBy("node").count().select("node", _blocks("count", QUERIES).alias("groups"))
    blocks = pages.groupBy("node").agg(F.max("block").alias("last"))
    asking = (
        asking.join(F.broadcast(groups), "node").join(F.broadcast(blocks), "node")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("groups")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("last")))).drop("groups", "last")
    )
    holding = pages.join(F.broadcast(groups), "node").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
    key = ["node", "block", "part"]
    return asking.groupBy(*key).cogroup(holding.groupBy(*key)).applyInArrow(lambda a, b: _visit(a, b, k, largest), _HIT)


def _visit(asking: pa.Table, pages: pa.Table, k: int, largest: float) -> pa.Table:
    """Search one node for all queries that visit it."""
    empty = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
    if not len(asking) or not len(pages):
        return empty
    asking = asking.combine_chunks()
    x = _matrix(asking["x"].chunk(0))
    squares = (x.astype(float) ** 2).sum(1)
    least = asking["least"].fill_null(_LEAST).to_numpy().copy()
    lifted_x = np.column_stack((x, np.zeros(len(x))))
    page = np.array(pages["page"].to_pylist())
    radius, to_parent = pages["radius"].to_numpy(), pages["to_parent"].to_numpy()
    pages = pages.combine_chunks()
    ids, apart = (pages[name].chunk(0).flatten().to_numpy() for name in ("ids", "distances"))
    entries = pages["entries"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    ends = np.concatenate(([0], np.cumsum(pages["ids"].chunk(0).value_lengths().to_numpy())))

    # The distances to the parent alone rule out pages for queries that come with a limit.
    bound = np.abs(asking["to_parent"].to_numpy()[:, None] - to_parent) - radius
    needed = bound <= _reach(least, squares, largest)[:, None]
    far = np.full(bound.shape, np.inf)
    for p in np.flatnonzero(needed.any(0)):
        far[needed[:, p], p] = distances(lifted_x[needed[:, p]], page[p:p + 1])[:, 0]
    bound = np.maximum(far - radius, 0)
    order = np.argsort(bound, axis=1, kind="stable")

    found = np.empty((3, 0), np.int64)
    for step in range(len(page)):
        # Each query takes the best page it has left.
        taken = order[:, step]
        reach = _reach(least, squares, largest)
        live = np.flatnonzero(bound[np.arange(len(x)), taken] <= reach)
        if not len(live):
            break
        hits = [found]
        for p in np.unique(taken[live]):
            rows = live[taken[live] == p]
            # Entries are sorted by their distance to the page's routing vector.
            own = apart[ends[p]:ends[p + 1]]
            low = ends[p] + np.searchsorted(own, (far[rows, p] - reach[rows]).min())
            high = ends[p] + np.searchsorted(own, (far[rows, p] + reach[rows]).max(), side="right")
            score = _products(x[rows], entries[low:high])
            if high - low >= k:
                least[rows] = np.maximum(least[rows], np.partition(score, high - low - k, axis=1)[:, high - low - k])
            row, entry = np.nonzero(score >= least[rows][:, None])
            hits.append(np.stack((rows[row], ids[low:high][entry], score[row, entry])))
        found, least = _best(np.concatenate(hits, axis=1), least, k)
    return pa.table({"query_id": asking["id"].to_numpy()[found[0]], "vec_id": found[1], "score": found[2]})


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, within 64 bits."""
    if not len(y):
        return np.empty((len(x), 0), np.int64)
    a, b = x.astype(float), y.astype(float)
    if (a * a).sum(1).max() * (b * b).sum(1).max() < _EXACT ** 2:
        return (a @ b.T).astype(np.int64)
    return np.clip(x.astype(object) @ y.astype(object).T, _LEAST, -_LEAST - 1).astype(np.int64)


def _best(found: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``found (row, id, score)`` for each row, and the limits they set."""
    found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
    row = found[0]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    last = rank == k - 1
    least = least.copy()
    least[row[last]] = np.maximum(least[row[last]], found[2][last])
    return found[:, rank < k], least
