"""Approximate answers with stated error bounds, computed in one pass.

- distinct raters per film: HyperLogLog++ (``approx_count_distinct``), with
  an exact recount for films whose estimate is small;
- quartiles: Greenwald-Khanna style ``percentile_approx``;
- Jaccard similarity of two title sets: a bottom-k MinHash sketch;
- heavy hitters and top-k counts: mergeable Misra-Gries summaries built per
  partition over Arrow batches (bounded memory) and merged with one
  aggregation;
- stratified sampling: per distinct row, a binomial draw seeded by the row's
  content, so equal seeds give equal samples however the data is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def approx_distinct_users(ratings: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Per film: estimated distinct raters and the exact rating count.

    Films whose estimate is at most ``exact_below`` are recounted exactly
    over their own ratings only, so small films (where a relative error
    matters most) get the true value."""
    est = ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("_est"), F.count(F.lit(1)).alias("n_ratings")
    )
    small = est.where(F.col("_est") <= exact_below).select("movie_id")
    exact = (
        ratings.join(small, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.countDistinct("user_id").alias("_exact"))
    )
    return est.join(exact, "movie_id", "left").select(
        "movie_id", F.coalesce("_exact", "_est").cast("bigint").alias("users_est"), "n_ratings"
    )


def approx_quartiles(avg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company: approximate quartiles of the non-NULL ``avg_rating``
    values (rank error at most n / accuracy) and the exact count."""
    vals = avg.where(F.col("avg_rating").isNotNull())
    q = F.percentile_approx("avg_rating", [0.25, 0.5, 0.75], accuracy)
    agg = vals.groupBy("company").agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "company",
        *[F.col("_q")[i].cast("decimal(3,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
        "n",
    )


def approx_jaccard(avg: DataFrame, a: str = "amazon", b: str = "netflix", k: int = 8192) -> DataFrame:
    """Estimated Jaccard similarity of the distinct non-NULL titles of two
    companies from the ``k`` smallest 64-bit title hashes of the union
    (exact when the union has at most ``k`` titles), with the exact union
    size."""
    titles = avg.where(F.col("title").isNotNull() & F.col("company").isin(a, b))
    per_title = titles.groupBy(F.xxhash64("title").alias("_h")).agg(
        F.max(F.col("company") == a).alias("_in_a"), F.max(F.col("company") == b).alias("_in_b")
    )
    bottom = per_title.orderBy("_h").limit(k)
    est = bottom.agg(
        (F.count_if(F.col("_in_a") & F.col("_in_b")) / F.count(F.lit(1))).alias("jaccard_est")
    )
    union = titles.agg(F.countDistinct("title").alias("union_size"))
    return _one_row(est, union)


def _one_row(left: DataFrame, scalars: DataFrame) -> DataFrame:
    """``left`` with the columns of ``scalars``, a global aggregate (exactly
    one row by construction, so broadcasting it is safe)."""
    one = F.lit(1).alias("_one")
    return left.select("*", one).join(F.broadcast(scalars.select("*", one)), "_one").drop("_one")


# ------------------------------------------------------------------ Misra-Gries


def _mg_reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep a Misra-Gries summary of at most ``k`` counters: subtract the
    (k+1)-th largest count and drop what is no longer positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _mg_partition(key: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            col = batch[key]
            total += len(col)
            counts = col.dropna().value_counts()
            summary = _mg_reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index, "count": summary.values.astype("int64")})
        out["total"] = 0
        # One extra row carries the partition's row count.
        tail = pd.DataFrame({"item": [None], "count": [0], "total": [total]})
        yield pd.concat([out, tail], ignore_index=True)

    return summarise


def misra_gries(df: DataFrame, key: str, k: int) -> DataFrame:
    """Mergeable Misra-Gries summary of column ``key``: ``item, n_est, n``.

    Each partition streams its Arrow batches through a summary of at most
    ``k`` counters; the partition summaries (at most ``k`` rows each) are
    summed per item and reduced once more by the (k+1)-th largest sum.
    ``n_est`` never overcounts and undercounts by at most ``n / (k + 1)``,
    where ``n`` is the exact row count."""
    item_type = df.schema[key].dataType
    schema = StructType(
        [StructField("item", item_type, True), StructField("count", LongType()), StructField("total", LongType())]
    )
    parts = df.select(key).mapInPandas(_mg_partition(key, k), schema)
    merged = parts.groupBy("item").agg(F.sum("count").alias("_c"), F.sum("total").alias("_t"))
    n = merged.agg(F.sum("_t").alias("n"))
    counters = merged.where(F.col("item").isNotNull())
    # The (k+1)-th largest summed counter, via a partial top-k per partition.
    top = counters.orderBy(F.desc("_c")).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > k, F.min("_c")).otherwise(0).alias("_cut"))
    cut = _one_row(n, cut)
    est = _one_row(counters, cut).select(
        "item", (F.col("_c") - F.coalesce("_cut", F.lit(0))).alias("n_est"), "n"
    )
    return est.where(F.col("n_est") > 0)


def heavy_hitters(ratings: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Films holding at least ``share`` of all ratings: every such film is
    listed, none below ``share - slack``; ``n_est`` undercounts by at most
    ``slack`` of all ratings and never overcounts."""
    k = int(np.ceil(1 / slack))
    mg = misra_gries(ratings, "movie_id", k)
    return mg.where(F.col("n_est") >= (share - slack) * F.col("n")).select(
        F.col("item").alias("movie_id"), "n_est"
    )


def top_items(df: DataFrame, key: str, top: int = 20, slack: float = 0.001) -> DataFrame:
    """Estimated counts of the ``top`` most frequent values of ``key``;
    estimates undercount by at most ``slack`` of all rows."""
    k = int(np.ceil(1 / slack))
    mg = misra_gries(df, key, k)
    return mg.orderBy(F.desc("n_est"), F.asc("item")).limit(top).select(F.col("item").alias(key), "n_est")


# ------------------------------------------------------------------ sampling


def _binomial_sampler(fraction: float, seed: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keep = np.empty(len(b), dtype="int64")
            for i, (h, c) in enumerate(zip(b["_h"].to_numpy(), b["_c"].to_numpy())):
                rng = np.random.default_rng([seed, int(h) & 0xFFFFFFFFFFFFFFFF])
                keep[i] = rng.binomial(int(c), fraction)
            b = b.drop(columns=["_h", "_c"])
            b["_keep"] = keep
            yield b

    return draw


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each input row kept independently with probability ``fraction``.

    Equal rows are counted first; each distinct row then keeps a
    Binomial(copies, fraction) number of copies drawn from a generator seeded
    by ``seed`` and the row's hash. The sample depends only on the data and
    the seed, not on how Spark splits or orders the rows."""
    cols = rows.columns
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_h", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in cols])
    )
    schema = StructType([*[rows.schema[c] for c in cols], StructField("_keep", LongType())])
    drawn = distinct.mapInPandas(_binomial_sampler(fraction, seed), schema)
    return drawn.where(F.col("_keep") > 0).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("_keep").cast("int"))).alias("_x")
    ).drop("_x")
