"""Forward fill over an ordered table without a global window.

Each row takes the last non-NULL value of a column at or before it in the
order (within optional groups). The order key's range is cut into chunks at
approximate quantiles, so every chunk holds about the same number of rows
whatever the key's distribution. One aggregation reduces each chunk to its
last value, a window over that small table carries the value into the next
chunk, and a window per chunk fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(
    df: DataFrame,
    col: str,
    order_by: str,
    partition_by: Sequence[str] = (),
    chunks: int = 64,
    out: str | None = None,
) -> DataFrame:
    """``df`` with ``out`` (default ``col``) holding the last non-NULL
    ``col`` at or before each row in ``order_by`` order (unique within each
    group of ``partition_by``); NULL before the first value.

    ``order_by`` must be numeric or a timestamp; its quantiles are estimated
    once to cut ``chunks`` ranges."""
    out = out or col
    groups = list(partition_by)
    key = F.col(order_by)
    if dict(df.dtypes)[order_by] in ("timestamp", "timestamp_ntz", "date"):
        key = F.unix_micros(F.col(order_by).cast("timestamp"))
    keyed = df.withColumn("_ok", key.cast("double"))
    probs = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(keyed.approxQuantile("_ok", probs, 0.001))) if chunks > 1 else []
    splits = [float("-inf"), *bounds, float("inf")]
    chunked = Bucketizer(splits=splits, inputCol="_ok", outputCol="_c", handleInvalid="keep").transform(
        keyed.withColumn("_ok", F.coalesce("_ok", F.lit(float("-inf"))))
    )
    val = F.when(F.col(col).isNotNull(), F.struct(F.col(order_by).alias("o"), F.col(col).alias("v")))
    chunked = chunked.withColumn("_val", val)
    last_pos = F.when(F.col(col).isNotNull(), F.col(order_by))
    per_chunk = chunked.groupBy(*groups, "_c").agg(
        F.max(last_pos).alias("_lo"), F.max_by(F.col(col), last_pos).alias("_lv")
    )
    earlier = Window.partitionBy(*groups).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        *groups, "_c",
        F.last(F.when(F.col("_lo").isNotNull(), F.struct(F.col("_lv").alias("v"))), ignorenulls=True)
        .over(earlier).alias("_carry"),
    )
    upto = Window.partitionBy(*groups, "_c").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = chunked.withColumn("_near", F.last("_val", ignorenulls=True).over(upto))
    joined = filled.join(carry, [*groups, "_c"], "left")
    value = F.when(F.col("_near").isNotNull(), F.col("_near.v")).otherwise(F.col("_carry.v"))
    return joined.withColumn(out, value).drop("_ok", "_c", "_val", "_near", "_carry")
