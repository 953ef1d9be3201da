"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The count runs over ``df`` (a lookup table, not a fact table), so the
    bound is measured rather than estimated. Above it the join stays a shuffle
    join, where adaptive execution splits skewed keys."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """``df`` with the columns of ``scalars``, a global aggregate (exactly one
    row by construction, so broadcasting it is safe and ``df`` is not
    shuffled)."""
    one = F.lit(1).alias("_one")
    return df.select("*", one).join(F.broadcast(scalars.select("*", one)), "_one").drop("_one")
