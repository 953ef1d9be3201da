"""Join sides that hold ids next to whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def ids_side(ids: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few numbers per row for broadcast if it has at most
    ``rows`` rows (about 25 MB), so that the texts it is joined to stay where they
    are. A larger one is left alone, and both sides are shuffled by their key."""
    return F.broadcast(ids) if ids.limit(rows + 1).count() <= rows else ids
