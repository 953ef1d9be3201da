"""Session-level helpers: where jobs write intermediate output, and how the raw
tables are loaded.

Intermediate and staged output goes under the shared folder the cluster names
in ``spark.checkpoint.dir``, so that every executor sees it and a lost executor
does not lose it. Only when the setting is absent (a local session, a test) is
a private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas

ROWS_PER_TASK = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="reelscope-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/reelscope/{name}/{uuid.uuid4().hex}"


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` computed once and read back from a fresh folder of job ``name``. Whatever
    reads it again needs no second pass over its inputs, and its size is known to Spark."""
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def stored(table: DataFrame) -> DataFrame:
    """``table`` checkpointed, in as many partitions as its rows need.

    Made for narrow tables that shrink from step to step: what is shuffled next
    then writes files for a few full partitions, not for many nearly empty ones."""
    checkpoint_root(table.sparkSession)
    kept = table.checkpoint()
    return kept.coalesce(tasks_for(kept))


def tasks_for(kept: DataFrame) -> int:
    """Tasks for the rows of a stored narrow table: all cores, or more for a large one."""
    return max(kept.sparkSession.sparkContext.defaultParallelism, kept.count() // ROWS_PER_TASK + 1)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps. It does so only when the
    driver's JVM collects garbage, which may be long after they have filled the disks."""
    gc.collect()
    for _ in range(2):
        # The JVM learns within a second which tables Python has dropped, and some of what
        # they hold takes a second collection.
        time.sleep(1)
        spark.sparkContext._jvm.System.gc()


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema
    (nothing is inferred)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
