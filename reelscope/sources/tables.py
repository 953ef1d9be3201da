"""Catalog tables over Parquet folders.

A table is replaced by writing the new rows to a fresh folder first and only
then pointing the catalog entry at it. A failed or stopped load therefore
leaves the previous table intact, and a rerun replaces rather than appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscope.session import checkpoint_root, run_folder


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the catalog database if missing, under the shared checkpoint
    folder."""
    location = f"{checkpoint_root(spark)}/reelscope/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database


def register_external(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> DataFrame:
    """Point table ``name`` at the Parquet files in ``path`` (queried in
    place), replacing any earlier definition. With a ``schema`` the folder may hold no file."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name``, replacing its earlier rows."""
    path = run_folder(spark, f"tables/{name}")
    df.write.mode("overwrite").parquet(path)
    return register_external(spark, name, path)


def load_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Load ``df`` into table ``name``: ``overwrite`` replaces its rows (see
    :func:`replace_table`); ``append`` adds them as a new folder of the same
    table, so earlier rows stay and a failed append leaves them untouched."""
    if mode == "overwrite" or not spark.catalog.tableExists(name):
        return replace_table(spark, df, name)
    if mode != "append":
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").first()[1]
    df.select(*spark.table(name).columns).write.mode("append").parquet(current)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Create table ``name`` with ``schema`` and no rows if
    it does not exist yet; an existing table is left as it is."""
    if not spark.catalog.tableExists(name):
        replace_table(spark, spark.createDataFrame([], schema), name)
    return spark.table(name)
