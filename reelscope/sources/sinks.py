"""Sinks: Parquet folders, catalog tables and pipe-separated exports.

Every sink replaces its target (overwrite), so rerunning a job leaves the
same output as one clean run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, replacing earlier output.
    ``files`` deals the rows out evenly to that many files; the steps before
    keep their own number of tasks."""
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").parquet(path)
    return path


def _field_text(name: str) -> Column:
    """A field as text: a decimal prints with exactly its declared places
    ('4.00', '0.047'), which is how Spark casts decimals to strings; NULL
    becomes the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def delimited_lines(df: DataFrame, sep: str = "|") -> DataFrame:
    """One ``line`` per row: fields joined with ``sep`` in column order, NULL
    as the empty string, text unchanged (no quoting, trimming or escaping)."""
    return df.select(F.concat_ws(sep, *[_field_text(c) for c in df.columns]).alias("line"))


def export_delimited(df: DataFrame, path: str, sep: str = "|") -> str:
    """Export ``df`` as headerless ``sep``-separated text files under
    ``path``, replacing the earlier export. Files may be split into parts."""
    delimited_lines(df, sep).write.mode("overwrite").text(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an export folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")
