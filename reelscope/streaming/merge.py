"""Merge title-list deliveries into a film table keyed by film id.

The state is the set of title-list lines seen so far, keyed by their
position ``(file_name, line_no)``; merging files puts their lines in place of
those the state holds at the same positions, so merging the same file again
changes nothing, and a corrected file replaces what it corrects. Each source of
title lists has a state of its own. The film table (one row per film id: year and title of its
last line in position order, and its line count) is derived from the state
and replaced in the catalog after each merge. Each merge writes a new state
version and only then swaps the table, so a failed merge leaves the
previous table in place.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.reports import latest_title_lines
from reelscope.session import run_folder
from reelscope.sources import tables

LINE_STATE = "movie_id bigint, year int, title string, file_name string, line_no bigint"


class FilmTable:
    """A film table maintained by merging the title-list lines of one ``source``."""

    def __init__(self, spark: SparkSession, name: str, source: str = ""):
        self.spark = spark
        self.name = name
        self.state_name = f"{name}_lines" + (f"_{zlib.crc32(source.encode()):08x}" if source else "")

    def _state(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.state_name):
            return self.spark.table(self.state_name)
        return self.spark.createDataFrame([], LINE_STATE)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge parsed title-list rows (with ``file_name, line_no``) whose
        film id is known; returns the film table."""
        new = lines.where(F.col("movie_id").isNotNull()).select("movie_id", "year", "title", "file_name", "line_no")
        new = new.dropDuplicates(["file_name", "line_no"])
        state = self._state().join(new.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").unionByName(new)
        path = run_folder(self.spark, f"film_table/{self.state_name}")
        state.write.mode("overwrite").parquet(path)
        stored = tables.register_external(self.spark, self.state_name, path)
        return tables.replace_table(self.spark, latest_title_lines(stored), self.name)
