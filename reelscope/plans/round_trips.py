"""Round trips through the raw file formats: written by Spark, read back by
the readers, equal to what went in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.plans import inputs, sql_base
from reelscope.session import run_folder
from reelscope.sources import rating_dump, reviews


def review_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows written as one gzip TSV per file name and read back."""
    out = run_folder(spark, "review_files")
    reviews.write_review_files(inputs.review_rows(spark, data_dir), out)
    return reviews.read_written_review_files(spark, out)


def _split_bytes(spark: SparkSession, path: str, pieces: int = 32, most: int = 128 << 20) -> int:
    """Split size that reads ``path`` in at least ``pieces`` pieces of at most ``most`` bytes."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    return min(most, written // pieces + 1)


def block_text_round_trip(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Parsed ratings written back as block text and parsed again from many splits.
    The number of files follows the data unless ``files`` is given."""
    out = run_folder(spark, "block_text")
    rating_dump.write_block_text(inputs.ratings_with_position(spark, data_dir), out, files)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(_split_bytes(spark, out)))
    try:
        parsed = rating_dump.parse_dump_text(spark, out)
        # Materialise while the small split size is in force.
        rating_dump.ratings_of(parsed).write.mode("overwrite").parquet(f"{out}_parsed")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    return spark.read.parquet(f"{out}_parsed")


# Reference SQL (DuckDB) stating what each job returns, for tests.
REVIEW_FILES_ROUND_TRIP_SQL = sql_base.BASE + """
SELECT file_name, NULLIF(marketplace, ''), NULLIF(customer_id, ''), NULLIF(review_id, ''), NULLIF(product_id, ''),
       NULLIF(product_parent, ''), NULLIF(product_title, ''), NULLIF(product_category, ''), NULLIF(star_rating, ''),
       NULLIF(helpful_votes, ''), NULLIF(total_votes, ''), NULLIF(vine, ''), NULLIF(verified_purchase, ''),
       NULLIF(review_headline, ''), NULLIF(review_body, ''), NULLIF(review_date, '')
FROM reviews"""
BLOCK_TEXT_ROUND_TRIP_SQL = sql_base.BASE + "\nSELECT movie_id, user_id, rating, rating_date FROM block_ratings"
