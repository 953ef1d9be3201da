from pyspark.sql import functions as F

from reelscope.plans import inputs
from reelscope.session import run_folder
from reelscope.sources import rating_dump


def test_block_text_crosses_files_and_splits(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    out = run_folder(spark, "test_block_text")
    rating_dump.write_block_text(inputs.ratings_with_position(spark, sf_dir), out, files=5)
    text = spark.read.text(out).select(F.col("_metadata.file_path").alias("f"), "value")
    firsts = text.groupBy("f").agg(F.first("value").alias("v")).collect()
    assert len(firsts) == 5
    assert any(":" not in r.v for r in firsts), "some file should continue a block"
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(32 * 1024))
    try:
        parsed = rating_dump.parse_dump_text(spark, out)
        assert spark.read.text(out).rdd.getNumPartitions() > 10
        got = rating_dump.ratings_of(parsed).groupBy().count().first()[0]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == inputs.block_ratings(spark, sf_dir).count()
