"""Jobs over the ``documents`` and ``embeddings`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    byte_bpe, collocations, compression, line_runs, metric_tree, ngram_join, packing, perplexity, repeated_spans, token_counts, toxicity,
    vector_index, whitening,
)
from reelscope.session import load_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their 5-word shingles."""
    return ngram_join.link_documents(_documents(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir))


def file_batches(docs: DataFrame, batches: int = 4) -> list[DataFrame]:
    """``docs``, a table read from Parquet, as at most ``batches`` tables of whole files."""
    files = sorted(docs.inputFiles())
    return [docs.sparkSession.read.schema(docs.schema).parquet(*part) for k in range(batches) if (part := files[k::batches])] or [docs]


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in ten or more documents dropped from all documents."""
    cleaned = line_runs.drop_common_lines(file_batches(_documents(spark, data_dir)))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of 100-byte strings that stand earlier removed from all documents."""
    cut = repeated_spans.remove_repeats(_documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    return toxicity.score_documents(_documents(spark, data_dir), load_table(spark, data_dir, "labels"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of all documents."""
    return token_counts.count_tokens(_documents(spark, data_dir), byte_bpe.read_ranks())


def perplexity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents judged by a language model of those labelled as good. The limit is
    what 99 % of these stay within, as junk often lies just above it."""
    return perplexity.judge_documents(_documents(spark, data_dir), load_table(spark, data_dir, "labels"), margin=1.0)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of equal label."""
    return vector_index.link_vectors(load_table(spark, data_dir, "embeddings"))


def compression_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents measured and judged by how well they compress."""
    return compression.judge_documents(_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded, as digests of the ids and of the bytes."""
    ranks = byte_bpe.read_ranks()
    tokens = byte_bpe.decode_documents(byte_bpe.encode_documents(_documents(spark, data_dir), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return metric_tree.top_products(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first eight principal components, each with variance 1."""
    return whitening.whiten(load_table(spark, data_dir, "embeddings"))
