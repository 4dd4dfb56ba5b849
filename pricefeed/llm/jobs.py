"""The operators of this subpackage on whole tables of a folder: ``documents``, ``labels``, ``benchmark``, ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricefeed.llm import credentials, decontamination, hilbert_shards, mixing, near_duplicates, near_vectors, quality, repeated_passages, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, reworded ones too."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards along a Hilbert curve through source, language and size."""
    return hilbert_shards.hilbert_shards(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """When each document is due in a mixture that favours small sources."""
    return mixing.mixed(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good, by a classifier trained on ``labels``."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in runs of 13 that an earlier document has too."""
    return repeated_passages.without_repeats(_table(spark, folder, "documents"))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in documents."""
    return credentials.credentials(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))
