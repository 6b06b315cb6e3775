"""Ready-to-run corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import (
    backoff,
    byte_bpe,
    centroids,
    decontaminate,
    minhash,
    quality,
    resampling,
    shards,
    token_counts,
    vectors,
    warc,
)
from reelhouse.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.report(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    return shards.shard_documents(_table(spark, base_dir, "documents"), shards=8)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return backoff.score_documents(_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back to report what they hold."""
    path = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, base_dir, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return minhash.report(_table(spark, base_dir, "documents"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_counts.count_documents(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    return byte_bpe.round_trip(_table(spark, base_dir, "documents"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return centroids.cluster_vectors(_table(spark, base_dir, "embeddings"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return vectors.near_duplicates(_table(spark, base_dir, "embeddings"))


def benchmark_like_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark's texts."""
    return resampling.sample_like(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
