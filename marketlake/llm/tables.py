"""Readers for the corpus input tables: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, repartitioning if a few large row groups would leave cores idle."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return repartition_if_skewed(docs)


def repartition_if_skewed(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if it is skewed and has fewer input files than there are cores.

    It is skewed if one partition holds more than twice the average number of rows per core.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(docs.inputFiles()) < parallelism:
        return docs
    partition_sizes = docs.groupBy(spark_partition_id()).agg(count("*").alias("size"))
    (is_skewed,) = partition_sizes.agg(
        F.max("size") * parallelism > F.sum("size") * 2
    ).first()
    return docs.repartition(parallelism) if is_skewed else docs


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 ``quality`` and ``toxic`` labels for a subset of documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and a numeric ``embedding`` array."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")
