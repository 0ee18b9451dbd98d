"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input directory. Every stage but
the last preserves its input columns. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from marketlake.llm.bpe import Codec, resolve_tokenizer_path
from marketlake.llm.line_dedup import drop_duplicate_lines
from marketlake.llm.packing import cut_pieces, pack_pieces
from marketlake.llm.quality import fit_quality_filter
from marketlake.llm.queries import TOKENIZER
from marketlake.llm.sanitize import remove_personal_data
from marketlake.llm.simhash import drop_near_duplicates
from marketlake.llm.tables import read_labels, repartition_if_skewed
from marketlake.session import build_session, new_scratch_path


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is NULL, empty, short, repetitive or anomalous.

    Only the text is evaluated, so duplicate rows and rows with a NULL id can pass the filter.
    """
    docs = repartition_if_skewed(docs)
    return fit_quality_filter(docs, read_labels(spark, sf_dir)).apply(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence.

    Documents with no remaining lines are dropped. NULL and blank texts pass through unchanged,
    and duplicate rows receive identical edits.
    """
    return _refresh_char_counts(drop_duplicate_lines(repartition_if_skewed(docs)))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (NULLs last) in each SimHash near-duplicate cluster.

    Duplicate rows share a cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(
        repartition_if_skewed(docs), shingle_words=3, max_distance=2
    )


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and NULL text stays NULL."""
    return _refresh_char_counts(remove_personal_data(repartition_if_skewed(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its ``ids``, sequence and offset.

    NULL or empty text encodes to just the end-of-text token. Use ``assemble_sequences`` to
    concatenate the chunks.
    """
    codec = Codec.compile(spark, resolve_tokenizer_path(TOKENIZER))
    encoded_df = repartition_if_skewed(docs).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return pack_pieces(cut_pieces(encoded_df).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("pii", sanitize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result as Parquet and return the final one.

    ``output`` must be a new directory. It defaults to a path under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
