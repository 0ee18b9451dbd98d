"""Queries that run each corpus operator over the full tables of an input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from marketlake.llm.bpe import (
    Codec,
    get_frequent_words,
    token_count,
    resolve_tokenizer_path,
)
from marketlake.llm.identifiers import IDENTIFIER_KINDS
from marketlake.llm.licenses import LicenseIndex
from marketlake.llm.line_dedup import deduplicate_lines
from marketlake.llm.neighbours import nearest_neighbours
from marketlake.llm.packing import cut_pieces, pack_pieces
from marketlake.llm.quality import fit_quality_filter
from marketlake.llm.sanitize import find_personal_data
from marketlake.llm.sharding import assign_hilbert_shards
from marketlake.llm.simhash import find_near_duplicate_groups
from marketlake.llm.tables import read_documents, read_embeddings, read_labels
from marketlake.llm.toxicity import fit_toxicity_model

TOKENIZER = "word_bpe_49k.json"


def token_digests(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each text, and return its token count and digests of both results."""
    docs = read_documents(spark, folder)
    path = tokenizer or resolve_tokenizer_path(TOKENIZER)
    codec = Codec.compile(spark, path, get_frequent_words(docs, path))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    docs = read_documents(spark, folder)
    quality_filter = fit_quality_filter(docs, read_labels(spark, folder))
    verdicts = docs.select("doc_id", quality_filter.assess("text").alias("verdict"))
    count_fields = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    fields = *count_fields, "base_failed", "kept", "anomaly_score"
    return verdicts.select("doc_id", *[f"verdict.{name}" for name in fields])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, with a third of labels held out."""
    docs = read_documents(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(docs, read_labels(spark, folder).filter(~held_out))
    sentences = transform(
        "toxicity.sentences", lambda s: concat_ws(":", s.start, s.end)
    )
    return docs.select("doc_id", model.assess("text").alias("toxicity")).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        array_join(sentences, ",").alias("offending_sentences"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return license matches with coverage and span. Unmatched documents get one row of NULLs."""
    matches = LicenseIndex().scan("text").alias("matches")
    scanned = read_documents(spark, folder).select("doc_id", matches)
    return scanned.select("doc_id", inline_outer("matches"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign byte-balanced shards along a Hilbert curve over language, source and size."""
    content = coalesce("text", lit("")).cast("binary")
    docs = read_documents(spark, folder).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        "lang",
        "source",
    )
    dimensions = ["lang", "source", "size"]
    tie_breakers = ["size", "text_crc32", "doc_id"]
    return assign_hilbert_shards(
        docs, dimensions, shards, weight="size", tie_breakers=tie_breakers
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's position."""
    codec = Codec.compile(spark, tokenizer or resolve_tokenizer_path(TOKENIZER))
    encoded = read_documents(spark, folder).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return pack_pieces(
        cut_pieces(encoded).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_documents(spark, folder)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine, of each vector whose id is divisible by 50."""
    vectors = read_embeddings(spark, folder)
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's personal identifiers, disclosing terms and sanitized text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        "text",
    )
