"""The operators over stored tables, each ``query(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.llm import (
    lexical_search,
    licenses,
    line_dedup,
    manifest,
    neighbours,
    packing,
    personal_data,
    piece_codec,
    quality,
    sharding,
    simhash,
    token_counts,
)
from mediatag.llm.known_licenses import known_texts
from mediatag.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's counts and whether the learned rules keep it."""
    docs = read_table(spark, tables, "documents")
    return quality.judge(docs, quality.fit_rules(docs, read_table(spark, tables, "labels")))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, its lines before and after line deduplication and a CRC-32 of the rest."""
    docs = read_table(spark, tables, "documents")
    lines = F.size(F.split("text", "\n"))
    return line_dedup.drop_repeated_lines(docs.select("doc_id", "text", lines.alias("n_lines"))).select(
        "doc_id", "n_lines", F.when(F.col("text") == "", 0).otherwise(lines).alias("n_kept_lines"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document piece in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"),
                                  tokenizer_path(BYTE_TOKENIZER))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 40 even shards."""
    return sharding.assign_shards(read_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"),
                                     tokenizer_path(PIECE_TOKENIZER))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that documents, or single lines of them, are under."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    return licenses.find_licenses(read_table(spark, tables, "documents"), known)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    model = tokenizer_path(PIECE_TOKENIZER)
    coded = piece_codec.encode(read_table(spark, tables, "documents"), model)
    text = piece_codec.decode(F.col("ids"), model)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))


def best_documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share the rarest words with each benchmark item."""
    return lexical_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, with a digest of what the plain patterns find."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    return found.withColumn("pattern_spans", F.sha2(F.col("pattern_spans").cast("binary"), 256)).withColumnRenamed(
        "pattern_spans", "base_sha256")


DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def documents_against_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the manifest, checked after one in seven has got a wrong length."""
    docs = read_table(spark, tables, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = manifest.record_digest(DOCUMENT_COLUMNS)
    signed = docs.withColumn("leaf", leaf).withColumn("n_chars", F.col("n_chars") + 1)
    return manifest.build_manifest(signed.select(
        "doc_id", F.col("lang").alias("part"), "leaf", F.when(altered, leaf).otherwise(F.col("leaf")).alias("claimed")))
