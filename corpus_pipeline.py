"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_folder)`` and works on all documents its
predecessor kept. Stages hand over through Parquet tables in the shared
checkpoint folder, so a lost executor repeats at most part of one stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediatag.llm import line_dedup, packing, quality, simhash
from mediatag.llm.queries import BYTE_TOKENIZER, tokenizer_path
from mediatag.session import new_work_dir
from mediatag.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the rules learned from ``labels`` reject."""
    return quality.keep_good(docs, quality.fit_rules(docs, read_table(spark, tables, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep only the earliest of lines that repeat across the corpus."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place what is left in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def staged(spark: SparkSession, tables: str) -> Iterator[tuple[str, DataFrame]]:
    """Apply the stages to ``documents`` one by one; each one's name and stored result."""
    docs = read_table(spark, tables, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    return [docs for _, docs in staged(spark, tables)][-1]


def removed_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """What each stage before packing takes from each source, to find sources not worth collecting.

    Returns ``source, stage, documents, removed, removed_text``: the documents that
    reach the stage, how many of them it removes, and the share of their letters. A
    document without text counts as removed by the stage that emptied it.
    """
    def left(docs: DataFrame, stage: int) -> DataFrame:
        there = F.lit(True) if stage == 0 else F.coalesce(F.trim("text"), F.lit("")) != ""
        return docs.where(there).groupBy("source").agg(
            F.count("*").alias("documents"), F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("letters")).select(
            "source", F.lit(stage).alias("number"), "documents", "letters")

    counts, names = left(read_table(spark, tables, "documents"), 0), []
    for name, docs in islice(staged(spark, tables), len(STAGES) - 1):
        names.append(name)
        counts = counts.union(left(docs, len(names)))
    sources = counts.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct(
        "number", F.struct("documents", "letters")))).alias("left"))
    before, after = F.col("left")[F.col("at")], F.col("left")[F.col("at") + 1]
    steps = sources.select("source", "left", F.posexplode(F.array(*map(F.lit, names))).alias("at", "stage"))
    return steps.where(before.isNotNull()).select(
        "source", "stage", before["documents"].alias("documents"),
        (before["documents"] - F.coalesce(after["documents"], F.lit(0))).alias("removed"),
        F.coalesce(F.try_divide(before["letters"] - F.coalesce(after["letters"], F.lit(0)), before["letters"]),
                   F.lit(0.0)).alias("removed_text"))
