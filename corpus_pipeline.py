"""The corpus pipeline: from raw documents to a shuffled training mix.

``run(spark, tables_dir)`` applies the stages in order to the ``documents``
table. Each stage works on what the one before kept, written as Parquet in the
shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.llm import decontaminate, lines, mixing, simhash, toxicity
from tillpoint.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.5, learned from the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.score_toxicity(docs, labels).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one."""
    return lines.drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Copies of documents in random order, with the sources evened out."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
