"""Prepare a text corpus for language-model training, from raw documents to token ids.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over
everything its predecessor kept.  ``folder`` holds the tables that a stage
learns from.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import mixing, pieces, quality, simhash, toxicity
from quire.sources.readers import read_table
from quire.storage import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    return toxicity.drop_toxic(docs, toxicity.learn(docs, read_table(spark, folder, "labels")))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.learn(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents chosen so that sources approach their target weights, none twice."""
    return mixing.rebalance(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    return pieces.tokenize(docs, pieces.model_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        if number == len(STAGES) - 1:
            return result
        path = fresh_folder(spark, f"corpus-{number + 1}")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
