"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
their columns as they were; the last one returns their places in sequences.
``run`` writes every stage's result to the shared checkpoint folder, and the
next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.llm import jobs, quality, repeats, simhash, toxicity
from gearsight.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic, by a model trained on the folder's labels."""
    return toxicity.keep_clean_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length, repetition and boilerplate rules, without boilerplate lines and with their new lengths."""
    return quality.keep_good_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold, and with their new lengths."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return jobs.pack(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
