"""Access to the stored input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearsight.operators.refine import batch_gold, parse_messages, retain_from


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "turbine_messages")


def status(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "turbine_status")


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sensor_files")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "training_runs")


def promotions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "model_promotions")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Readings parsed from every message value."""
    return parse_messages(messages(spark, folder).select("value"))


def reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Only the time of every reading, the other fields left unparsed."""
    return parse_messages(messages(spark, folder).select("value"), fields=["TIMESTAMP"])


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Readings labelled from the label table, built in batch."""
    return batch_gold(messages(spark, folder).select("value"), status(spark, folder))


def retained_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold without the readings dated before 2020 (undated readings kept)."""
    return retain_from(gold(spark, folder))
