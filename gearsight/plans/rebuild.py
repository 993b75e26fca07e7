"""Rebuilding everything from the sensor files, as one generation that replaces the last."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gearsight.plans.prepare import prepare_sensor_messages
from gearsight.sources.tables import overwrite_table, register_external_table
from gearsight.streaming.layers import Layers, apply_retention, catch_up


def rebuild(
    spark: SparkSession, sensor_folder: str, root: str, run_time: datetime | None = None, shards: int = 5000, max_files: int = 1000, prefix: str = "turbine"
) -> DataFrame:
    """Messages, labels, bronze, silver and gold made anew from the sensor files; returns the retained gold table.

    Each run fills a generation folder of its own below ``root``: messages,
    labels, layers and their checkpoints. Only when gold is complete does the
    small table ``root/current`` name the new generation, so readers, also those of later
    sessions, see either all of the old data or all of the new. Catalog names
    ``<prefix>_bronze``, ``_silver`` and ``_gold`` move along. Earlier generations stay on
    disk until someone removes them.
    """
    generation = f"{root.rstrip('/')}/generation-{uuid.uuid4().hex[:12]}"
    prepare_sensor_messages(spark, sensor_folder, f"{generation}/status", f"{generation}/raw", shards, run_time)
    layers = Layers(f"{generation}/layers", prefix)
    catch_up(spark, f"{generation}/raw", layers, f"{generation}/status", max_files)
    apply_retention(spark, layers, f"{generation}/gold")
    overwrite_table(spark, spark.createDataFrame([(generation,)], "generation string"), f"{root.rstrip('/')}/current", replace=True)
    return current_gold(spark, root, prefix)


def current_gold(spark: SparkSession, root: str, prefix: str = "turbine") -> DataFrame:
    """The gold table of the generation that counts."""
    generation = spark.read.parquet(f"{root.rstrip('/')}/current").first()["generation"]
    return register_external_table(spark, f"{prefix}_gold", f"{generation}/gold")
