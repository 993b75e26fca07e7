"""Shared storage location for the intermediate tables a job writes.

Jobs that persist intermediate results (stream layers, rewritten tables,
saved models) put them under the cluster's shared checkpoint folder, named
by ``spark.checkpoint.dir``. Each call gets a fresh sub-folder, so
concurrent jobs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/gearsight/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(purpose: str) -> str:
    """A new catalog table name that no other job uses."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame once as Parquet under the checkpoint root and read it back.

    Cuts the lineage: later actions read the written copy instead of
    recomputing the plan, and a lost executor costs only a re-read.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Lets a few tasks per core list the files of a scan, instead of one task per file.

    A stream lists the files of each micro-batch anew. With a task for each of its
    thousand small files, that takes as long as reading them.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    enough = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(setting)) > enough:
        spark.conf.set(setting, enough)
