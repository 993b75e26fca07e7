"""Model selection as table queries over a runs table and a promotions log.

A run records one training (tag, status, metrics, artifact location). The
promotions table is an append-only log of registrations; each registration
becomes the next version of its model name and the new production version,
so version numbers and stages are derived from the log rather than stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearsight.schema import ARCHIVED, FINISHED, PRODUCTION, PROMOTIONS_SCHEMA


def finished_runs(runs: DataFrame, tag: str) -> DataFrame:
    """Finished runs of a tag (matched exactly) that logged a positive AUROC."""
    return runs.filter(
        (F.col("model") == F.lit(tag)) & (F.col("run_status") == F.lit(FINISHED)) & (F.col("auroc") > 0)
    )


def best_runs(runs: DataFrame) -> DataFrame:
    """Per model tag, the finished run with the highest positive AUROC.

    Ties go to the later start, then the greater run_id. Expressed as a max
    over a struct, so it combines partially on the map side: a tag holding
    most runs costs nothing extra.
    """
    candidates = runs.filter((F.col("run_status") == F.lit(FINISHED)) & (F.col("auroc") > 0))
    best = candidates.groupBy("model").agg(
        F.max(F.struct("auroc", "start_time", "run_id", "model_path")).alias("best")
    )
    return best.select("model", "best.run_id", "best.auroc", "best.model_path")


def runs_by_auroc(runs: DataFrame) -> DataFrame:
    """Runs with an AUROC, ranked from best: ties by later start, then greater run_id.

    The runs table holds one row per training run, so one ordered pass is the plan.
    """
    order = Window.orderBy(F.desc("auroc"), F.desc_nulls_last("start_time"), F.desc("run_id"))
    return runs.filter(F.col("auroc").isNotNull()).select(
        "run_id", "auroc", F.row_number().over(order).cast("int").alias("rank")
    )


def model_versions(promotions: DataFrame) -> DataFrame:
    """Each registration with its version: 1, 2, ... per model name in seq order."""
    order = Window.partitionBy("model").orderBy("seq")
    return promotions.withColumn("version", F.row_number().over(order).cast("int"))


def model_stages(versions: DataFrame) -> DataFrame:
    """'Production' for the newest version of each name, 'Archived' for the rest."""
    newest = F.max("version").over(Window.partitionBy("model"))
    return versions.withColumn(
        "stage", F.when(F.col("version") == newest, F.lit(PRODUCTION)).otherwise(F.lit(ARCHIVED))
    )


def production_model(promotions: DataFrame, name: str) -> DataFrame:
    """The registration in production for a name: the one with the highest seq."""
    versions = model_versions(promotions.filter(F.col("model") == F.lit(name)))
    return model_stages(versions).filter(F.col("stage") == F.lit(PRODUCTION))


def last_seq(promotions: DataFrame) -> int:
    """The highest registration number so far (0 for an empty log)."""
    value = promotions.agg(F.max("seq")).first()[0]
    return int(value or 0)


def registration_row(spark, seq: int, name: str, run_id: str, model_path: str) -> DataFrame:
    """One registration row of the promotions log, stamped with the current UTC time."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(int(seq), name, run_id, model_path, now)], PROMOTIONS_SCHEMA)
