"""Jobs over the runs table and the promotions log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.functions import fixed_decimals
from gearsight.operators import selection
from gearsight.plans import inputs
from gearsight.schema import MODEL_TAG, PROMOTIONS_SCHEMA, REGISTERED_NAME
from gearsight.session import fresh_folder


def format_weight_text(spark: SparkSession, folder: str) -> DataFrame:
    """Logged accuracies rendered with exactly ten decimal places."""
    runs = inputs.runs(spark, folder).filter(F.col("accuracy").isNotNull())
    return runs.select("run_id", fixed_decimals("accuracy", 10).alias("text"))


def sort_runs_by_auroc(spark: SparkSession, folder: str) -> DataFrame:
    """Runs ranked from best to worst AUROC."""
    return selection.runs_by_auroc(inputs.runs(spark, folder))


def search_finished_runs(spark: SparkSession, folder: str, tag: str = MODEL_TAG) -> DataFrame:
    """Finished runs of one tag with a positive AUROC."""
    return selection.finished_runs(inputs.runs(spark, folder), tag).select(
        "run_id", "model", "auroc", "start_time", "model_path"
    )


def best_run_by_auroc(spark: SparkSession, folder: str) -> DataFrame:
    """The best finished run of each tag."""
    return selection.best_runs(inputs.runs(spark, folder))


def number_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version numbers of every registration, per model name in seq order."""
    return selection.model_versions(inputs.promotions(spark, folder)).select("seq", "model", "version", "run_id")


def assign_model_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Production for the newest version of each name, Archived for the others."""
    versions = selection.model_versions(inputs.promotions(spark, folder))
    return selection.model_stages(versions).select("model", "version", "run_id", "model_path", "stage")


def find_production_model(spark: SparkSession, folder: str, name: str = REGISTERED_NAME) -> DataFrame:
    """The registration currently in production for a name."""
    return selection.production_model(inputs.promotions(spark, folder), name).select(
        "model", "version", "run_id", "model_path", "registered_at"
    )


def promote(
    spark: SparkSession,
    runs: DataFrame,
    promotions_path: str,
    tag: str = MODEL_TAG,
    name: str = REGISTERED_NAME,
) -> DataFrame:
    """Register the best finished run of a tag as the next version of a name.

    Appends one row to the promotions log at ``promotions_path`` (nothing when
    the tag has no candidate) and returns every version of the name with its
    stage.
    """
    best = selection.best_runs(selection.finished_runs(runs, tag)).first()
    log = spark.read.parquet(promotions_path)
    if best is not None:
        seq = selection.last_seq(log) + 1
        selection.registration_row(spark, seq, name, best["run_id"], best["model_path"]).write.mode(
            "append"
        ).parquet(promotions_path)
        log = spark.read.parquet(promotions_path)
    versions = selection.model_versions(log.filter(F.col("model") == F.lit(name)))
    return selection.model_stages(versions).select("model", "version", "run_id", "model_path", "stage")


def promote_best_run(spark: SparkSession, folder: str, tag: str = MODEL_TAG, name: str = REGISTERED_NAME) -> DataFrame:
    """Promote the best finished run of a tag; all versions of the name afterwards.

    The promotions history is carried into a working log, which the new
    registration is appended to.
    """
    log_path = fresh_folder(spark, "promotions")
    inputs.promotions(spark, folder).select(*PROMOTIONS_SCHEMA.fieldNames()).write.parquet(log_path)
    return promote(spark, inputs.runs(spark, folder), log_path, tag, name)
