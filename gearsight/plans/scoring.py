"""Registration of the trained model and scoring with the production version."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.modeling import pipeline as mp
from gearsight.modeling.training import TrainedRun, load_unit
from gearsight.operators import selection
from gearsight.operators.refine import retain_from
from gearsight.plans import inputs
from gearsight.plans.modelling import DEFAULT_SEED, trained
from gearsight.schema import CHANNELS, GOLD_COLUMNS, PROMOTIONS_SCHEMA, REGISTERED_NAME, RUNS_SCHEMA
from gearsight.session import fresh_folder
from gearsight.sources.files import exists
from gearsight.streaming.layers import append_stream, drain, table_stream


class Registry:
    """A runs table and a promotions log in working folders, seeded from history tables."""

    def __init__(self, spark: SparkSession, runs_history: DataFrame, promotions_history: DataFrame):
        self.spark = spark
        self.runs_path = fresh_folder(spark, "runs")
        self.promotions_path = fresh_folder(spark, "promotions")
        runs_history.select(*RUNS_SCHEMA.fieldNames()).write.parquet(self.runs_path)
        promotions_history.select(*PROMOTIONS_SCHEMA.fieldNames()).write.parquet(self.promotions_path)

    def runs(self) -> DataFrame:
        return self.spark.read.parquet(self.runs_path)

    def promotions(self) -> DataFrame:
        return self.spark.read.parquet(self.promotions_path)

    def record(self, run: TrainedRun) -> None:
        """Append a run, refusing a run_id that is already recorded."""
        append_run(self.spark, self.runs_path, run.record(self.spark))

    def register(self, name: str, run_id: str, model_path: str) -> None:
        seq = selection.last_seq(self.promotions()) + 1
        selection.registration_row(self.spark, seq, name, run_id, model_path).write.mode("append").parquet(
            self.promotions_path
        )

    def production_unit(self, name: str = REGISTERED_NAME) -> PipelineModel:
        """Load the model saved by the run that is in production for a name."""
        row = selection.production_model(self.promotions(), name).first()
        if row is None:
            raise LookupError(f"no model registered under {name!r}")
        if not exists(self.spark, row["model_path"]):
            raise FileNotFoundError(f"the production model of {name!r} is not stored at {row['model_path']}")
        return load_unit(row["model_path"])


def append_run(spark: SparkSession, runs_path: str, run: DataFrame) -> DataFrame:
    """Append run rows to the runs table; a run_id already present fails and changes nothing."""
    existing = spark.read.parquet(runs_path).select("run_id")
    clash = run.select("run_id").join(existing, "run_id", "left_semi").limit(1).count()
    if clash:
        raise ValueError("run_id already recorded in the runs table")
    run.select(*RUNS_SCHEMA.fieldNames()).write.mode("append").parquet(runs_path)
    return spark.read.parquet(runs_path)


def trained_registry(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, name: str = REGISTERED_NAME) -> Registry:
    """History carried into a working registry, the new run recorded and registered as production."""
    run = trained(spark, folder, seed)
    registry = Registry(spark, inputs.runs(spark, folder), inputs.promotions(spark, folder))
    registry.record(run)
    registry.register(name, run.run_id, run.model_path)
    return registry


def score_table(unit: PipelineModel, gold: DataFrame) -> DataFrame:
    """Complete readings with probability, prediction and the predicted status."""
    return mp.score(unit, gold.select(*GOLD_COLUMNS)).select(
        "ID", *CHANNELS, "probability", "prediction", "predicted_status"
    )


def score_gold_batch(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, name: str = REGISTERED_NAME) -> DataFrame:
    """Retained gold scored with the production model of a registered name."""
    unit = trained_registry(spark, folder, seed, name).production_unit(name)
    return score_table(unit, inputs.retained_gold(spark, folder))


def score_stream(spark: SparkSession, unit: PipelineModel, gold_path: str, sink: str, checkpoint: str) -> DataFrame:
    """Score a gold folder read as a stream; predictions appended to ``sink``; returns the sink's rows."""
    gold = retain_from(table_stream(spark, gold_path, spark.read.parquet(gold_path).schema))
    scored = mp.score(unit, gold.select(*GOLD_COLUMNS)).select(*CHANNELS, "prediction")
    drain(append_stream(scored, sink, checkpoint))
    return spark.read.parquet(sink)


def score_gold_stream(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, name: str = REGISTERED_NAME) -> DataFrame:
    """The gold table read as a stream and scored by the production model."""
    unit = trained_registry(spark, folder, seed, name).production_unit(name)
    gold_path = fresh_folder(spark, "gold")
    inputs.gold(spark, folder).select(*GOLD_COLUMNS).write.parquet(gold_path)
    root = fresh_folder(spark, "scored")
    return score_stream(spark, unit, gold_path, f"{root}/data", f"{root}/_checkpoint")


def promote_stored_best(registry: Registry, tag: str, name: str) -> DataFrame:
    """Promote the best finished run of a tag among those whose model is stored."""
    spark = registry.spark
    order = F.desc("auroc"), F.desc_nulls_last("start_time"), F.desc("run_id")
    candidates = selection.finished_runs(registry.runs(), tag).filter(F.col("model_path").isNotNull()).orderBy(*order)
    best_first = candidates.select("run_id", "model_path").toLocalIterator()
    best = next((run for run in best_first if exists(spark, run["model_path"])), None)
    if best is not None:
        registry.register(name, best["run_id"], best["model_path"])
    versions = selection.model_versions(registry.promotions().filter(F.col("model") == F.lit(name)))
    return selection.model_stages(versions)
