"""A new damage model replaces the one in production only if it does better on the same readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.functions import unit_interval
from gearsight.modeling.pipeline import TrainingParams
from gearsight.modeling.training import TrainedRun, fit_and_save, write_modelling_rows
from gearsight.operators import selection
from gearsight.operators.ordered import positions
from gearsight.operators.refine import eligible_for_training
from gearsight.operators.sampling import assign_folds, cap_rows
from gearsight.plans import inputs
from gearsight.plans.scoring import Registry
from gearsight.schema import GOLD_COLUMNS, MODEL_TAG, REGISTERED_NAME
from gearsight.session import fresh_folder, materialize


def split_by_id(rows: DataFrame, seed: int, test_weight: float = 0.2) -> DataFrame:
    """Adds ``part``: all rows of an ID are 'test' or all are 'train', by a seeded draw."""
    return rows.withColumn("part", F.when(unit_interval(seed, "held-out", "ID") < test_weight, "test").otherwise("train"))


def older_half(rows: DataFrame) -> DataFrame:
    """The earlier half of stored rows by TIMESTAMP; undated rows count as latest."""
    columns = rows.columns
    last = F.coalesce(F.unix_micros("TIMESTAMP"), F.lit((1 << 63) - 1))
    placed = positions(rows.withColumn("_place", F.struct(last, F.monotonically_increasing_id())), "_place")
    return placed.filter(F.col("position") < rows.count() // 2).select(*columns)


def _run(spark: SparkSession, train: DataFrame, test: DataFrame, params: TrainingParams, cap: int) -> TrainedRun:
    folds = assign_folds(cap_rows(train, cap, params.seed, GOLD_COLUMNS), params.seed, params.folds, GOLD_COLUMNS)
    path = write_modelling_rows(spark, folds.withColumn("part", F.lit("train")))
    return fit_and_save(spark, spark.read.parquet(path), test, fresh_folder(spark, "models"), params, MODEL_TAG, path)


def compare_before_promotion(spark: SparkSession, folder: str, seed: int = 42, name: str = REGISTERED_NAME, cap: int = 1_000_000) -> DataFrame:
    """Champion and challenger on the same held-out readings, and which of them is in production afterwards.

    The champion is trained on the older half of the training rows and
    registered. The challenger, trained on all of them, is registered only if
    its AUROC is higher.
    """
    params = TrainingParams(seed=seed)
    eligible = eligible_for_training(inputs.retained_gold(spark, folder)).select(*GOLD_COLUMNS)
    rows = materialize(split_by_id(eligible, seed), "challenge-rows")
    train, test = rows.filter("part = 'train'").drop("part"), rows.filter("part = 'test'").drop("part")
    registry = Registry(spark, inputs.runs(spark, folder), inputs.promotions(spark, folder))
    champion = _run(spark, older_half(train), test, params, cap)
    registry.record(champion)
    registry.register(name, champion.run_id, champion.model_path)
    challenger = _run(spark, train, test, params, cap)
    registry.record(challenger)
    if challenger.auroc > champion.auroc:
        registry.register(name, challenger.run_id, challenger.model_path)
    current = selection.production_model(registry.promotions(), name).first()["run_id"]
    outcome = [
        (role, run.run_id, run.train_rows, run.test_rows, run.auroc, run.accuracy, run.run_id == current)
        for role, run in (("champion", champion), ("challenger", challenger))
    ]
    return spark.createDataFrame(outcome, "role string, run_id string, train_rows long, test_rows long, auroc double, accuracy double, production boolean")
