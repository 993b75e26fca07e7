"""How well models would have done in production, quarter after quarter."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.functions import utc_date
from gearsight.modeling import pipeline as mp
from gearsight.operators.evaluation import auroc
from gearsight.operators.refine import eligible_for_training
from gearsight.plans import inputs
from gearsight.schema import CHANNELS, DAMAGED
from gearsight.session import fresh_folder

_RESULT = "quarter date, train_rows long, test_rows long, auroc double, accuracy double"


def _judged(train: DataFrame, test: DataFrame, params: mp.TrainingParams, depth: int) -> tuple[float | None, float | None]:
    """AUROC and accuracy on ``test`` of a model fitted on ``train``; None where they have no meaning."""
    train = train.persist()  # a fit scans its rows many times
    fitted = Pipeline(stages=[mp.assembler(), mp.scaler(), mp.label_indexer(), mp.classifier(params, depth)]).fit(train)
    train.unpersist()
    labels = fitted.stages[2].labels
    # The label indexer is left out: a status that the model doesn't know yet is just never predicted.
    scored = test
    for stage in (fitted.stages[0], fitted.stages[1], fitted.stages[3]):
        scored = stage.transform(scored)
    predicted = F.element_at(F.array(*map(F.lit, labels)), F.col("prediction").cast("int") + 1)
    scored = scored.select(
        vector_to_array("probability")[labels.index(DAMAGED)].alias("score"),
        (F.col("STATUS") == DAMAGED).cast("double").alias("label"),
        (predicted == F.col("STATUS")).cast("double").alias("hit"),
    )
    return auroc(scored).first()[0], scored.agg(F.avg("hit")).first()[0]


def backtest(spark: SparkSession, gold: DataFrame, params: mp.TrainingParams | None = None, depth: int = 5) -> DataFrame:
    """One row per calendar quarter after the first: a model of all earlier quarters, tried on this one.

    Labelled readings with a time and all channels take part. They are stored once, by
    quarter, so that each training reads only what was known at the time.
    """
    folder = fresh_folder(spark, "quarters")
    dated = eligible_for_training(gold.filter(F.col("TIMESTAMP").isNotNull()))
    quarter = F.trunc(utc_date("TIMESTAMP"), "quarter")
    # One file or a few per quarter, in an order that only the rows decide.
    ordered = dated.select("STATUS", *CHANNELS, quarter.alias("quarter")).repartition("quarter", F.pmod(F.xxhash64(*CHANNELS), F.lit(8)))
    ordered.sortWithinPartitions("quarter", *CHANNELS, "STATUS").write.partitionBy("quarter").parquet(folder)
    rows = spark.read.schema(f"STATUS string, {', '.join(f'{c} double' for c in CHANNELS)}, quarter date").parquet(folder)

    counts: dict = {}
    for row in rows.groupBy("quarter", "STATUS").count().collect():  # a few rows per quarter
        counts.setdefault(row["quarter"], {})[row["STATUS"]] = row["count"]
    results, known = [], {}
    for quarter, here in sorted(counts.items()):
        if known:
            train, test = rows.filter(F.col("quarter") < F.lit(quarter)), rows.filter(F.col("quarter") == F.lit(quarter))
            judged = _judged(train, test, params or mp.TrainingParams(), depth) if len(known) > 1 else (None, None)
            results.append((quarter, sum(known.values()), sum(here.values()), *judged))
        known = {status: known.get(status, 0) + here.get(status, 0) for status in {*known, *here}}
    return spark.createDataFrame(results, _RESULT)


def backtest_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model trained on everything known before a quarter detects damage in it."""
    return backtest(spark, inputs.retained_gold(spark, folder))
