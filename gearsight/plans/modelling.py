"""Jobs of the modelling stage: sampling, features, evaluation, training and scoring.

Queries that only consume a trained model share one training per session,
input folder and seed: a cross-validated fit is ten boosted-tree fits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearsight.modeling import pipeline as mp
from gearsight.modeling.explain import damage_probability, explain_alarms
from gearsight.modeling.training import TrainedRun, load_unit, train_run
from gearsight.operators.evaluation import accuracy, auroc, label_of, peak_amplitude, threshold_prediction
from gearsight.operators.refine import complete_channels, eligible_for_training
from gearsight.operators.sampling import cap_rows, seeded_positions, split_parts
from gearsight.plans import inputs
from gearsight.schema import CHANNELS, DAMAGED, GOLD_COLUMNS, HEALTHY, MODEL_TAG
from gearsight.session import fresh_folder, fresh_name, materialize
from gearsight.sources.files import file_versions
from gearsight.sources.tables import sql_over_view

DEFAULT_SEED = 42

_TRAINED: dict[tuple, TrainedRun] = {}


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_for_training(inputs.retained_gold(spark, folder)).select(*GOLD_COLUMNS)


def shuffle_rows_seeded(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Retained gold readings numbered 1..N in a seeded random order."""
    gold = inputs.retained_gold(spark, folder).select(*GOLD_COLUMNS)
    return seeded_positions(gold, seed, GOLD_COLUMNS).select("ID", "STATUS", "position")


def cap_sample_rows(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most n eligible readings, drawn uniformly with a seed."""
    return cap_rows(_eligible(spark, folder), n, seed, GOLD_COLUMNS).select(*GOLD_COLUMNS)


def split_train_test(spark: SparkSession, folder: str, test_weight: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every eligible reading marked 'train' or 'test' by a seeded draw."""
    return split_parts(_eligible(spark, folder), seed, test_weight, GOLD_COLUMNS).select("ID", "STATUS", "part")


def assemble_feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The eight channels of each complete reading packed into one vector, in fixed order."""
    complete = complete_channels(inputs.retained_gold(spark, folder))
    packed = VectorAssembler(inputCols=CHANNELS, outputCol="va").transform(complete)
    return packed.select("ID", vector_to_array("va").alias("features"))


def scale_features_unit_std(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel divided by its sample stddev over all eligible rows, without centring."""
    packed = VectorAssembler(inputCols=CHANNELS, outputCol="va").transform(_eligible(spark, folder))
    scaled = StandardScaler(inputCol="va", outputCol="scaled_v", withMean=False, withStd=True).fit(packed).transform(packed)
    return scaled.select("ID", vector_to_array("scaled_v").alias("scaled"))


def index_status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Status labels numbered from most to least frequent, ties alphabetical."""
    labelled = inputs.retained_gold(spark, folder).filter(F.col("STATUS").isNotNull())
    counts = labelled.groupBy("STATUS").agg(F.count(F.lit(1)).alias("n"))
    most_first = Window.orderBy(F.desc("n"), "STATUS")  # over one row per status
    return counts.withColumn("label", (F.row_number().over(most_first) - 1).cast("double"))


def decode_predicted_status(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the fixed amplitude rule turned back into status names by the learned numbering."""
    labelled = inputs.retained_gold(spark, folder).filter(F.col("STATUS").isNotNull())
    indexer = StringIndexer(inputCol="STATUS", outputCol="label", stringOrderType="frequencyDesc").fit(labelled)
    predicted = labelled.select("ID", threshold_prediction().alias("prediction"))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_status", labels=list(indexer.labels))
    return decoded.transform(predicted).select("ID", "prediction", "predicted_status")


def _rule_scored(spark: SparkSession, folder: str) -> DataFrame:
    labelled = inputs.retained_gold(spark, folder).filter(F.col("STATUS").isNotNull())
    return labelled.select(label_of("STATUS").alias("label"), threshold_prediction().alias("prediction"))


def evaluate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled readings the fixed amplitude rule classifies correctly."""
    return accuracy(_rule_scored(spark, folder))


def query_temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the fixed amplitude rule, computed with SQL over a temporary view."""
    view = fresh_name("scored")
    return sql_over_view(
        spark,
        _rule_scored(spark, folder),
        view,
        f"SELECT avg(CASE WHEN prediction = label THEN 1.0D ELSE 0.0D END) AS accuracy FROM {view}",
    )


def evaluate_auroc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUROC of the peak AN8-AN10 amplitude as a damage score."""
    labelled = inputs.retained_gold(spark, folder).filter(F.col("STATUS").isNotNull())
    scored = labelled.select(peak_amplitude().alias("score"), label_of("STATUS").alias("label")).filter(
        F.col("score").isNotNull()
    )
    return auroc(scored)


def _key(spark: SparkSession, folder: str, seed: int, tag: str) -> tuple:
    """Tells trainings apart; changed tables need a new one."""
    tables = [v for name in ("turbine_messages", "turbine_status") for v in file_versions(spark, inputs.table_path(folder, name))]
    return spark.sparkContext.applicationId, folder.rstrip("/"), seed, tag, hash(tuple(tables))


def train(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, tag: str = MODEL_TAG) -> TrainedRun:
    """A new training run on this folder's retained gold, which later jobs of the session use."""
    gold = inputs.retained_gold(spark, folder)
    run = train_run(spark, gold, fresh_folder(spark, "models"), mp.TrainingParams(seed=seed), tag)
    _TRAINED[_key(spark, folder, seed, tag)] = run
    return run


def trained(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, tag: str = MODEL_TAG) -> TrainedRun:
    """The session's latest training run on this folder, or a new one."""
    return _TRAINED.get(_key(spark, folder, seed, tag)) or train(spark, folder, seed, tag)


def train_damage_classifier(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, tag: str = MODEL_TAG) -> DataFrame:
    """Train, tune and evaluate the classifier, append the run to the runs table; one row describing the run."""
    from gearsight.plans.scoring import Registry

    run = train(spark, folder, seed, tag)
    registry = Registry(spark, inputs.runs(spark, folder), inputs.promotions(spark, folder))
    registry.record(run)
    recorded = registry.runs().filter(F.col("run_id") == F.lit(run.run_id))
    return recorded.select(
        "run_id", "model", "auroc", "accuracy", "max_depth", "train_rows", "test_rows", "model_path"
    )


def cross_validate_depth(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean fold AUROC of each candidate depth and the one chosen."""
    run = trained(spark, folder, seed)
    scores = mp.depth_scores(run.unit)
    best = max(scores, key=lambda s: (s[1], -s[0]))[0]
    return spark.createDataFrame(
        [(d, s, d == best) for d, s in scores], "max_depth int, mean_auroc double, chosen boolean"
    )


def _test_rows(spark: SparkSession, run: TrainedRun) -> DataFrame:
    return spark.read.parquet(run.modelling_path).filter(F.col("part") == "test")


def fit_gbt_classifier(spark: SparkSession, folder: str, depth: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """A fixed-depth boosted-tree fit on the training rows, scored on the test rows."""
    run = trained(spark, folder, seed)
    rows = spark.read.parquet(run.modelling_path)
    train = rows.filter(F.col("part") == "train")
    features = run.unit.stages[0], run.unit.stages[1], run.unit.stages[2]
    prepared = train
    for stage in features:
        prepared = stage.transform(prepared)
    model = mp.classifier(mp.TrainingParams(seed=seed), depth).fit(prepared)
    test = _test_rows(spark, run)
    for stage in features:
        test = stage.transform(test)
    return model.transform(test).select(
        "ID", "label", vector_to_array("probability")[1].alias("probability"), "prediction"
    )


def fit_scoring_unit(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The fitted scoring unit applied to the held-out rows."""
    run = trained(spark, folder, seed)
    return mp.score(run.unit, _test_rows(spark, run)).select("ID", "STATUS", "probability", "prediction")


def alarm_threshold_tradeoff(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per alarm threshold in steps of 5 percent: alarms among the held-out rows, damaged ones caught, recall, precision."""
    run = trained(spark, folder, seed)
    scored = mp.score(run.unit, _test_rows(spark, run)).select(damage_probability(run.unit).alias("p"), (F.col("STATUS") == DAMAGED).alias("damaged"))
    counts = [
        F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count_if(F.col("p") >= percent / 100).alias("alarms"),
            F.count_if((F.col("p") >= percent / 100) & F.col("damaged")).alias("caught"),
        )
        for percent in range(0, 101, 5)
    ]
    totals = scored.agg(F.array(*counts).alias("counts"), F.count_if("damaged").alias("all_damaged"))
    return totals.select("all_damaged", F.inline("counts")).select(
        "threshold_pct",
        "alarms",
        "caught",
        F.try_divide("caught", "all_damaged").alias("recall"),
        F.try_divide("caught", "alarms").alias("precision"),
    )


def explain_damage_alarms(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each reading judged as damaged, with every channel's part in that, so that crews know where to look."""
    run = trained(spark, folder, seed)
    healthy = spark.read.parquet(run.modelling_path).filter((F.col("part") == "train") & (F.col("STATUS") == HEALTHY))
    baseline = list(healthy.agg(*[F.avg(c) for c in CHANNELS]).first())
    readings = complete_channels(inputs.retained_gold(spark, folder)).select("ID", *CHANNELS)
    return explain_alarms(run.unit, materialize(readings, "complete-readings"), baseline)


def flag_damaged_turbines(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each turbine judged by the share of its sensor file's readings that the model takes for damaged."""
    lines = inputs.sensor_lines(spark, folder).select("file_name", *CHANNELS)
    finite = reduce(and_, [F.abs(F.col(c)) < float("inf") for c in CHANNELS])  # NaN counts as greater
    scored = mp.score(trained(spark, folder, seed).unit, lines.filter(finite))
    counts = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("predicted_status") == DAMAGED).alias("damaged_readings")
    )
    share = F.try_divide("damaged_readings", "readings")
    return (
        lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0, ["readings", "damaged_readings"])
        .withColumn("damaged_share", share)
        .withColumn("verdict", F.when(F.col("damaged_share") > 0.5, DAMAGED).when(F.col("damaged_share") <= 0.5, HEALTHY))
    )


def feature_importance_ranking(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The eight channels ranked by their share of the tuned model's split gain."""
    weights = mp.feature_weights(trained(spark, folder, seed).unit)
    order = sorted(range(len(weights)), key=lambda i: (-weights[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame(
        [(name, w, rank[i]) for i, (name, w) in enumerate(weights)], "feature string, weight double, rank int"
    )


def save_load_model_roundtrip(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predictions of the unit before saving and after reloading it, row by row."""
    run = trained(spark, folder, seed)
    path = fresh_folder(spark, "unit")
    run.unit.write().save(path)
    reloaded = load_unit(path)
    rows = complete_channels(inputs.retained_gold(spark, folder)).select(*GOLD_COLUMNS)
    # Both units score the same rows in one pass: no join needed to pair them up.
    before = mp.score(run.unit, rows).withColumnRenamed("prediction", "prediction_before")
    before = before.drop("probability", "predicted_status")
    both = mp.score(reloaded, before).withColumnRenamed("prediction", "prediction_after")
    return both.select(
        "ID",
        "prediction_before",
        "prediction_after",
        (F.col("prediction_before") == F.col("prediction_after")).alias("same"),
    )
