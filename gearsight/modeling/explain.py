"""Which channel made the model judge a reading as damaged.

A channel's part is its Shapley value, exactly: it needs the model's probability for
every set of channels that keep their values while the others take those of a baseline.
A tree answers for all sets at once, as most of its splits look at few of the channels.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearsight.modeling.pipeline import score, status_labels
from gearsight.schema import CHANNELS, DAMAGED

#: Readings whose sets of channels are held in memory at once.
TOGETHER = 500


def damage_probability(unit: PipelineModel) -> Column:
    """The probability of damage in rows that the unit has scored."""
    return F.col("probability") if status_labels(unit)[1] == DAMAGED else 1 - F.col("probability")


def _weights() -> np.ndarray:
    """How much it counts what a channel changes when it joins each set of the others."""
    n = len(CHANNELS)
    size = np.indices((2,) * (n - 1)).sum(axis=0).ravel()
    return np.array([factorial(s) * factorial(n - s - 1) / factorial(n) for s in range(n)])[size]


def _tree(node) -> tuple | float:
    """A fitted tree as nested (feature, threshold, left, right), its leaves as numbers."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _answers(tree: tuple | float, own: np.ndarray, base: np.ndarray) -> np.ndarray:
    """What a tree says for each reading (first axis) and set of channels.

    Each channel has an axis: 0 for the baseline's value, 1 for the reading's own. It has
    length 1 where the channel makes no difference.
    """
    if not isinstance(tree, tuple):
        return np.full((1,) * (own.shape[1] + 1), tree)
    channel, threshold, *sides = tree
    left, right = (_answers(x, own, base) for x in sides)
    axis = channel + 1
    absent = (left if base[channel] <= threshold else right).take([0], axis)
    goes_left = (own[:, channel] <= threshold).reshape(-1, *[1] * own.shape[1])
    present = np.where(goes_left, left.take([-1], axis), right.take([-1], axis))
    return np.concatenate(np.broadcast_arrays(absent, present), axis)


def _explainer(unit: PipelineModel, baseline: list[float], spark):
    """A function from a reading's scaled channels to its probability, that of the baseline, and the contributions."""
    model = next(getattr(x, "bestModel", x) for x in unit.stages if hasattr(getattr(x, "bestModel", x), "treeWeights"))
    trees = [(w, _tree(x._java_obj.rootNode())) for w, x in zip(model.treeWeights, model.trees)]
    one = spark.createDataFrame([tuple(map(float, baseline))], ", ".join(f"{c} double" for c in CHANNELS))
    base = np.array(_scaled(unit, one).first()["scaled"])
    damaged, weights = status_labels(unit)[1] == DAMAGED, _weights()

    @F.arrow_udf("array<double>")
    def explain(scaled: pa.Array) -> pa.Array:
        readings, found = scaled.flatten().to_numpy().reshape(-1, len(base)), []
        for at in range(0, len(readings), TOGETHER):
            own = readings[at : at + TOGETHER]
            margins = np.zeros((len(own), *[2] * len(base)))
            for weight, tree in trees:
                margins += weight * _answers(tree, own, base)
            p = 1 - 1 / (1 + np.exp(2 * margins))  # as the model takes it from its trees
            p = p if damaged else 1 - p
            # Summed row by row, so that equal readings get equal results wherever they stand.
            changes = [np.diff(p, axis=i + 1).reshape(len(own), -1) for i in range(len(base))]
            p = p.reshape(len(own), -1)
            found.append(np.column_stack([p[:, -1], p[:, 0], *[(x * weights).sum(axis=1) for x in changes]]))
        width = len(base) + 2
        values = np.concatenate(found).ravel() if found else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width), pa.int32()), pa.array(values))

    return explain


def _scaled(unit: PipelineModel, readings: DataFrame) -> DataFrame:
    """The readings with their channels as the unit's trees see them."""
    features = unit.stages[1].transform(unit.stages[0].transform(readings))
    return features.withColumn("scaled", vector_to_array("features")).drop("va", "features")


def contributions(unit: PipelineModel, readings: DataFrame, baseline: list[float]) -> DataFrame:
    """The readings, each with the Shapley value of each channel, exactly.

    Adds probability, baseline_probability, contributions (in channel order) and
    main_channel. Each reading is explained where it is, without a shuffle.
    """
    explained = _scaled(unit, readings).withColumn("explained", _explainer(unit, baseline, readings.sparkSession)(F.col("scaled")))
    parts = explained.select(
        *readings.columns,
        F.col("explained")[0].alias("probability"),
        F.col("explained")[1].alias("baseline_probability"),
        F.slice("explained", 3, len(CHANNELS)).alias("contributions"),
    )
    main = F.element_at(F.array(*map(F.lit, CHANNELS)), F.array_position("contributions", F.array_max("contributions")).cast("int"))
    return parts.withColumn("main_channel", main)


def explain_alarms(unit: PipelineModel, readings: DataFrame, baseline: list[float]) -> DataFrame:
    """The readings (ID and channels) that the unit takes for damaged, each with its ``contributions``."""
    alarms = score(unit, readings.select("ID", *CHANNELS)).filter(F.col("predicted_status") == DAMAGED).select("ID", *CHANNELS)
    return contributions(unit, alarms, baseline)
