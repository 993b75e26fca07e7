"""Evaluation of damage scores: accuracy and exact area under the ROC curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearsight.operators.ordered import BLOCK_COL, in_blocks
from gearsight.schema import DAMAGED


def label_of(status: Column | str, positive: str = DAMAGED) -> Column:
    """1.0 for the positive status, 0.0 otherwise."""
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def peak_amplitude(channels: list[str] | None = None) -> Column:
    """Largest absolute value among the channels, ignoring NULLs (NULL when all are NULL)."""
    channels = channels or ["AN8", "AN9", "AN10"]
    return F.greatest(*[F.abs(F.col(c)) for c in channels])


def threshold_prediction(threshold: float = 1.0, channels: list[str] | None = None) -> Column:
    """A fixed scoring rule: 1.0 when the peak amplitude exceeds the threshold, else 0.0."""
    return F.when(peak_amplitude(channels) > F.lit(float(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: n scored rows and the share whose prediction equals the label (NULL when n = 0)."""
    hit = F.when(F.col(prediction) == F.col(label), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).cast("double").alias("accuracy"))


def auroc(scored: DataFrame, score: str = "score", label: str = "label", blocks: int | None = None) -> DataFrame:
    """One row: the exact area under the ROC curve. Ties count one half; NULL when either class is empty.

    Equal scores are counted once, which is the only pass over the rows. The
    distinct scores are put into ordered blocks. A positive beats the negatives
    below it, which are those of earlier blocks and those before it in its own.
    """
    positive = F.col(label) == 1.0
    counts = scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~F.coalesce(positive, F.lit(False))).alias("neg")
    )
    placed = in_blocks(counts, "score", blocks)
    below = Window.partitionBy(BLOCK_COL).orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beaten = F.col("pos") * (F.sum("neg").over(below) - F.col("neg") / 2)  # a double, as counts of pairs may pass 64 bits
    sums = placed.withColumn("won", beaten).groupBy(BLOCK_COL).agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "won")])
    earlier = Window.orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    sums = sums.withColumn("neg_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)).cast("double"))
    won = F.sum(F.col("won") + F.col("pos") * F.col("neg_before"))
    return sums.agg(F.try_divide(won, F.sum("pos").cast("double") * F.sum("neg")).alias("auroc"))


def auroc_value(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """The value of ``auroc``."""
    return auroc(scored, score, label).first()["auroc"]
