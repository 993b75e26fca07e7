"""Readings that differ from normal operation as a whole, judged by healthy readings alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearsight.operators.ordered import BLOCK_COL, in_blocks
from gearsight.schema import CHANNELS, HEALTHY


def smallest_covering(values: DataFrame, column: str, percent: int, blocks: int | None = None) -> float | None:
    """The smallest value that at least ``percent`` percent of all values don't exceed; None without values.

    Equal values are counted once and put into ordered blocks, so no task sees them all.
    """
    counts = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    placed = in_blocks(counts, "value", blocks)
    earlier = Window.orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    sums = placed.groupBy(BLOCK_COL).agg(F.sum("n").alias("in_block"))
    sums = sums.select(BLOCK_COL, F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"), F.sum("in_block").over(Window.partitionBy()).alias("total"))
    running = F.sum("n").over(Window.partitionBy(BLOCK_COL).orderBy("value"))
    reached = placed.withColumn("running", running).join(F.broadcast(sums), BLOCK_COL)
    return reached.filter(100 * (F.col("running") + F.col("before")) >= percent * F.col("total")).agg(F.min("value")).first()[0]


def _whitening(reference: DataFrame, channels: list[str]) -> tuple[list[float], np.ndarray] | None:
    """Means, and the matrix that turns differences from them into uncorrelated ones of variance 1."""
    pairs = [(i, j) for i in range(len(channels)) for j in range(i + 1)]
    found = reference.agg(
        *[F.avg(c) for c in channels], *[F.covar_samp(channels[i], channels[j]) for i, j in pairs]
    ).first()
    means, covariances = list(found)[: len(channels)], list(found)[len(channels) :]
    if None in means or None in covariances or not np.isfinite(means + covariances).all():
        return None
    matrix = np.zeros((len(channels), len(channels)))
    for (i, j), value in zip(pairs, covariances):
        matrix[i, j] = matrix[j, i] = value
    spread = np.sqrt(np.diag(matrix))
    if not spread.all():
        return None
    correlations = matrix / np.outer(spread, spread)  # the same whatever the channels' units
    if np.linalg.eigvalsh(correlations)[0] < 1e-12:
        return None
    return means, np.linalg.inv(np.linalg.cholesky(correlations)) / spread


def _distance(means: list[float], matrix: np.ndarray, channels: list[str]) -> Column:
    apart = [F.col(c) - F.lit(float(m)) for c, m in zip(channels, means)]
    squares = F.lit(0.0)
    for i, row in enumerate(matrix):
        along = F.lit(0.0)
        for weight, difference in zip(row[: i + 1], apart):
            along = along + F.lit(float(weight)) * difference
        squares = squares + along * along
    return F.sqrt(squares)


def unusual_readings(readings: DataFrame, percent: int = 99, channels: list[str] | None = None) -> DataFrame:
    """Adds ``distance`` and ``unusual`` to readings that have all channels.

    The distance is Mahalanobis' from the healthy readings. A reading is unusual if it is
    further away than the limit that ``percent`` percent of the healthy ones keep. Both
    columns are NULL if a channel of the healthy readings follows from the others, or if
    there are too few of them.
    """
    channels = channels or CHANNELS
    healthy = F.col("STATUS") == HEALTHY
    found = _whitening(readings.filter(healthy), channels)
    if found is None:
        return readings.withColumn("distance", F.lit(None).cast("double")).withColumn("unusual", F.lit(None).cast("boolean"))
    judged = readings.withColumn("distance", _distance(*found, channels))
    limit = smallest_covering(judged.filter(healthy), "distance", percent)
    return judged.withColumn("unusual", F.col("distance") > F.lit(limit))
