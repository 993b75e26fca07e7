"""How far the readings of each month have drifted from those of a baseline year.

The distance between two sets of values is the largest difference between their
shares of values up to any x. Only the month's own values need a look: between
two of them the month's share stands still while the baseline's grows, so the
difference is largest right at one of them or just before it.

Equal values are counted once. The rest are put into ordered blocks, and shares
are running sums inside a block plus the totals of earlier blocks, so no task sees
a whole channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearsight.functions import utc_date
from gearsight.operators.ordered import BLOCK_COL, in_blocks
from gearsight.operators.refine import channel_values


def month_drift(readings: DataFrame, baseline_year: int = 2020, blocks: int | None = None) -> DataFrame:
    """(month, channel, n, drift) for each month after the baseline year and each channel with a value.

    The drift lies between 0 and 1, and is NULL if the baseline has no value.
    """
    month = F.trunc(utc_date("TIMESTAMP"), "month")
    dated = readings.withColumn("month", month).filter(F.year("month") >= baseline_year)
    # The baseline has no month.
    values = channel_values(dated.withColumn("month", F.when(F.year("month") > baseline_year, F.col("month"))), "month")
    counts = values.groupBy("channel", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = in_blocks(counts.withColumn("place", F.struct("channel", "value")), "place", blocks)

    earlier = Window.partitionBy("channel", "month").orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("channel", "month", BLOCK_COL).agg(F.sum("n").alias("in_block"))
    own = sums.withColumn("before_block", F.coalesce(F.sum("in_block").over(earlier), F.lit(0)))
    totals = sums.groupBy("channel", "month").agg(F.sum("in_block").alias("total"))
    base = F.when(F.col("month").isNull(), F.col("n")).otherwise(F.lit(0))
    # Every block of a channel, with the baseline values in earlier ones.
    base_sums = placed.groupBy("channel", BLOCK_COL).agg(F.sum(base).alias("base_in_block"))
    channel_blocks = Window.partitionBy("channel").orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    base_own = base_sums.withColumn("base_before_block", F.coalesce(F.sum("base_in_block").over(channel_blocks), F.lit(0)))
    base_totals = totals.filter("month IS NULL").select("channel", F.col("total").alias("base_total"))

    same_block = Window.partitionBy(BLOCK_COL, "channel").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_value = Window.partitionBy(BLOCK_COL, "channel", "value")
    same_month = Window.partitionBy(BLOCK_COL, "channel", "month").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        placed.withColumn("base_to", F.sum(base).over(same_block))
        .withColumn("base_here", F.sum(base).over(same_value))
        .withColumn("to", F.sum("n").over(same_month))
        .filter("month IS NOT NULL")
        .join(own.drop("in_block"), ["channel", "month", BLOCK_COL])
        .join(base_own.drop("base_in_block"), ["channel", BLOCK_COL])
        .join(totals, ["channel", "month"])
        .join(base_totals, "channel", "left")
    )
    to, base_to = F.col("before_block") + F.col("to"), F.col("base_before_block") + F.col("base_to")
    at = F.abs(to / F.col("total") - base_to / F.col("base_total"))
    before = F.abs((to - F.col("n")) / F.col("total") - (base_to - F.col("base_here")) / F.col("base_total"))
    return running.groupBy("month", "channel").agg(F.sum("n").alias("n"), F.max(F.greatest(at, before)).alias("drift"))
