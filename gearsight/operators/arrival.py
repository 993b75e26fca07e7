"""How late readings arrive behind the event time already seen, to size a watermark.

Message shards are consumed in name order (producers name them in arrival
order). When a shard is read, the latest reading time of every earlier shard
is the high-water mark; a reading older than that mark arrives late by the
difference. A stream watermark with at least that much delay would still
admit the reading, so the distribution of delays tells how long a windowed
aggregation over the feed must wait before closing a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearsight.operators.ordered import prior_max

MICROS_PER_SECOND = 1_000_000


def shard_latest(readings: DataFrame, shard_col: str = "file_name", ts_col: str = "TIMESTAMP") -> DataFrame:
    """One row per shard with the latest reading time in it (``latest``); undated readings are ignored."""
    dated = readings.filter(F.col(ts_col).isNotNull())
    return dated.groupBy(shard_col).agg(F.max(ts_col).alias("latest"))


def prior_high_water(per_shard: DataFrame, shard_col: str = "file_name", blocks: int | None = None) -> DataFrame:
    """Each shard with ``high_water``: the latest time over all shards before it by name (NULL for the first).

    A running maximum in name order, computed block-wise so no task sees
    every shard.
    """
    return prior_max(per_shard, shard_col, "latest", "high_water", blocks).select(shard_col, "latest", "high_water")


def reading_delays(
    readings: DataFrame, high_water: DataFrame, shard_col: str = "file_name", ts_col: str = "TIMESTAMP"
) -> DataFrame:
    """Each dated reading with ``delay_us``: microseconds behind its shard's high-water mark, 0 when on time.

    The join is on the shard name; the per-shard side has one row per file
    and is left to adaptive execution, which also splits a shard that holds
    a large share of all readings.
    """
    dated = readings.filter(F.col(ts_col).isNotNull()).select(shard_col, ts_col)
    joined = dated.join(high_water.select(shard_col, "high_water"), shard_col, "left")
    behind = F.unix_micros(F.col("high_water")) - F.unix_micros(F.col(ts_col))
    return joined.select(
        shard_col, ts_col, F.when(behind > 0, behind).otherwise(F.lit(0)).cast("long").alias("delay_us")
    )


def delay_buckets(delays: DataFrame) -> DataFrame:
    """Readings per delay range, with the share a watermark of ``upper_s`` seconds would admit.

    On-time readings form one row (late false, bounds 0). Late readings fall
    into power-of-two ranges of whole seconds: [0, 1), [1, 2), [2, 4), ...
    ``admitted_share`` is the share of readings that are on time or late by
    less than ``upper_s``. The ranking window runs over the buckets only, at
    most one per power of two of the time span.
    """
    seconds = F.floor(F.col("delay_us") / F.lit(MICROS_PER_SECOND)).cast("long")
    # floor(log2(s)) for a whole number s >= 1, exactly: the bit length of s minus one.
    power = (F.length(F.bin(seconds)) - F.lit(1)).cast("int")
    late = F.col("delay_us") > 0
    # Powers of two are exact in a double, so the casts lose nothing.
    lower = F.when(~late | (seconds == 0), F.lit(0)).otherwise(F.pow(F.lit(2.0), power).cast("long"))
    upper = (
        F.when(~late, F.lit(0))
        .when(seconds == 0, F.lit(1))
        .otherwise(F.pow(F.lit(2.0), power + F.lit(1)).cast("long"))
    )
    counts = delays.groupBy(
        late.alias("late"), lower.cast("long").alias("lower_s"), upper.cast("long").alias("upper_s")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    running = F.sum("n").over(Window.orderBy("late", "upper_s").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(
        "late",
        "lower_s",
        "upper_s",
        "n",
        (F.col("n") / total).cast("double").alias("share"),
        (running / total).cast("double").alias("admitted_share"),
    )
