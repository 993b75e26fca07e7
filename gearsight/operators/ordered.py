"""Running aggregates in a global order without one task seeing every row.

A window ordered over a whole table runs in a single task. Here rows are
range-partitioned on the order column into contiguous, ordered blocks and
written once, so every pass sees the same blocks. A block-level total is
combined over the blocks (one row per block, a count fixed by configuration,
so it is broadcast), and each row adds what comes before it inside its block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearsight.session import materialize

BLOCK_COL = "_block"


def in_blocks(df: DataFrame, order_col: str, blocks: int | None = None) -> DataFrame:
    """The rows with ``_block``: ordered, contiguous ranges of ``order_col``, written once."""
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(int(blocks), order_col).withColumn(BLOCK_COL, F.spark_partition_id())
    return materialize(ranged, "ordered-blocks")


def positions(df: DataFrame, order_col: str, blocks: int | None = None) -> DataFrame:
    """Adds ``position``: 0, 1, 2, ... in ascending order of a unique column."""
    ranged = in_blocks(df, order_col, blocks)
    earlier = Window.orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(BLOCK_COL)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(BLOCK_COL, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy(BLOCK_COL).orderBy(order_col)))
    return (
        within.join(F.broadcast(offsets), BLOCK_COL)
        .withColumn("position", (F.col("_offset") + F.col("_rank") - 1).cast("long"))
        .drop(BLOCK_COL, "_offset", "_rank")
    )


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str, blocks: int | None = None) -> DataFrame:
    """Adds ``out_col``: the max of ``value_col`` over all rows before each row (NULL for the first).

    ``order_col`` must be unique.
    """
    ranged = in_blocks(df, order_col, blocks)
    earlier_blocks = Window.orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    block_prior = (
        ranged.groupBy(BLOCK_COL)
        .agg(F.max(value_col).alias("_block_max"))
        .select(BLOCK_COL, F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    )
    earlier_rows = Window.partitionBy(BLOCK_COL).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before_row", F.max(value_col).over(earlier_rows))
    return (
        within.join(F.broadcast(block_prior), BLOCK_COL)
        .withColumn(out_col, F.greatest("_before_block", "_before_row"))
        .drop(BLOCK_COL, "_before_block", "_before_row")
    )
