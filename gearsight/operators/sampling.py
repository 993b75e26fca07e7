"""Seeded shuffling, capping and splitting that do not depend on partitioning.

Spark's ``rand``-based ``orderBy``, ``limit`` and ``randomSplit`` give
different rows when the input is partitioned differently. Here each row
occurrence gets a seeded hash of its own content and copy number, so the
same seed and input give the same order, sample and split on any cluster.

Identical rows are numbered 1..c first, so each copy is an independent
draw. A group of copies can be huge (one row repeated for a third of the
data): copies are counted with a map-side-combined aggregation and
re-expanded in bounded chunks spread over all tasks, never collected in one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearsight.functions import seeded_hash, unit_interval
from gearsight.session import materialize

COPY_COL = "copy_no"


def number_copies(df: DataFrame, cols: list[str] | None = None, chunk: int = 100_000) -> DataFrame:
    """Each row once per occurrence, with ``copy_no`` numbering identical rows 1..c."""
    cols = cols or df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    small = grouped.filter(F.col("_copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias(COPY_COL)
    )
    # Groups with more copies than one chunk: expand chunk starts first, spread
    # the chunks round-robin over all tasks, then expand each chunk.
    chunk_lit = F.lit(int(chunk)).cast("long")
    starts = grouped.filter(F.col("_copies") > chunk).select(
        *cols,
        "_copies",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk_lit).cast("long"))
        ).alias("_chunk"),
    )
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    big = starts.repartition(tasks).select(
        *cols,
        F.explode(
            F.sequence(
                F.col("_chunk") * chunk_lit + 1,
                F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk_lit),
            )
        ).alias(COPY_COL),
    )
    return small.unionByName(big)


def occurrence_hash(seed: int, salt: str, cols: list[str]) -> Column:
    """Seeded 64-bit hash of a row occurrence (its columns and copy number)."""
    return seeded_hash(seed, salt, *cols, COPY_COL)


def occurrence_uniform(seed: int, salt: str, cols: list[str]) -> Column:
    """Seeded uniform draw in [0, 1) for a row occurrence."""
    return unit_interval(seed, salt, *cols, COPY_COL)


def _bucket_bits(rows: int, rows_per_bucket: int) -> int:
    if rows <= rows_per_bucket:
        return 0
    return min(20, math.ceil(math.log2(rows / rows_per_bucket)))


def _hashed_occurrences(df: DataFrame, seed: int, cols: list[str], numbered: bool) -> DataFrame:
    # Written once under the checkpoint folder: the row count, the range totals and
    # the final selection all read this copy instead of recomputing the input
    # (parsing, labelling and copy numbering) for each of them.
    occ = df if numbered else number_copies(df, cols)
    return materialize(occ.withColumn("_h", occurrence_hash(seed, "shuffle", cols)), "occurrences")


def _bucket(bits: int):
    return F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")


def seeded_positions(
    df: DataFrame,
    seed: int,
    cols: list[str] | None = None,
    rows_per_bucket: int = 1_000_000,
    numbered: bool = False,
) -> DataFrame:
    """Every row occurrence with ``position`` 1..N in a seeded random order.

    The order sorts occurrences by a seeded hash. Positions are computed
    without a single-task sort: hash ranges (buckets) are counted, the
    bucket offsets are prefix-summed over at most 2^20 rows and broadcast,
    and rows are numbered within their bucket. Buckets are sized from the row
    count so each holds about ``rows_per_bucket`` rows.
    """
    cols = cols or [c for c in df.columns if c != COPY_COL]
    occ = _hashed_occurrences(df, seed, cols, numbered)
    bits = _bucket_bits(occ.count(), rows_per_bucket)
    occ = occ.withColumn("_b", _bucket(bits))
    within = Window.partitionBy("_b").orderBy("_h", *cols, COPY_COL)
    numbered_rows = occ.withColumn("_rank", F.row_number().over(within))
    if not bits:
        return numbered_rows.withColumn("position", F.col("_rank").cast("long")).drop("_h", "_b", "_rank")
    counts = occ.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2^20 bucket rows: a bounded single-partition prefix sum and broadcast.
    offsets = counts.select(
        "_b",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        numbered_rows.join(F.broadcast(offsets), "_b")
        .withColumn("position", (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_h", "_b", "_offset", "_rank")
    )


def cap_rows(
    df: DataFrame,
    n: int,
    seed: int,
    cols: list[str] | None = None,
    numbered: bool = False,
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Exactly min(n, N) row occurrences, each equally likely to be kept, same rows at any partitioning.

    The kept rows are those with the n smallest seeded hashes, the first n of
    the seeded order. Rather than numbering every row, hash ranges are
    counted (at most 2^20 totals reach the driver), every range wholly inside
    the first n is kept by a plain filter, and only the one range that
    straddles the cut is ordered. When all rows fit under the cap nothing is
    ordered at all.
    """
    cols = cols or [c for c in df.columns if c != COPY_COL]
    hashed = _hashed_occurrences(df, seed, cols, numbered)
    rows = hashed.count()
    if rows <= n:
        return hashed.drop("_h")
    bits = _bucket_bits(rows, rows_per_bucket)
    hashed = hashed.withColumn("_b", _bucket(bits))
    totals = sorted((r["_b"], r["_n"]) for r in hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).collect())
    before, edge = 0, None
    for bucket, count in totals:
        if before + count >= n:
            edge = bucket
            break
        before += count
    whole = hashed.filter(F.col("_b") < F.lit(edge))
    order = Window.partitionBy("_b").orderBy("_h", *cols, COPY_COL)
    straddling = (
        hashed.filter(F.col("_b") == F.lit(edge))
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= F.lit(int(n - before)))
        .drop("_rank")
    )
    return whole.unionByName(straddling).drop("_h", "_b")


def split_parts(
    df: DataFrame,
    seed: int,
    test_weight: float = 0.2,
    cols: list[str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Adds ``part`` ('train' or 'test') to every row occurrence by a seeded draw."""
    cols = cols or [c for c in df.columns if c != COPY_COL]
    occ = df if numbered else number_copies(df, cols)
    draw = occurrence_uniform(seed, "split", cols)
    return occ.withColumn("part", F.when(draw < F.lit(float(test_weight)), "test").otherwise("train"))


def assign_folds(df: DataFrame, seed: int, folds: int, cols: list[str]) -> DataFrame:
    """Adds ``fold`` in 0..folds-1 by a seeded draw per row occurrence (needs ``copy_no``)."""
    draw = occurrence_uniform(seed, "fold", cols)
    return df.withColumn("fold", F.floor(draw * F.lit(int(folds))).cast("int"))
