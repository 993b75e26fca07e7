"""Seeded shuffling, capping and splitting: exact sizes and independence from partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from gearsight.operators.sampling import cap_rows, number_copies, seeded_positions, split_parts


def _rows(spark):
    # Made-up rows: 300 distinct readings, one row repeated 200 times, NULL IDs.
    base = spark.range(300).select(F.col("id").alias("ID"), (F.col("id") % 7).cast("double").alias("v"))
    hot = spark.range(200).select(F.lit(5).cast("long").alias("ID"), F.lit(5.0).alias("v"))
    nulls = spark.range(20).select(F.lit(None).cast("long").alias("ID"), (F.col("id") % 2).cast("double").alias("v"))
    return base.unionByName(hot).unionByName(nulls)


def test_copies_are_numbered_in_chunks(spark):
    out = number_copies(_rows(spark), ["ID", "v"], chunk=7).collect()
    assert len(out) == 520
    hot = sorted(r["copy_no"] for r in out if r["ID"] == 5 and r["v"] == 5.0)
    assert hot == list(range(1, 202))


def test_positions_are_a_permutation_stable_across_partitionings(spark):
    rows = _rows(spark)
    a = seeded_positions(rows.repartition(1), 3, ["ID", "v"], rows_per_bucket=50)
    b = seeded_positions(rows.repartition(7), 3, ["ID", "v"], rows_per_bucket=50)
    pa = sorted((r["position"], r["ID"], r["v"]) for r in a.collect())
    pb = sorted((r["position"], r["ID"], r["v"]) for r in b.collect())
    assert [p[0] for p in pa] == list(range(1, 521))
    assert pa == pb
    c = seeded_positions(rows, 4, ["ID", "v"], rows_per_bucket=50)
    assert sorted((r["position"], r["ID"], r["v"]) for r in c.collect()) != pa


def test_hot_copies_are_spread_through_the_order(spark):
    positions = [r["position"] for r in seeded_positions(_rows(spark), 9, ["ID", "v"]).collect() if r["ID"] == 5]
    assert max(positions) - min(positions) > 300


def test_cap_is_exact_and_reproducible(spark):
    rows = _rows(spark)
    first = Counter(tuple(r) for r in cap_rows(rows.repartition(3), 100, 11, ["ID", "v"]).collect())
    again = Counter(tuple(r) for r in cap_rows(rows.repartition(5), 100, 11, ["ID", "v"]).collect())
    assert sum(first.values()) == 100
    assert first == again
    assert cap_rows(rows, 10_000, 11, ["ID", "v"]).count() == 520


def test_split_is_disjoint_complete_and_stable(spark):
    rows = _rows(spark)
    a = split_parts(rows.repartition(2), 5, 0.2, ["ID", "v"])
    b = split_parts(rows.repartition(6), 5, 0.2, ["ID", "v"])
    sa = Counter((r["ID"], r["v"], r["copy_no"], r["part"]) for r in a.collect())
    sb = Counter((r["ID"], r["v"], r["copy_no"], r["part"]) for r in b.collect())
    assert sa == sb and sum(sa.values()) == 520
    test_share = sum(n for k, n in sa.items() if k[3] == "test") / 520
    assert abs(test_share - 0.2) < 4 * (0.16 / 520) ** 0.5


def test_cap_equals_the_first_positions(spark):
    rows = _rows(spark)
    first = seeded_positions(rows, 21, ["ID", "v"], rows_per_bucket=40).filter("position <= 137")
    expected = Counter((r["ID"], r["v"], r["copy_no"]) for r in first.collect())
    capped = cap_rows(rows, 137, 21, ["ID", "v"], rows_per_bucket=40)
    assert Counter((r["ID"], r["v"], r["copy_no"]) for r in capped.collect()) == expected
