"""Rebuilding from sensor files replaces everything; a challenger is promoted only if it is better."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from gearsight.plans.challenge import compare_before_promotion, older_half, split_by_id
from gearsight.plans.rebuild import current_gold, rebuild
from gearsight.session import materialize


def _sensor_file(folder: str, name: str, lines: list[str]) -> None:
    with gzip.open(os.path.join(folder, name), "wt") as fh:
        fh.write("\n".join(lines) + "\n")


def test_a_second_run_leaves_only_its_own_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in ("one", "two"):
        os.makedirs(f"{root}/{part}")
    # Made-up sensor lines: a repeat, an unparsable number, a value that JSON can't hold.
    _sensor_file(f"{root}/one", "D1.csv.gz", ["1,2,3,4,5,6,7,8.25"] * 2)
    _sensor_file(f"{root}/two", "d2.csv.gz", ["0.1,x,NaN,4,5,6,7,8", ",,,,,,,"])
    _sensor_file(f"{root}/two", "D3.csv.gz", ["-1e-7,2,3,4,5,6,7,8"])
    first = rebuild(spark, f"{root}/one", f"{root}/lake", datetime(2021, 5, 1), shards=3)
    assert sorted((r["AN10"], r["STATUS"]) for r in first.collect()) == [(8.25, "damaged")] * 2
    rebuild(spark, f"{root}/two", f"{root}/lake", datetime(2022, 6, 2), shards=3)
    rows = current_gold(spark.newSession(), f"{root}/lake").collect()
    assert {r["TIMESTAMP"].replace(tzinfo=None) for r in rows} == {datetime(2022, 6, 2)}
    assert len({r["ID"] for r in rows}) == 3
    assert sorted(((r["AN3"], r["AN4"], r["AN5"], r["STATUS"]) for r in rows), key=repr) == [
        (-1e-07, 2.0, 3.0, "damaged"), (0.1, None, None, "healthy"), (None, None, None, "healthy")
    ]


def test_ids_are_not_split_and_the_older_half_is_older(spark):
    # Made-up readings, four of each ID, some undated.
    rows = spark.range(4001).select((F.col("id") % 1000).alias("ID"), F.when(F.col("id") > 500, F.timestamp_seconds(F.col("id") % 700)).alias("TIMESTAMP"))
    parts = split_by_id(rows, 7).groupBy("ID").agg(F.count_distinct("part").alias("parts"), F.min("part").alias("part")).collect()
    assert {r["parts"] for r in parts} == {1}
    assert 150 < sum(r["part"] == "test" for r in parts) < 250
    old = [r["TIMESTAMP"] for r in older_half(materialize(rows, "halves")).collect()]
    every = sorted(r["TIMESTAMP"] for r in rows.filter("TIMESTAMP IS NOT NULL").collect())
    assert sorted(old) == every[:2000]


def test_the_better_model_is_in_production(spark, folders):
    found = {r["role"]: r for r in compare_before_promotion(spark, folders["small"]).collect()}
    champion, challenger = found["champion"], found["challenger"]
    assert champion["test_rows"] == challenger["test_rows"] > 0
    assert champion["train_rows"] == challenger["train_rows"] // 2
    assert champion["production"] != challenger["production"]
    assert challenger["production"] == (challenger["auroc"] > champion["auroc"])
