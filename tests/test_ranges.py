"""Stored summaries give ranges within the allowed error, late readings included."""

from __future__ import annotations

import json
import os
import random
import tempfile

from gearsight.streaming import ranges
from gearsight.streaming.ranges import add_summaries, channel_ranges
from tests.test_streaming import _write_shard, tasks_of_stream


def test_ranges_after_updates_with_late_readings(spark):
    root, rng = tempfile.mkdtemp(prefix="run-", dir="/tmp"), random.Random(3)
    os.makedirs(f"{root}/raw")
    values: dict[str, list[float]] = {}
    # Made-up shards. Each brings readings of every month, so all but the first are late.
    for shard in range(3):
        lines = [(1, None), (1, json.dumps({"AN3": 1.0})), (1, json.dumps({"AN3": 1.0, "TIMESTAMP": "2019-12-31T23:59:59Z"}))]
        for month in ("2020-01", "2020-03", "2021-03"):
            for _ in range(1500):
                value = round(rng.gauss(shard, 1), 2)
                lines.append((1, json.dumps({"AN3": value, "TIMESTAMP": f"{month}-01T00:00:00Z"})))
                for period in (month, month[:4], "all"):
                    values.setdefault(period, []).append(value)
        _write_shard(f"{root}/raw", f"part-{shard}.csv", lines)
        summaries = add_summaries(spark, f"{root}/raw", f"{root}/sink", f"{root}/checkpoint", 1)
    rows = channel_ranges(summaries).collect()
    assert {(r["period"], r["channel"]): r["n"] for r in rows} == {(p, "AN3"): len(v) for p, v in values.items()}
    for row in rows:
        known = values[row["period"]]
        for column, rank in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert row[column] in known
            assert sum(v < row[column] for v in known) <= (rank + 0.01) * len(known)
            assert sum(v <= row[column] for v in known) >= (rank - 0.01) * len(known)


def test_many_tasks_merge_the_sketches_of_a_batch(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/raw")
    # Made-up readings.
    _write_shard(f"{root}/raw", "part-0.csv", [(1, json.dumps({"AN3": 1.0, "TIMESTAMP": "2020-03-01T00:00:00Z"}))])
    tasks = tasks_of_stream(spark, monkeypatch, ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else few readings need one task only
    try:
        add_summaries(spark, f"{root}/raw", f"{root}/sink", f"{root}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in tasks
