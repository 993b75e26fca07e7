"""Stream layers on small message files the test writes: restarts, catch-up and batch equality."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from collections import Counter

from gearsight.operators.refine import batch_gold
from gearsight.schema import GOLD_COLUMNS
from gearsight.sources.messages import read_messages
from gearsight.streaming import layers as streams
from gearsight.streaming.layers import Layers, apply_retention, bucketed_labels, catch_up, run_bronze


def _payload(i: int, ts: str | None) -> str:
    body = {f"AN{c}": (i % 11) / 8 - c / 16 for c in range(3, 11)}
    body["ID"] = 2**40 + i
    if ts:
        body["TIMESTAMP"] = ts
    return json.dumps(body)


def _write_shard(folder: str, name: str, lines: list[tuple]) -> None:
    with open(os.path.join(folder, name), "w") as fh:
        for key, value in lines:
            k = "" if key is None else str(key)
            v = "" if value is None else '"' + value.replace('"', '""') + '"'
            fh.write(f"{k},{v}\n")


def tasks_of_stream(spark, monkeypatch, module) -> list[int]:
    """A list that gets the task count of every stage of the streams that a module runs from now on."""
    tasks, drain = [], module.drain

    def counted(query):
        drain(query)
        tracker = spark.sparkContext.statusTracker()
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
        tasks.extend(tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds)

    monkeypatch.setattr(module, "drain", counted)
    return tasks


def _setup(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = os.path.join(root, "raw")
    os.makedirs(raw)
    # Made-up shards: a header line, a repeat, a NULL value, bad JSON, a 2019 reading, no timestamp.
    _write_shard(raw, "part-00000.csv", [(None, "value"), (1, _payload(1, "2020-03-01T00:00:00Z")), (1, _payload(1, "2020-03-01T00:00:00Z"))])
    _write_shard(raw, "part-00001.csv", [(0, None), (2, '{"AN3":1.5,"ID":'), (3, _payload(3, "2019-06-01T00:00:00Z"))])
    status = spark.createDataFrame([(2**40 + 1, "damaged"), (2**40 + 3, "healthy"), (7, "healthy")], "ID long, STATUS string")
    status_path = os.path.join(root, "status")
    status.write.parquet(status_path)
    return root, raw, status_path


def _gold_rows(df):
    return Counter(tuple(r) for r in df.select(*GOLD_COLUMNS).collect())


def test_restart_adds_only_new_files_and_equals_batch(spark):
    root, raw, status_path = _setup(spark)
    layers = Layers.fresh(os.path.join(root, "lake"))
    catch_up(spark, raw, layers, status_path)
    first = _gold_rows(spark.read.parquet(layers.data("gold")))
    assert sum(first.values()) == 6
    catch_up(spark, raw, layers, status_path)
    assert _gold_rows(spark.read.parquet(layers.data("gold"))) == first
    _write_shard(raw, "part-00002.csv", [(4, _payload(4, None)), (5, _payload(1, "2020-03-01T00:00:00Z"))])
    catch_up(spark, raw, layers, status_path)
    streamed = _gold_rows(spark.read.parquet(layers.data("gold")))
    batch = _gold_rows(batch_gold(read_messages(spark, raw), spark.read.parquet(status_path)))
    assert streamed == batch and sum(streamed.values()) == 8


def test_retention_keeps_undated_rows(spark):
    root, raw, status_path = _setup(spark)
    layers = Layers.fresh(os.path.join(root, "lake"))
    catch_up(spark, raw, layers, status_path)
    kept = apply_retention(spark, layers, os.path.join(root, "gold-retained")).collect()
    assert len(kept) == 5
    assert all(r["TIMESTAMP"] is None or r["TIMESTAMP"].year >= 2020 for r in kept)


def test_label_snapshot_is_reused_until_the_labels_change(spark):
    root, raw, status_path = _setup(spark)
    layers = Layers.fresh(os.path.join(root, "lake"))
    first = bucketed_labels(spark, status_path, layers, buckets=4).inputFiles()
    assert bucketed_labels(spark, status_path, layers, buckets=4).inputFiles() == first
    # Without its catalog entry, as in a new session, the committed snapshot is attached again, not rebuilt.
    for t in spark.catalog.listTables():
        if t.name.startswith(layers.table("labels")):
            spark.sql(f"DROP TABLE {t.name}")
    assert sorted(bucketed_labels(spark, status_path, layers, buckets=4).inputFiles()) == sorted(first)
    assert len(glob.glob(os.path.join(root, "lake", "labels", "*", "*"))) == 1
    spark.createDataFrame([(9, "damaged")], "ID long, STATUS string").write.mode("append").parquet(status_path)
    changed = bucketed_labels(spark, status_path, layers, buckets=4)
    assert sorted(r["ID"] for r in changed.collect()) == [7, 9, 2**40 + 1, 2**40 + 3]
    assert len(glob.glob(os.path.join(root, "lake", "labels", "*", "*"))) == 2


def test_few_tasks_list_the_files_of_a_batch(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/raw")
    for i in range(50):
        _write_shard(f"{root}/raw", f"part-{i:05}.csv", [(i, _payload(i, None))])
    tasks = tasks_of_stream(spark, monkeypatch, streams)
    layers = Layers.fresh(f"{root}/lake")
    run_bronze(spark, f"{root}/raw", layers, max_files=100)
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(layers.data("bronze")).count() == 50


def test_each_bucket_of_the_label_snapshot_is_one_file(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    status = spark.range(400).selectExpr("id AS ID", "'healthy' AS STATUS")
    status.repartition(5).write.parquet(f"{root}/status")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")  # a task per file
    try:
        labels = bucketed_labels(spark, f"{root}/status", Layers.fresh(f"{root}/lake"), buckets=4)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(labels.inputFiles()) == 4 and labels.count() == 400
