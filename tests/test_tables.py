"""Stored-table maintenance: safe overwrite, compaction, sized writes, deletion and registration."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gearsight.session import fresh_folder
from gearsight.sources import tables
from gearsight.sources.messages import write_message_shards


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*.parquet"))]


def test_overwrite_refuses_its_own_source(spark):
    folder = fresh_folder(spark, "t")
    spark.range(10).write.parquet(folder)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark, spark.read.parquet(folder).filter("id > 3"), folder)
    assert spark.read.parquet(folder).count() == 10
    tables.overwrite_table(spark, spark.range(4), folder, replace=True)
    assert sorted(r[0] for r in spark.read.parquet(folder).collect()) == [0, 1, 2, 3]


def test_overwrite_refuses_its_own_partitions(spark):
    folder = fresh_folder(spark, "t")
    spark.range(10).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(folder)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark, spark.read.parquet(folder).filter("id > 3"), folder, replace=True)
    assert spark.read.parquet(folder).count() == 10


def test_replacing_keeps_the_old_version_aside(spark):
    root = _scratch()
    folder = os.path.join(root, "t")
    spark.range(10).write.parquet(folder)
    tables.overwrite_table(spark, spark.range(3), folder, replace=True)
    assert spark.read.parquet(folder).count() == 3
    kept = [x for x in os.listdir(root) if x.startswith("t__before-")]
    assert [spark.read.parquet(os.path.join(root, x)).count() for x in kept] == [10]


def test_overwrite_refuses_existing_data_by_default(spark):
    folder = os.path.join(_scratch(), "t")
    spark.range(10).write.parquet(folder)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark, spark.range(4), folder)
    with pytest.raises(ValueError):
        write_message_shards(spark.range(4).select(F.col("id").alias("key"), F.lit("v").alias("value")), folder, 2)
    assert spark.read.parquet(folder).count() == 10
    fresh = os.path.join(_scratch(), "new")
    tables.overwrite_table(spark, spark.range(4), fresh)
    assert spark.read.parquet(fresh).count() == 4


def _empty(spark, root):
    spark.range(0).write.parquet(os.path.join(root, "empty"))
    return os.path.join(root, "empty")


def test_compaction_keeps_every_row_in_few_files(spark):
    root = _scratch()
    source = os.path.join(root, "small")
    rows = spark.range(1000).select((F.col("id") % 13).alias("key"), F.lit("x").alias("value"))
    rows.repartition(40).write.parquet(source)
    out = tables.compact_table(spark, source, os.path.join(root, "big"), rows_per_file=300, name="compacted_t")
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, rows.collect()))
    assert len(_files(os.path.join(root, "big"))) <= 4 + 4
    assert max(pq.ParquetFile(p).metadata.num_rows for p in _files(os.path.join(root, "big"))) <= 300
    one = os.path.join(root, "one")
    assert tables.compact_table(spark, source, one).count() == 1000 and len(_files(one)) == 1
    assert tables.compact_table(spark, _empty(spark, root), os.path.join(root, "none")).count() == 0
    assert spark.table("compacted_t").count() == 1000
    with pytest.raises(ValueError):
        tables.compact_table(spark, source, source)


def test_sized_write_caps_rows_per_file(spark):
    target = os.path.join(_scratch(), "sized")
    tables.write_sized(spark.range(2500), target, max_rows=400)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in _files(target)]
    assert sum(counts) == 2500 and max(counts) <= 400


def test_delete_keeps_rows_where_the_predicate_is_unknown(spark):
    root = _scratch()
    source = os.path.join(root, "v1")
    spark.createDataFrame([(1, 2019), (2, 2021), (3, None)], "id long, year int").write.parquet(source)
    out = tables.delete_where(spark, source, os.path.join(root, "v2"), F.col("year") < 2020)
    assert sorted(r["id"] for r in out.collect()) == [2, 3]
    assert spark.read.parquet(source).count() == 3


def test_register_twice_and_set_properties(spark):
    folder = os.path.join(_scratch(), "status")
    spark.createDataFrame([(1, "healthy")], "ID long, STATUS string").write.parquet(folder)
    tables.register_external_table(spark, "status_t", folder)
    again = tables.register_external_table(spark, "status_t", folder)
    assert again.collect()[0]["STATUS"] == "healthy"
    props = tables.set_table_properties(spark, "status_t", {"autoOptimize.autoCompact": "true"}).collect()
    assert [(r["key"], r["value"]) for r in props] == [("autoOptimize.autoCompact", "true")]
    assert os.path.exists(folder)
