"""The bronze, silver and gold streams and their catch-up runs."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gearsight.operators.refine import label_readings_split, parse_messages, retain_from
from gearsight.schema import GOLD_COLUMNS, MESSAGE_SCHEMA, PAYLOAD_SCHEMA, READING_COLUMNS, RETENTION_CUTOFF
from gearsight.session import fresh_name, list_in_few_tasks
from gearsight.sources.files import file_versions
from gearsight.sources.messages import CSV_OPTIONS
from gearsight.sources.tables import read_table_by_path, register_external_table


@dataclass(frozen=True)
class Layers:
    """Folders and catalog names of the three layers under one root folder."""

    root: str
    prefix: str = "turbine"

    def data(self, layer: str) -> str:
        return f"{self.root}/{layer}/data"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/{layer}/_checkpoint"

    def table(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    @classmethod
    def fresh(cls, root: str) -> Layers:
        return cls(root=root, prefix=fresh_name("turbine"))


def message_stream(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """New message shard files as a stream of (key, value), at most ``max_files`` files per micro-batch."""
    list_in_few_tasks(spark)
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("maxFilesPerTrigger", int(max_files))
        .csv(folder)
    )


def table_stream(spark: SparkSession, path: str, schema, max_files: int = 1000) -> DataFrame:
    """A table folder as a stream: its existing files first, then every file appended later.

    Folders written by a streaming sink are read through the sink's commit
    log, so only committed files are seen. A backlog is taken in micro-batches
    of at most ``max_files`` files, so a failed batch never redoes everything.
    """
    list_in_few_tasks(spark)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files)).parquet(path)


def append_stream(df: DataFrame, path: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, taking all available input and then stopping."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def drain(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait until an available-now run has finished, however long that takes unless ``timeout_s`` is given."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not catch up within {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def run_bronze(spark: SparkSession, source: str, layers: Layers, max_files: int = 1) -> None:
    """Ingest new message files into bronze as received, one file per micro-batch by default."""
    drain(append_stream(message_stream(spark, source, max_files), layers.data("bronze"), layers.checkpoint("bronze")))
    register_external_table(spark, layers.table("bronze"), layers.data("bronze"))


def run_silver(spark: SparkSession, layers: Layers) -> None:
    """Parse new bronze rows into typed readings."""
    bronze = table_stream(spark, layers.data("bronze"), MESSAGE_SCHEMA)
    drain(append_stream(parse_messages(bronze), layers.data("silver"), layers.checkpoint("silver")))
    register_external_table(spark, layers.table("silver"), layers.data("silver"))


def _committed_snapshot(spark: SparkSession, pattern: str) -> str | None:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(pattern)
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    if not found:
        return None
    return sorted(found[i].getPath().getParent().toString() for i in range(len(found)))[0]


def bucketed_labels(spark: SparkSession, status_path: str, layers: Layers, buckets: int | None = None) -> DataFrame:
    """A snapshot of the label table bucketed by ID, shared by every run while the labels are unchanged.

    Every micro-batch joins its readings with the labels. Bucketed by ID, the
    label side is read in place and only the micro-batch is shuffled; without
    it, each micro-batch would re-shuffle the whole label table. The label
    table has a row per reading, so the snapshot is keyed by its files'
    names, lengths and modification times and the bucket count, and a committed snapshot is reused rather than rebuilt on every catch-up run.
    Each build writes to its own attempt folder, so an interrupted build is
    never mistaken for a complete one and nothing needs deleting.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = read_table_by_path(spark, status_path).select(F.col("ID").cast("long").alias("ID"), "STATUS")
    digest = hashlib.sha256("\n".join([str(buckets), *file_versions(spark, status_path)]).encode()).hexdigest()[:20]
    name = f"{layers.table('labels')}_{digest}"
    if spark.catalog.tableExists(name):
        return spark.table(name)
    committed = _committed_snapshot(spark, f"{layers.root}/labels/{digest}/*/_SUCCESS")
    if committed is not None:
        escaped = committed.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} (ID BIGINT, STATUS STRING) USING parquet "
            f"CLUSTERED BY (ID) SORTED BY (ID) INTO {buckets} BUCKETS LOCATION '{escaped}'"
        )
        return spark.table(name)
    location = f"{layers.root}/labels/{digest}/{uuid.uuid4().hex[:12]}"
    # Dealt by ID first, each bucket is one file; otherwise every task would write a file for every bucket.
    source.repartition(buckets, "ID").write.bucketBy(buckets, "ID").sortBy("ID").option("path", location).saveAsTable(name)
    return spark.table(name)


def run_gold(spark: SparkSession, layers: Layers, status_path: str) -> None:
    """Label new silver readings from the label table as it is at the start of this run.

    A gold table name that retention has moved to a snapshot stays there, so
    that dropped rows don't come back; the next retention run adds the new rows.
    """
    silver = table_stream(spark, layers.data("silver"), PAYLOAD_SCHEMA).select(*READING_COLUMNS)
    labels = bucketed_labels(spark, status_path, layers)
    drain(append_stream(label_readings_split(silver, labels), layers.data("gold"), layers.checkpoint("gold")))
    if not spark.catalog.tableExists(layers.table("gold")):
        register_external_table(spark, layers.table("gold"), layers.data("gold"))


def catch_up(spark: SparkSession, source: str, layers: Layers, status_path: str, max_files: int = 1) -> None:
    """Run bronze, silver and gold in order, each drained before the next starts."""
    run_bronze(spark, source, layers, max_files)
    run_silver(spark, layers)
    run_gold(spark, layers, status_path)


def apply_retention(
    spark: SparkSession, layers: Layers, snapshot: str, cutoff: str = RETENTION_CUTOFF
) -> DataFrame:
    """Write the retained gold rows as a new snapshot and point the gold table at it.

    The live gold folder is left as the stream wrote it (its commit log must
    stay consistent for later runs); readers switch to the snapshot only once
    it is complete.
    """
    gold = spark.read.parquet(layers.data("gold")).select(*GOLD_COLUMNS)
    retain_from(gold, cutoff).write.mode("errorifexists").parquet(snapshot)
    register_external_table(spark, layers.table("gold"), snapshot)
    return spark.read.parquet(snapshot)
