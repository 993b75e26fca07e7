"""Readers for the turbines' sensor files: headerless gzip CSV, eight channels per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearsight.schema import CHANNELS, SENSOR_SCHEMA


def read_sensor_files(spark: SparkSession, folder: str, schema: T.StructType = SENSOR_SCHEMA) -> DataFrame:
    """All lines of the sensor files in a folder, typed by the declared schema.

    Output: file_name, line_no (1-based position in its file) and the channels.
    Unparsable numbers and missing fields become NULL; a header line gives all
    NULLs; no line is dropped, blank ones included. A task reads each split of
    a file whole and in order, so a line's number is its distance from the
    first line of its split plus the line counts of the file's earlier splits.
    A first pass counts the lines of each split, a second one numbers them.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
        "value",
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("_path", "_start")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    fields = F.from_csv("value", columns, {"mode": "PERMISSIVE"})
    # One row per split, which planning the scan lists anyway.
    return lines.join(F.broadcast(splits), ["_path", "_start"]).select(
        "file_name",
        (F.col("_place") - F.col("_first") + F.col("_offset") + 1).cast("long").alias("line_no"),
        F.inline(F.array(fields)),  # one parse for all channels
    )


def read_sensor_file_untyped(spark: SparkSession, path: str) -> DataFrame:
    """One sensor file as positional text columns _c0.._c7, with line numbers, for inspection."""
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(CHANNELS))])
    return read_sensor_files(spark, path, text_schema).drop("file_name")


def preview_lines(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The first n lines of a text file, as stored, with their 1-based position."""
    head = spark.read.text(path).head(int(n))  # reads on only until it has n lines
    return spark.createDataFrame([(i, row["value"]) for i, row in enumerate(head, start=1)], "line_no int, line string")
