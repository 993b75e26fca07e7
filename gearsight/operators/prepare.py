"""Preparation of sensor lines into keyed JSON messages and a label per reading."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.functions import encode_payload, message_key, status_from_file_name
from gearsight.operators.ordered import positions
from gearsight.schema import CHANNELS

_LINE_BITS = 32


def reading_ids(lines: DataFrame) -> DataFrame:
    """Adds ``ID``: a unique 64-bit reading ID from the line's file and line number.

    Files are numbered 0, 1, 2, ... in name order, block-wise so no task
    sees every file name, and ID = file number * 2^32 + line number. The ID
    depends only on the line itself, never on partitioning or task order.
    """
    files = positions(lines.select("file_name").distinct(), "file_name").withColumnRenamed("position", "_file_no")
    return lines.join(files, "file_name").withColumn(
        "ID", F.shiftleft(F.col("_file_no").cast("long"), _LINE_BITS) + F.col("line_no").cast("long")
    ).drop("_file_no")


def with_message_keys(df: DataFrame, seed: int, *identity: str) -> DataFrame:
    """Adds ``key``: a seeded uniform integer in [0, 100000) per row identity."""
    return df.withColumn("key", message_key(seed, *identity))


def prepare_messages(lines: DataFrame, run_time: datetime, seed: int = 0) -> DataFrame:
    """Each sensor line as a keyed message with its ID, timestamp, payload and label.

    Output: file_name, line_no, ID, key, TIMESTAMP (the run time, the same for
    every row; UTC unless it names a zone), value (the JSON payload) and STATUS (from the file name).
    """
    ided = reading_ids(lines)
    keyed = with_message_keys(ided, seed, "ID")
    instant = run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
    stamped = keyed.withColumn("TIMESTAMP", F.lit(instant).cast("timestamp"))
    return stamped.select(
        "file_name",
        "line_no",
        "ID",
        "key",
        "TIMESTAMP",
        encode_payload(CHANNELS).alias("value"),
        status_from_file_name("file_name").alias("STATUS"),
    )
