"""Message folders: CSV shards of (key, value) lines as producers drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.schema import MESSAGE_SCHEMA
from gearsight.sources.files import write_in_place

# CSV dialect of message shards: quotes inside values are doubled, so commas,
# quotes and backslashes in a payload survive unchanged. No header line.
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"'}


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All (key, value) lines of a message folder, as received."""
    return spark.read.schema(MESSAGE_SCHEMA).options(**CSV_OPTIONS).csv(folder)


def write_message_shards(df: DataFrame, folder: str, shards: int = 5000, replace: bool = False) -> None:
    """Fill a folder with the messages spread round-robin over at most ``shards`` CSV files.

    Round-robin spreading gives files of near-equal size whatever the keys,
    so a hot key cannot make one huge shard. An existing folder is refused
    unless ``replace`` is set, and then kept aside (see ``write_in_place``).
    """
    dealt = df.select(F.col("key").cast("long"), F.col("value")).repartition(int(shards))
    write_in_place(df.sparkSession, folder, lambda new: dealt.write.options(**CSV_OPTIONS).csv(new), replace)


def rows_per_file(df: DataFrame) -> DataFrame:
    """Row count of each file a file-source DataFrame was read from."""
    return (
        df.select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
