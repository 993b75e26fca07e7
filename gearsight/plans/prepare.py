"""Turn a folder of sensor files into message shards and a label table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gearsight.operators.prepare import prepare_messages
from gearsight.session import fresh_folder
from gearsight.sources.messages import write_message_shards
from gearsight.sources.sensor import read_sensor_files
from gearsight.sources.tables import overwrite_table


def prepare_sensor_messages(
    spark: SparkSession,
    sensor_folder: str,
    labels_path: str,
    raw_path: str,
    shards: int = 5000,
    run_time: datetime | None = None,
    seed: int = 0,
    replace: bool = False,
) -> DataFrame:
    """Read the sensor files, write keyed JSON messages as shards and a label per reading.

    The prepared rows are written once, and both the label table (ID, STATUS)
    and the message shards (key, value) are derived from that copy, so their
    IDs agree by construction. Existing targets are refused unless ``replace``
    is set. Returns the prepared rows.
    """
    run_time = run_time or datetime.now(timezone.utc)
    prepared_path = fresh_folder(spark, "prepared")
    prepare_messages(read_sensor_files(spark, sensor_folder), run_time, seed).write.parquet(prepared_path)
    prepared = spark.read.parquet(prepared_path)
    overwrite_table(spark, prepared.select("ID", "STATUS"), labels_path, replace)
    write_message_shards(prepared.select("key", "value"), raw_path, shards, replace)
    return prepared
