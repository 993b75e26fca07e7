"""Each channel's usual range per month, year and overall, from summaries that are never made twice.

A summary is a KLL sketch of a channel's values in one month. Sketches can be
merged, so new message files add sketches of their own and earlier files are
not read again, not even for late readings of an old month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.functions import before_cutoff, utc_date
from gearsight.operators.refine import channel_values, parse_messages
from gearsight.schema import CHANNELS
from gearsight.sources.files import exists
from gearsight.streaming.layers import drain, message_stream

#: Size of a sketch. Ranks are then off by about a quarter of a percentage point at most.
SKETCH_K = 2000

_SUMMARY = "month string, channel string, n long, sketch binary"


def month_summaries(readings: DataFrame) -> DataFrame:
    """(month, channel, n, sketch) of all dated readings since the retention cutoff."""
    dated = readings.filter(~before_cutoff("TIMESTAMP")).withColumn("month", F.date_format(utc_date("TIMESTAMP"), "yyyy-MM"))
    return channel_values(dated, "month").groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch")
    )


def add_summaries(spark: SparkSession, folder: str, sink: str, checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Summarises the message files that are new since the last run; returns all stored summaries."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch_id={batch_id}"
        if not exists(batch.sparkSession, f"{target}/_SUCCESS"):  # a replayed batch is already there
            # A shuffle, as coalesce would leave merging all sketches to one task.
            month_summaries(batch).repartition(1).write.mode("append").parquet(target)

    readings = parse_messages(message_stream(spark, folder, max_files), fields=[*CHANNELS, "TIMESTAMP"])
    drain(readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(_SUMMARY).parquet(sink)


def channel_ranges(summaries: DataFrame) -> DataFrame:
    """(period, channel, n, p05, p50, p95) per month, year and 'all', from stored summaries alone."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    merged = summaries.withColumn("period", F.explode(periods)).groupBy("period", "channel").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")
    )
    ranks = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return merged.select("period", "channel", "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(r)).alias(c) for c, r in ranks.items()])
