"""Jobs over messages, readings and the gold table, all in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearsight.functions import before_cutoff, decode_payload, encode_payload, name_prefix, status_from_file_name
from gearsight.operators import arrival, drift, history, profiling, spectrum, unusual
from gearsight.operators.prepare import reading_ids, with_message_keys
from gearsight.operators.refine import (
    complete_channels,
    decode_messages,
    exclusion_reason,
    filter_by_status,
    flatten_payload,
    incomplete_messages,
    label_readings,
    parse_messages,
    retain_from,
)
from gearsight.plans import inputs
from gearsight.schema import CHANNELS, DAMAGED, GOLD_COLUMNS, READING_COLUMNS, REGISTERED_NAME
from gearsight.session import fresh_folder, fresh_name, materialize
from gearsight.sources.tables import keep_unless, overwrite_table, register_external_table


def decode_payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every message value with its parse flag and leniently decoded fields."""
    return decode_messages(inputs.messages(spark, folder).select("value"))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without a complete reading, with the reason; the others go on to a table of their own.

    Both tables are written from one stored judgement, so no message is in both or in neither.
    """
    messages = inputs.messages(spark, folder).select("file_name", "key", "value")
    judged = incomplete_messages(messages, keep=("file_name", "key"))
    judged = materialize(judged, "judged-messages")
    complete = judged.filter(F.col("reason").isNull()).select(*messages.columns)
    complete_path, quarantine_path = fresh_folder(spark, "complete-messages"), fresh_folder(spark, "quarantine")
    complete.write.parquet(complete_path)
    judged.filter(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    register_external_table(spark, fresh_name("complete_messages"), complete_path)
    return register_external_table(spark, fresh_name("quarantined_messages"), quarantine_path)


def flatten_payload_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed payload fields as top-level columns (AN3..AN10, ID, TIMESTAMP); key and value dropped."""
    parsed = inputs.messages(spark, folder).select("value").select(decode_payload("value").alias("payload"))
    return flatten_payload(parsed)


def encode_payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an ID re-encoded as JSON payloads (microsecond UTC timestamps)."""
    readings = inputs.silver(spark, folder).filter(F.col("ID").isNotNull())
    return readings.select("ID", encode_payload(CHANNELS).alias("payload"))


def readings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per UTC year of their timestamp, to size what retention removes."""
    return profiling.readings_per_year(inputs.reading_times(spark, folder))


def label_from_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor file: its name's first character, the damage label it implies and its line count."""
    lines = inputs.sensor_lines(spark, folder)
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", name_prefix("file_name").alias("prefix"), status_from_file_name("file_name").alias("STATUS"), "lines"
    )


def assign_reading_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A unique, stable 64-bit ID per sensor line, written once so every later use agrees."""
    ided = reading_ids(inputs.sensor_lines(spark, folder).select("file_name", "line_no"))
    target = fresh_folder(spark, "reading-ids")
    ided.select("file_name", "line_no", "ID").write.parquet(target)
    return spark.read.parquet(target)


def draw_message_keys(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A seeded uniform message key in 0..99,999 per sensor line."""
    lines = inputs.sensor_lines(spark, folder).select("file_name", "line_no")
    return with_message_keys(lines, seed, "file_name", "line_no")


def project_label_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the ID and label columns of the label table."""
    return inputs.status(spark, folder).select("ID", "STATUS")


def count_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw message, label and sensor-line tables."""
    parts = [
        profiling.row_count(inputs.table(spark, folder, name)).select(F.lit(name).alias("table_name"), "rows")
        for name in ("turbine_messages", "turbine_status", "sensor_files")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Retained gold readings per status (NULL is its own group) and their share."""
    return profiling.count_by(inputs.retained_gold(spark, folder), "STATUS")


def channel_spread_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per status: rows and sample stddev of AN8, AN9 and AN10 in retained gold."""
    return profiling.spread_by_status(inputs.retained_gold(spark, folder))


def profile_damage_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled status and channel: count, mean, sample stddev, min and max."""
    return profiling.describe_by_status(inputs.retained_gold(spark, folder))


def channel_histogram(spark: SparkSession, folder: str, channel: str = "AN9", width: float = 0.25) -> DataFrame:
    """Counts per status and value bin of one channel in retained gold."""
    return profiling.channel_histogram(inputs.retained_gold(spark, folder), channel, width)


def filter_by_status_job(spark: SparkSession, folder: str, status: str = DAMAGED) -> DataFrame:
    """Retained gold readings of one status."""
    return filter_by_status(inputs.retained_gold(spark, folder), status)


def training_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Retained gold rows per reason they can or cannot train the model."""
    return profiling.eligibility_counts(exclusion_reason(inputs.retained_gold(spark, folder)))


def retain_from_2020(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Gold replaced by its rows not dated before 2020: a new version, to which the table name moves."""
    name = table_name or fresh_name("turbine_gold")
    gold_v1 = fresh_folder(spark, "gold")
    inputs.gold(spark, folder).write.parquet(gold_v1)
    gold = register_external_table(spark, name, gold_v1)
    gold_v2 = fresh_folder(spark, "gold")
    retain_from(gold).write.parquet(gold_v2)
    return register_external_table(spark, name, gold_v2)


def delete_where_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Readings table rewritten without the rows dated before 2020 (NULL dates kept)."""
    version_1 = fresh_folder(spark, "readings")
    inputs.silver(spark, folder).write.parquet(version_1)
    version_2 = fresh_folder(spark, "readings")
    keep_unless(spark.read.parquet(version_1), before_cutoff("TIMESTAMP")).write.parquet(version_2)
    return spark.read.parquet(version_2)


def relabel_gold_batch(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Gold rebuilt in batch from the current labels; the gold table name moves to the new version."""
    target = fresh_folder(spark, "gold")
    relabelled = label_readings(inputs.silver(spark, folder), inputs.status(spark, folder))
    overwrite_table(spark, relabelled.select(*GOLD_COLUMNS), target)
    return register_external_table(spark, table_name or fresh_name("turbine_gold"), target)


def silver_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver in batch: every message value parsed into typed columns."""
    return inputs.silver(spark, folder).select(*READING_COLUMNS)


def latest_reading_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per ID: the latest version of re-sent readings, with how many versions arrived.

    Producers re-send a reading with the same ID, a later timestamp and
    corrected channels. The latest timestamp wins (undated versions count as
    oldest); remaining ties go to the larger channel values. Exact repeats of a
    reading are one version. Both steps combine map-side, so an ID sent a
    million times costs no more than one sent once.
    """
    readings = inputs.silver(spark, folder).filter(F.col("ID").isNotNull()).distinct()
    latest = readings.groupBy("ID").agg(
        F.max(F.struct("TIMESTAMP", *CHANNELS)).alias("latest"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select("ID", *[F.col(f"latest.{c}").alias(c) for c in CHANNELS], "latest.TIMESTAMP", "versions")


def hot_message_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The most used message keys and their share of all messages, to plan partitioning.

    A key left unset by producers (key 0) can carry a large share of the
    traffic; anything partitioned by key inherits that skew. Counting is one
    map-side-combined aggregation; the top keys come from a top-k that keeps
    ``top`` rows per partition before merging, and only those rows are
    ranked. The total is the table's row count, which Parquet answers from
    file metadata, brought back to the driver as one number.
    """
    messages = inputs.messages(spark, folder)
    counts = messages.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = messages.count()
    order = [F.desc("n"), F.asc_nulls_last("key")]
    leaders = counts.orderBy(*order).limit(int(top))
    share = (F.col("n") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    return leaders.select(
        "key", "n", share.alias("share"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """How many message lines are exact repeats of an earlier delivery (at-least-once transport)."""
    lines = inputs.messages(spark, folder).select("key", "value")
    per_line = lines.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.agg(
        F.sum("copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats"),
    )


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Dated readings per arrival-delay range behind earlier shards, with the share each watermark admits.

    The shard and time of every dated reading are written once, since both
    the per-shard maxima and the per-reading delays read them and parsing
    the payloads is the costly step.
    """
    messages = inputs.messages(spark, folder).select("file_name", "value")
    parsed = parse_messages(messages, keep=("file_name",), fields=["TIMESTAMP"])
    dated = materialize(parsed.filter(F.col("TIMESTAMP").isNotNull()), "dated-readings")
    high_water = arrival.prior_high_water(arrival.shard_latest(dated))
    return arrival.delay_buckets(arrival.reading_delays(dated, high_water))


def channel_correlation_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled status, how strongly each pair of channels moves together in retained gold.

    Damage shows in AN8 to AN10; comparing the pairwise correlations of
    damaged and healthy units tells whether those channels carry separate
    evidence or repeat one signal.
    """
    return profiling.channel_correlations(inputs.retained_gold(spark, folder))


def channel_drift_by_month(spark: SparkSession, folder: str, baseline_year: int = 2020) -> DataFrame:
    """Per later month and channel, how far its readings have drifted from the baseline year's, to know when to retrain."""
    return drift.month_drift(inputs.silver(spark, folder), baseline_year)


def production_model_at_reading(spark: SparkSession, folder: str, name: str = REGISTERED_NAME) -> DataFrame:
    """Each reading with the model version that was in production when it was taken."""
    readings = parse_messages(inputs.messages(spark, folder).select("value"), fields=["ID", "TIMESTAMP"])
    taken = materialize(readings, "reading-times")
    return history.production_at(taken, inputs.promotions(spark, folder), name).select(
        "ID", "TIMESTAMP", "seq", "version", "run_id", "model_path", "registered_at"
    )


def find_unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings unlike those of healthy turbines as a whole, found without any example of damage."""
    gold = complete_channels(inputs.retained_gold(spark, folder)).select("ID", "STATUS", *CHANNELS)
    return unusual.unusual_readings(materialize(gold, "complete-readings")).select("ID", "STATUS", "distance", "unusual")


def vibration_spectrum(spark: SparkSession, folder: str, width: int = 64) -> DataFrame:
    """Each turbine's vibration power per frequency, where worn gears and bearings show as peaks."""
    return spectrum.vibration_spectrum(inputs.sensor_lines(spark, folder), width)
