"""Refinement of raw messages into readings (silver) and labelled readings (gold).

Every function takes and returns a DataFrame and works the same on a batch
or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.functions import before_cutoff, decode_payloads
from gearsight.schema import CHANNELS, GOLD_COLUMNS, READING_COLUMNS, RETENTION_CUTOFF

# Number of shuffle keys readings without an ID are spread over in the label join.
NULL_ID_SALTS = 1024


def _parsed_once(messages: DataFrame, value_col: str, *keep: str, fields: list[str] | None = None) -> DataFrame:
    # Emitting the parsed struct from a one-element explode keeps the optimizer
    # from copying the JSON parse into every predicate placed above it: each
    # payload is parsed exactly once, however many filters follow.
    return messages.select(*keep, F.explode(decode_payloads(value_col, fields)).alias("payload"))


def decode_messages(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each payload with its parse flag and decoded fields (value, parsed, ID, channels, TIMESTAMP).

    Columns named in ``keep`` come first.
    """
    parsed = _parsed_once(messages.withColumn("value", F.col(value_col)), "value", *keep, "value")
    return parsed.select(
        *keep,
        "value",
        F.col("payload").isNotNull().alias("parsed"),
        F.col("payload.ID").alias("ID"),
        *[F.col(f"payload.{c}").alias(c) for c in CHANNELS],
        F.col("payload.TIMESTAMP").alias("TIMESTAMP"),
    )


def flatten_payload(df: DataFrame, struct_col: str = "payload") -> DataFrame:
    """Lift a parsed payload's fields to top-level columns, dropping the raw key and value."""
    return df.select(f"{struct_col}.*")


def parse_messages(
    messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (), fields: list[str] = READING_COLUMNS
) -> DataFrame:
    """Silver: one typed reading per message (ID, AN3..AN10, TIMESTAMP); bad text gives NULLs.

    Columns named in ``keep`` (such as the shard a message came from) come first.
    ``fields`` names the reading columns to parse, for jobs that need only a few.
    """
    parsed = _parsed_once(messages, value_col, *keep, fields=fields)
    return parsed.select(*keep, *[F.col(f"payload.{c}").alias(c) for c in fields])


def incomplete_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message with ``reason`` and ``bad_fields``, both NULL if it holds a complete reading.

    The reason is 'no_value', 'not_an_object' or 'bad_fields'; for the last one,
    ``bad_fields`` lists the fields that are missing or mistyped.
    """
    fields = [*CHANNELS, "ID", "TIMESTAMP"]
    bad = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fields])
    reason = (
        F.when(F.col("value").isNull(), "no_value").when(~F.col("parsed"), "not_an_object").when(bad != "", "bad_fields")
    )
    judged = decode_messages(messages, keep=keep).withColumn("reason", reason)
    return judged.select(*keep, "value", "reason", F.when(F.col("reason") == "bad_fields", bad).alias("bad_fields"))


def label_readings(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Gold: each reading with the label of its ID (NULL when unlabelled).

    The label table has one row per reading, so this is a large-to-large join
    and no broadcast is forced; adaptive execution picks the strategy at run
    time and splits skewed partitions. Readings without an ID can never match,
    but hashed on a NULL key they would all land in one shuffle partition; a
    salt in a second join key, the row's number within its scan task, spreads
    them over many keys however alike they are, while readings with an ID keep
    salt 0, the label rows' salt.
    """
    labels = status.select(F.col("ID").cast("long").alias("_label_id"), F.lit(0).cast("long").alias("_label_salt"), "STATUS")
    salted = readings.withColumn(
        "_salt",
        F.when(
            F.col("ID").isNull(), F.monotonically_increasing_id() % NULL_ID_SALTS
        ).otherwise(F.lit(0).cast("long")),
    )
    joined = salted.join(
        labels,
        (salted["ID"] == labels["_label_id"]) & (salted["_salt"] == labels["_label_salt"]),
        "left",
    )
    return joined.select(*GOLD_COLUMNS)


def retain_from(gold: DataFrame, cutoff: str = RETENTION_CUTOFF, ts_col: str = "TIMESTAMP") -> DataFrame:
    """Rows not dated before the UTC cutoff; rows without a timestamp are kept.

    Written as ``ts IS NULL OR ts >= cutoff`` so the bound reaches the Parquet scan.
    """
    return gold.filter(F.col(ts_col).isNull() | ~before_cutoff(ts_col, cutoff))


def label_readings_split(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Gold for inputs whose label side is bucketed by ID.

    Same result as ``label_readings``. The join uses the plain ID key, so a
    label table bucketed by ID is read in place with no shuffle; readings
    without an ID are split off and appended with a NULL label instead of
    being salted, which would change the join keys.
    """
    labels = status.select(F.col("ID").cast("long").alias("ID"), F.col("STATUS"))
    with_id = readings.filter(F.col("ID").isNotNull()).join(labels, "ID", "left")
    without_id = readings.filter(F.col("ID").isNull()).withColumn("STATUS", F.lit(None).cast("string"))
    return with_id.select(*GOLD_COLUMNS).unionByName(without_id.select(*GOLD_COLUMNS))


def batch_gold(messages: DataFrame, status: DataFrame) -> DataFrame:
    """Gold built in batch: parse every message and label it by ID."""
    return label_readings(parse_messages(messages.select("value")), status)


def filter_by_status(gold: DataFrame, status: str) -> DataFrame:
    """Rows of one damage status, matched exactly; unlabelled rows are in no class."""
    return gold.filter(F.col("STATUS") == F.lit(status))


def complete_channels(df: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Rows whose channels are all present."""
    channels = channels or CHANNELS
    cond = F.lit(True)
    for c in channels:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def eligible_for_training(gold: DataFrame) -> DataFrame:
    """Rows that can train the model: labelled and with all eight channels."""
    return complete_channels(gold.filter(F.col("STATUS").isNotNull()))


def channel_values(readings: DataFrame, *keep: str) -> DataFrame:
    """One row per reading and channel with a value: the columns ``keep``, then channel and value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in CHANNELS])
    return readings.select(*keep, F.inline(pairs)).filter(F.col("value").isNotNull())


def exclusion_reason(gold: DataFrame) -> DataFrame:
    """Adds ``reason``: 'no_id', 'no_label', 'missing_channel' or 'eligible', checked in that order."""
    missing = F.lit(False)
    for c in CHANNELS:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(F.col("ID").isNull(), "no_id")
        .when(F.col("STATUS").isNull(), "no_label")
        .when(missing, "missing_channel")
        .otherwise("eligible")
    )
    return gold.withColumn("reason", reason)
