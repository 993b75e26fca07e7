"""Which model was in production at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.operators.ordered import positions, prior_max
from gearsight.schema import REGISTERED_NAME

_COPIED = ["seq", "version", "run_id", "model_path", "registered_at"]


def production_at(readings: DataFrame, promotions: DataFrame, name: str = REGISTERED_NAME) -> DataFrame:
    """Each reading (ID, TIMESTAMP) with the registration of ``name`` in production at its time.

    That is the one with the highest seq among those registered by then.
    Readings and registrations are put in one order of time, and a running
    maximum over ordered blocks tells each reading what came before, so neither
    side is compared row by row with the other.
    """
    named = promotions.filter(F.col("model") == F.lit(name))
    versions = positions(named, "seq").withColumn("version", (F.col("position") + 1).cast("int"))
    # Registration times are UTC wall-clock times; microseconds since 1970 compare with instants.
    instant = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', cast(registered_at AS timestamp_ntz))")
    kind = versions.select(*_COPIED).schema
    registered = versions.select(
        F.struct(instant.alias("time"), F.lit(0).alias("later"), F.col("seq").alias("number")).alias("place"),
        F.lit(None).cast("long").alias("ID"),
        F.lit(None).cast("timestamp").alias("TIMESTAMP"),
        F.struct(*_COPIED).alias("registration"),
    )
    taken = readings.filter(F.col("TIMESTAMP").isNotNull()).select(
        F.struct(F.unix_micros("TIMESTAMP").alias("time"), F.lit(1).alias("later"), F.monotonically_increasing_id().alias("number")).alias("place"),
        "ID",
        "TIMESTAMP",
        F.lit(None).cast(kind).alias("registration"),
    )
    known = prior_max(registered.unionByName(taken), "place", "registration", "production").filter("place.later = 1")
    undated = readings.filter(F.col("TIMESTAMP").isNull()).select("ID", "TIMESTAMP", F.lit(None).cast(kind).alias("production"))
    columns = [F.col(f"production.{c}").alias(c) for c in ("seq", "version", "run_id", "model_path", "registered_at")]
    return known.select("ID", "TIMESTAMP", "production").unionByName(undated).select("ID", "TIMESTAMP", *columns)
