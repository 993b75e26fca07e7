"""Column names, schemas and fixed values shared by every job.

The eight vibration channels are the gearbox accelerometer readings, always
used in this order: it is the order of the feature vector the model sees.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight vibration channels, in feature order.
CHANNELS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]

# Damage labels and the file-name prefix that marks a damaged unit.
DAMAGED = "damaged"
HEALTHY = "healthy"
DAMAGED_PREFIX = "D"

# Default model tag and registered model name.
MODEL_TAG = "turbine_gbt"
REGISTERED_NAME = "turbine_gbt_sl"

# Stage names of registered model versions.
PRODUCTION = "Production"
ARCHIVED = "Archived"

# Run status of a completed training run.
FINISHED = "FINISHED"

# Upper bound (exclusive) of message keys.
KEY_SPACE = 100_000

# Retention cutoff: readings before this instant are removed from gold.
RETENTION_CUTOFF = "2020-01-01 00:00:00"

SENSOR_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in CHANNELS])

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("value", T.StringType())]
)

# Payload schema. ID stays a 64-bit integer: a double would merge IDs above 2^53.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CHANNELS]
    + [T.StructField("ID", T.LongType()), T.StructField("TIMESTAMP", T.TimestampType())]
)

READING_COLUMNS = ["ID", *CHANNELS, "TIMESTAMP"]
GOLD_COLUMNS = [*READING_COLUMNS, "STATUS"]

# Run and registration times are UTC wall-clock times without a zone.
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("auroc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("model_path", T.StringType()),
    ]
)

PROMOTIONS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)
