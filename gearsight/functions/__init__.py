"""Column expressions: payload codec, labels, keys, hashing and formatting.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation.
"""

from gearsight.functions.codec import decode_payload, decode_payloads, encode_payload
from gearsight.functions.labels import file_name_of_path, name_prefix, status_from_file_name
from gearsight.functions.random import message_key, seeded_hash, unit_interval
from gearsight.functions.text import fixed_decimals
from gearsight.functions.time import before_cutoff, utc_date, utc_year

__all__ = [
    "before_cutoff",
    "decode_payload",
    "decode_payloads",
    "encode_payload",
    "file_name_of_path",
    "fixed_decimals",
    "message_key",
    "name_prefix",
    "seeded_hash",
    "status_from_file_name",
    "unit_interval",
    "utc_date",
    "utc_year",
]
