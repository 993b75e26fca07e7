"""JSON payload encoding and lenient decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearsight.schema import CHANNELS, PAYLOAD_SCHEMA

# Microsecond ISO-8601 in UTC; the default JSON format would cut to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Field of the element that follows each payload while it is parsed.
_END = "_end"


def encode_payload(
    channels: list[str] | None = None, id_col: str = "ID", ts_col: str = "TIMESTAMP"
) -> Column:
    """Pack channels, ID and timestamp into one JSON object; NULL fields are omitted."""
    channels = channels or CHANNELS
    return F.to_json(
        F.struct(*[F.col(c) for c in channels], F.col(id_col).alias("ID"), F.col(ts_col).alias("TIMESTAMP")),
        {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC"},
    )


def decode_payloads(text: Column | str, fields: list[str] | None = None) -> Column:
    """The payload as an array of one reading struct, ready to be exploded.

    The text is parsed once, as the first of two elements of a JSON array. The
    second holds a hash of the text. If anything follows the object in the text,
    even a bracket that ends the array early, that element is not where it
    should be, and the text counts as unparsed. ``fields`` limits the parse to
    the fields that are needed.
    """
    text = F.col(text) if isinstance(text, str) else text
    wanted = [f for f in PAYLOAD_SCHEMA.fields if fields is None or f.name in fields]
    # The time is read as text, since a plain number would pass as seconds since 1970.
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "TIMESTAMP" else f for f in wanted])
    schema = schema.add(_END, T.LongType())
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]")), T.ArrayType(schema), strict)

    def reading(objects: Column) -> Column:
        first = F.get(objects, F.lit(0))
        time = first["TIMESTAMP"] if "TIMESTAMP" in schema.names else None
        values = [
            F.when(time.rlike("^[0-9]{4}-"), time.try_cast("timestamp")).alias(f.name)
            if f.name == "TIMESTAMP"
            else first[f.name].alias(f.name)
            for f in wanted
        ]
        ended = (F.size(objects) == 2) & (F.get(objects, F.lit(1))[_END] == F.xxhash64(text))
        return F.when(ended & first.isNotNull(), F.struct(*values))

    return F.transform(F.array(parsed), reading)


def decode_payload(text: Column | str) -> Column:
    """Parse a payload leniently into the reading struct.

    Fields match by exact, case-sensitive name. A missing, null or mistyped
    field is NULL and the others are kept; text that is not a JSON object
    gives a NULL struct. Timestamps with ``Z`` or a numeric offset are read as
    that instant, to the microsecond.
    """
    return F.get(decode_payloads(text), F.lit(0))
