"""Time predicates that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearsight.schema import RETENTION_CUTOFF


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as '2020-01-01 00:00:00'."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def before_cutoff(ts: Column | str, cutoff: str = RETENTION_CUTOFF) -> Column:
    """True when the instant is before the UTC cutoff, NULL when the timestamp is NULL.

    Written as a bound on the column, so Parquet row-group statistics can skip data.
    """
    return _col(ts) < utc_instant(cutoff)


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    day = 86_400_000_000
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))
