"""Seeded, partitioning-independent pseudo-random values.

Spark's ``rand(seed)`` depends on how rows fall into partitions. These
functions hash the row's own identity with a seed instead, so the same rows
get the same values on any cluster layout and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearsight.schema import KEY_SPACE

_TWO_63 = float(2**63)


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """64-bit hash of the columns, seeded and salted so different uses are independent."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *exprs)


def unit_interval(seed: int, salt: str, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from a seeded hash."""
    h = seeded_hash(seed, salt, *cols).cast("double")
    return (h + F.lit(_TWO_63)) / F.lit(2.0 * _TWO_63)


def message_key(seed: int, *cols: Column | str) -> Column:
    """A uniform integer key in [0, 100000) drawn from the row's identity."""
    return F.pmod(seeded_hash(seed, "message_key", *cols), F.lit(KEY_SPACE)).cast("int")
