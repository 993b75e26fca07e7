"""Text rendering of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(value: Column | str, places: int = 10) -> Column:
    """Fixed-point text with exactly ``places`` digits after the point."""
    value = F.col(value) if isinstance(value, str) else value
    return F.format_string(f"%.{int(places)}f", value)
