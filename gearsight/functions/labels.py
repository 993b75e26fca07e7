"""Labels derived from sensor file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearsight.schema import DAMAGED, DAMAGED_PREFIX, HEALTHY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of_path(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def name_prefix(name: Column | str) -> Column:
    """First character of a name, exactly as written."""
    return F.substring(_col(name), 1, 1)


def status_from_file_name(name: Column | str) -> Column:
    """'damaged' when the name starts with a capital D, otherwise 'healthy'."""
    return F.when(name_prefix(name) == F.lit(DAMAGED_PREFIX), F.lit(DAMAGED)).otherwise(F.lit(HEALTHY))
