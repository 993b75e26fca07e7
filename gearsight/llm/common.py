"""Helpers shared by the text operators: Arrow batches, free column names, gapless numbering."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearsight.session import materialize

#: Sub-groups into which every group is dealt before its rows are numbered, so
#: that a group holding a third of all rows is still numbered by many tasks.
SALTS = 256

#: Rows that are worked on at once, so that a batch of long texts isn't held in several forms.
ROWS = 1000

#: Bits of a bitmap, a power of two.
BITMAP_BITS = 1 << 26


def map_batches(df: DataFrame, schema: str, make: Callable[[pa.RecordBatch], list], keeps: str | None = None) -> DataFrame:
    """Rows that ``make`` returns (one Arrow array per column of ``schema``) for each batch of ``df``.

    ``keeps`` names what ``make`` gets from ``kept_by_worker``; anything else is let go.
    """
    names = [part.strip().split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go(keeps)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield pa.RecordBatch.from_arrays(make(batch.slice(at, ROWS)), names=names)
        let_go(keeps)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, group: str, key: str, number: str) -> DataFrame:
    """Adds ``number``: 0, 1, 2, ... without gaps inside each ``group``, in no particular order.

    ``key`` spreads a group's rows over ``SALTS`` sub-groups; their sizes,
    summed up, tell where the numbers of each sub-group start. ``df`` is read
    twice, so it must be a stored table.
    """
    salt, start, rank = (free_name(df, x) for x in ("_salt", "_start", "_rank"))
    salted = df.withColumn(salt, F.pmod(F.xxhash64(F.col(key)), F.lit(SALTS)).cast("int"))
    earlier = Window.partitionBy(group).orderBy(salt).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy(group, salt)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, salt, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(start))
    )
    within = Window.partitionBy(group, salt).orderBy(key)
    return (
        salted.withColumn(rank, F.row_number().over(within))
        .join(starts, [group, salt])
        .withColumn(number, (F.col(start) + F.col(rank) - 1).cast("long"))
        .drop(salt, start, rank)
    )


_held: dict[str, Any] = {}


def kept_by_worker(key: str, make: Callable[[], Any]) -> Any:
    """An object that a Python worker keeps for its later tasks, until it needs another one instead."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def let_go(but: str | None = None) -> None:
    """Frees what earlier tasks of this Python worker kept, so that it doesn't add to what comes next.

    Memory that is free already goes back to the system, where other workers can use it.
    """
    if but not in _held:
        _held.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def bitmap(slots: DataFrame) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` bits with the given ones (column ``slot``) set, of the same size whatever their number."""
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint64)


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit that the low end of each value names is set."""
    slot = values.astype(np.uint64) & np.uint64(BITMAP_BITS - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def portions(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters; a longer text stands alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > chars:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read back."""
    return materialize(df, purpose)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
