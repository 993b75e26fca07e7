"""Packing tokenised documents into sequences of a fixed capacity.

Documents are cut into pieces of at most the capacity. Pieces above a third of
the capacity are matched first: at most two of them fit one sequence, so each,
from the longest down, takes the longest partner that still fits. The shorter
pieces, again from the longest down, then fill the tightest gap that holds them.

Only lengths matter for that, and there are no more distinct lengths than the
capacity. The driver therefore plans with the number of pieces of each length,
in runs of equal sequences, whatever the number of documents. Each piece then
finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.llm.common import map_batches, numbered


class _Plan:
    """Runs of places: piece ``first + i`` of a length goes to sequence ``sequence + i // each``."""

    def __init__(self, capacity: int, counts: dict[int, int]):
        self.capacity = capacity
        self.left = dict(counts)
        self.given: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first, each, sequence, offset
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, how many)
        self.sizes: list[int] = []  # the keys of gaps, ascending
        self.sequences = 0

    def place(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.given[length], each, sequence, offset))
        self.given[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def add_gap(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.gaps:
                self.gaps[room] = []
                insort(self.sizes, room)
            self.gaps[room].append((sequence, count))

    def take_gap(self, room: int) -> tuple[int, int]:
        run = self.gaps[room].pop()
        if not self.gaps[room]:
            del self.gaps[room]
            self.sizes.pop(bisect_left(self.sizes, room))
        return run


def plan_places(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences used."""
    plan = _Plan(capacity, counts)
    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while plan.left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            at = min(at, bisect_left(large, length))
            while at >= 0 and plan.left[large[at]] < (2 if large[at] == length else 1):
                at -= 1
            if at < 0:
                n = plan.left[length]
                start = plan.open(n)
                plan.place(length, n, 1, start, 0)
                plan.add_gap(capacity - length, start, n)
            elif (other := large[at]) == length:
                n = plan.left[length] // 2
                start = plan.open(n)
                plan.place(length, 2 * n, 2, start, 0)
                plan.add_gap(capacity - 2 * length, start, n)
            else:
                n = min(plan.left[length], plan.left[other])
                start = plan.open(n)
                plan.place(length, n, 1, start, 0)
                plan.place(other, n, 1, start, length)
                plan.add_gap(capacity - length - other, start, n)
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while n := plan.left[length]:
            at = bisect_left(plan.sizes, length)
            if at == len(plan.sizes):
                each = capacity // length
                bins = -(-n // each)
                plan.add_gap(capacity, plan.open(bins), bins)
                continue
            room = plan.sizes[at]
            start, bins = plan.take_gap(room)
            each = room // length
            full = min(bins, n // each)
            if full:
                plan.place(length, full * each, each, start, capacity - room)
                plan.add_gap(room - each * length, start, full)
            else:
                full = 1
                plan.place(length, n, n, start, capacity - room)
                plan.add_gap(room - n * length, start, 1)
            plan.add_gap(room, start + full, bins - full)
    return plan.runs, plan.sequences


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` of 1 to ``capacity``.

    ``key`` spreads pieces of a common length over tasks. Pieces longer than
    the capacity, shorter than 1 or of null length raise an error.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(x is None or not 1 <= x <= capacity for x in counts):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    runs, _ = plan_places(counts, capacity)
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    starts = table[:, 0] << 44 | table[:, 1]
    ranked = numbered(pieces, "length", key, "_number")
    names = pieces.columns
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
        number = batch.column("_number").to_numpy(zero_copy_only=False)
        run = table[np.searchsorted(starts, length << 44 | number, side="right") - 1]
        step = number - run[:, 1]
        return [*(batch.column(c) for c in names), pa.array(run[:, 3] + step // run[:, 2]), pa.array(run[:, 4] + step % run[:, 2] * length)]

    return map_batches(ranked.select(*names, "_number"), schema, place)
