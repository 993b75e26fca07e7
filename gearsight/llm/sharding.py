"""Dealing indivisible groups of documents out to shards by best-fit decreasing.

Documents with equal texts form a group that stays together. Groups, largest
first, enter the shard with the tightest room that still holds them; a balanced
tree over the shards' free room finds it. For a given number of shards, the
smallest capacity for which they suffice is searched, so their sizes come out
nearly equal.

The driver packs a bounded number of items. Groups of at least
1 / ``LARGE`` of a shard are packed one by one; there can't be more than
``LARGE`` per shard. All smaller ones are first gathered by hash into
``BUNDLES`` bundles, each far smaller than a shard.

A null text counts as an empty one. Rows with a null doc_id take part as well.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.llm.common import map_batches, numbered, stored, text_or_empty

LARGE = 1024
BUNDLES = 16384


class RoomTree:
    """(room, shard) pairs in order, in leaves of bounded size under an index of their last entries."""

    LEAF = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.last: list[tuple[int, int]] = []

    def add(self, room: int, shard: int) -> None:
        item = (room, shard)
        if not self.leaves:
            self.leaves, self.last = [[item]], [item]
            return
        at = min(bisect_left(self.last, item), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, item)
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.last[at : at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.last[at] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the entry with the least room of at least ``size``."""
        at = bisect_left(self.last, (size, -1))
        if at == len(self.leaves):
            return None
        leaf = self.leaves[at]
        item = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.last[at] = leaf[-1]
        else:
            del self.leaves[at], self.last[at]
        return item


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The shard of each item; ``sizes`` descend and none exceeds ``capacity``. None if over ``most`` shards are needed."""
    tree, shards, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.take(size)
        if found is None:
            if opened == most:
                return None
            found = (capacity, opened)
            opened += 1
        shards.append(found[1])
        tree.add(found[0] - size, found[1])
    return shards


def level(sizes: list[int], shards: int) -> list[int]:
    """Packs descending ``sizes`` into ``shards`` shards of the smallest capacity that best fit manages with."""
    if not sizes:
        return []
    low = max(sizes[0], -(-sum(sizes) // shards))
    high = low
    while (best := best_fit(sizes, high, shards)) is None:
        low, high = high + 1, high + max(1, high // 64)
    while high - low > high // 10_000:
        middle = (low + high) // 2
        if (found := best_fit(sizes, middle, shards)) is None:
            low = middle + 1
        else:
            best, high = found, middle
    return best


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): the shard of each document and its place there.

    ``size`` is the text's bytes in UTF-8 plus one; ``slot`` runs from 0 without gaps.
    """
    text = text_or_empty(text_col)
    rows = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
        ),
        "document-sizes",
    )
    groups = stored(rows.groupBy("text_group").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    least = max(1, total // (shards * LARGE))
    large = groups.filter(F.col("size") >= least).collect()
    bundle = F.pmod("text_group", F.lit(BUNDLES)).cast("int")
    small = groups.filter(F.col("size") < least).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()
    items = [(r["size"], 0, r["text_group"]) for r in large] + [(r["size"], 1, r["bundle"]) for r in small]
    items.sort(key=lambda x: (-x[0], x[1], x[2]))
    placed = level([x[0] for x in items], shards)
    alone = sorted((x[2], s) for x, s in zip(items, placed) if x[1] == 0)
    keys = np.array([k for k, _ in alone], dtype=np.int64)
    homes = np.array([s for _, s in alone], dtype=np.int32)
    bundled = np.zeros(BUNDLES, dtype=np.int32)
    for (_, kind, key), shard in zip(items, placed):
        if kind:
            bundled[key] = shard

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        group = batch.column("text_group").to_numpy()
        shard = bundled[group % BUNDLES]
        if len(keys):
            at = np.minimum(np.searchsorted(keys, group), len(keys) - 1)
            shard = np.where(keys[at] == group, homes[at], shard)
        return [*(batch.column(c) for c in ("doc_id", "size", "text_crc32")), pa.array(shard, pa.int32())]

    assigned = map_batches(rows, "doc_id long, size long, text_crc32 long, shard int", place)
    return numbered(stored(assigned, "document-shards"), "shard", "doc_id", "slot")
