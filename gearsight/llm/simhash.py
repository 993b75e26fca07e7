"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

Two fingerprints that differ in at most ``distance`` bits, cut into parts with
thresholds t_i so that the sum of (t_i + 1) is distance + 1, differ in at most
t_i bits in at least one part. Parts with a threshold of -1 need no probing.

Bits of real fingerprints are neither balanced nor independent. Bits that tend
to agree together are put into one part, where they waste the fewest key bits,
and dynamic programming deals out the thresholds that make the fewest candidate
comparisons, as estimated from how often each bit, and each pair of neighbouring
bits, agrees over all fingerprints.

Only distinct fingerprints are compared. Those that share a key are verified
against each other, and only a spanning set of links leaves each bucket.

A document without words has fingerprint zero and is linked like any other. A
null text counts as empty. Documents with a null doc_id take part; if a group
has no other, its component_id is null.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.llm.common import free_name, map_batches, stored
from gearsight.llm.components import smallest_reachable

BITS = 64


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased word shingles of a text: a bit is set if over half the shingle hashes set it."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.array([fingerprint(x or "", shingle) for x in batch.column(1).to_pylist()], dtype=np.uint64)
        return [batch.column(0), pa.array(found.view(np.int64))]

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(columns, "doc_id long, fingerprint long", make)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def agreement(distinct: DataFrame) -> np.ndarray:
    """How often two random fingerprints agree on both of two bits, for each pair of bits.

    Each task counts, for 64 x 64 pairs of bits, the rows that set both; the
    driver adds up one matrix per task.
    """

    def count(batches):
        total = np.zeros((BITS, BITS), dtype=np.int64)
        rows = 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            rows += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(total.ravel(), rows))], names=["at", "n"]
        )

    sums = distinct.select("fingerprint").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for row in sums:
        flat[row["at"]] = row["n"]
    n = max(flat[-1], 1.0)
    both = flat[:-1].reshape(BITS, BITS) / n
    one = np.diag(both)
    only_a, only_b = one[:, None] - both, one[None, :] - both
    return both**2 + only_a**2 + only_b**2 + (1 - both - only_a - only_b) ** 2


def _chains(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, each next bit the one most correlated with the last."""
    alone = np.diag(agree)
    lift = agree / np.maximum(np.outer(alone, alone), 1e-12)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        group = [min(left, key=lambda b: (alone[b], b))]
        left.remove(group[0])
        while len(group) < BITS // parts + (i < BITS % parts):
            group.append(max(left, key=lambda b: (lift[group[-1], b], -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _within(agree: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Estimated chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a group.

    The bits are taken as a chain in which each depends on the one before.
    """
    alone = np.diag(agree)
    same, other = np.zeros(most + 1), np.zeros(most + 1)  # by bits that differ; last bit agrees or not
    same[0] = alone[group[0]]
    if most:
        other[1] = 1 - alone[group[0]]
    for a, b in zip(group, group[1:]):
        stay = min(agree[a, b] / max(alone[a], 1e-12), 1.0)
        back = min(max(alone[b] - agree[a, b], 0) / max(1 - alone[a], 1e-12), 1.0)
        new_same = same * stay + other * back
        new_other = np.append(0, (same * (1 - stay) + other * (1 - back))[:-1])
        same, other = new_same, new_other
    return np.cumsum(same + other)


def plan_parts(agree: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe as (bits, threshold), chosen for the fewest keys and candidate comparisons."""
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        costs: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}  # by thresholds dealt out so far
        for group in _chains(agree, parts):
            chance = _within(agree, group, distance)
            ways = [0.0]
            for t in range(distance + 1):
                keys = sum(1 for _ in combinations(range(len(group)), t))
                ways.append(rows * keys * 20.0 + rows * rows / 2 * chance[t] * (t + 1))
            dealt: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in costs.items():
                for t, more in enumerate(ways, start=-1):
                    now = used + t + 1
                    if now <= distance + 1 and cost + more < dealt.get(now, (np.inf,))[0]:
                        dealt[now] = (cost + more, [*chosen, (group, t)] if t >= 0 else chosen)
            costs = dealt
        best = min(best, costs.get(distance + 1, (np.inf, [])), key=lambda x: x[0])
    return best[1]


def _masks(parts: list[tuple[list[int], int]]) -> np.ndarray:
    """One mask per key: the bits of a part without those that may differ."""
    masks = []
    for group, threshold in parts:
        for skipped in combinations(group, threshold):
            masks.append(sum(1 << (BITS - 1 - b) for b in group if b not in skipped))
    return np.array(masks, dtype=np.uint64)


def spanning_links(values: np.ndarray, distance: int, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as all pairs within ``distance`` bits would."""
    root = np.arange(len(values))
    found_a, found_b = [], []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for at in range(0, len(values), block):
        here = values[at : at + block]
        for to in range(at, len(values), block):
            near = np.bitwise_count(here[:, None] ^ values[None, to : to + block]) <= distance
            for i, j in zip(*np.nonzero(near)):
                if at + i < to + j and (a := top(at + i)) != (b := top(to + j)):
                    root[b] = a
                    found_a.append(at + i)
                    found_b.append(to + j)
    return values[found_a], values[found_b]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``distance`` bits, enough to connect all such."""
    masks = _masks(plan_parts(agreement(distinct), distinct.count(), distance))

    def probe(batch: pa.RecordBatch) -> list[pa.Array]:
        values = batch.column(0).to_numpy().view(np.uint64)
        return [
            pa.array(np.repeat(np.arange(len(masks), dtype=np.int32), len(values))),
            pa.array((values[None, :] & masks[:, None]).ravel().view(np.int64)),
            pa.array(np.tile(values, len(masks)).view(np.int64)),
        ]

    def verify(table: pa.Table) -> pa.Table:
        a, b = spanning_links(table.column("fingerprint").to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    keys = stored(map_batches(distinct.select("fingerprint"), "part int, key long, fingerprint long", probe), "fingerprint-keys")
    shared = keys.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return keys.join(shared, ["part", "key"]).groupBy("part", "key").applyInArrow(verify, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id that each document reaches over near fingerprints."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(near_links(first, distance))
    grouped = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        F.col("fingerprint").alias("member"), "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(least, "root").select("member", "component_id")
    return marked.join(members, F.col("fingerprint") == F.col("member")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with all its columns.

    Documents with a null doc_id can't be told apart and stay.
    """
    key = free_name(docs, "copy_id")
    copies = near_groups(docs, shingle, distance).filter("doc_id > component_id").select(F.col("doc_id").alias(key))
    return docs.join(copies, docs["doc_id"] == F.col(key), "left_anti")
