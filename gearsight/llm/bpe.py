"""Byte-level BPE encoding and decoding with a rank queue under a hierarchical bitmap.

A pre-token starts as a linked list of bytes. Each pair of neighbours that is a
token waits in the bucket of its merge rank. Two levels of bitmaps say which
buckets hold anything, so finding the lowest rank takes two find-first-set
steps, however long the pre-token is. Entries whose pair has
changed meanwhile are skipped when they come up. A pre-token of n bytes thus
takes O(n log n) steps, where rescanning the list after each merge takes O(n^2).

Most pre-tokens are short words. Those not met before are merged side by side: the
same steps on arrays with a column per pre-token, one merge in each at a time.

The ids equal those of the tiktoken library for the same ranks and pattern.
Null texts count as empty; an empty text has no ids. A rank file must hold all
256 single bytes.
"""

from __future__ import annotations

import base64
import re
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.llm.common import kept_by_worker, map_batches, portions

#: How texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of text remembered by a Python worker before it starts afresh.
REMEMBERED = 600_000

#: Longest pre-token in bytes that is merged side by side with others, and how many of them at once.
SHORT, TOGETHER = 32, 8192

#: More than any merge rank and position.
_NEVER = np.iinfo(np.int64).max

#: A text may be cut before white space that follows another character: no match of the pattern spans that point.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")


class BytePairs:
    """Encoder and decoder for one rank table."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(x) for x in range(max(tokens) + 1)], pa.binary())
        self.split = regex.compile(pattern)
        #: The rank queue, empty between pre-tokens: positions waiting at each rank, and for each
        #: 256 neighbouring ranks a bitmap of those where any wait.
        self.buckets: list[list[int]] = [[] for _ in self.tokens]
        self.groups = [0] * (len(self.tokens) // 256 + 1)
        self.known: dict[str, bytes] = {}
        #: Each two tokens that make a third, as one number in ascending order, and the third one.
        self.none = len(self.tokens)  # stands where there is no token
        made = [
            (left * (self.none + 1) + right, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None
        ]
        self.pairs, self.made = np.array(sorted(made) + [(_NEVER, 0)], np.int64).T.copy()
        self.single = np.array([self.ranks[bytes([x])] for x in range(256)], np.int64)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        rank_of = self.ranks.get
        if (whole := rank_of(piece)) is not None:
            return [whole]
        buckets, groups, top = self.buckets, self.groups, 0  # top: bitmap of the groups with any bit set
        n = len(piece)
        after = list(range(1, n + 1))  # start of the next part
        before = list(range(-1, n - 1))
        pair = [rank_of(piece[i : i + 2]) for i in range(n - 1)] + [None]
        changed = range(n)
        while True:
            for i in changed:
                if (rank := pair[i]) is not None:
                    if bucket := buckets[rank]:
                        heappush(bucket, i)
                    else:
                        bucket.append(i)
                        groups[rank >> 8] |= 1 << (rank & 255)
                        top |= 1 << (rank >> 8)
            changed = ()
            if not top:
                break
            group = (top & -top).bit_length() - 1
            bits = groups[group]
            rank = group << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)  # the leftmost
            if not bucket:
                groups[group] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = None
            if end < n:
                before[end] = i
                pair[i] = rank_of(piece[i : after[end]])
            else:
                pair[i] = None
            if i:
                left = before[i]
                pair[left] = rank_of(piece[left:end])
                changed = (left, i)
            else:
                changed = (i,)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i : after[i]]))
            i = after[i]
        return ids

    def _ranks_at(self, left: np.ndarray, right: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """Merge rank of each two tokens with their position below it, or ``_NEVER``."""
        wanted = left * (self.none + 1) + right
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.made[found] * 256 + at, _NEVER)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pre-tokens of at most ``SHORT`` bytes, as little-endian 32-bit numbers."""
        sizes = np.array([len(x) for x in pieces])
        width, count = int(sizes.max()), len(pieces)
        # Row i holds the part that starts at byte i. There is nothing in the last two rows: the end and what is left of the start.
        token = np.full((width + 2, count), self.none, np.int64)
        content = np.frombuffer(b"".join([x.ljust(width, b"\0") for x in pieces]), np.uint8).reshape(count, width).T
        token[:width] = np.where(np.arange(width)[:, None] < sizes, self.single[content], self.none)
        after = np.repeat(np.arange(1, width + 3)[:, None], count, 1)
        before = after - 2
        before[0] = width + 1
        rank = np.full((width + 2, count), _NEVER)
        rank[:width] = self._ranks_at(token[:width], token[1 : width + 1], np.arange(width)[:, None])
        while True:
            lowest = rank.min(axis=0)  # the leftmost of equal ones
            piece = np.flatnonzero(lowest != _NEVER)
            if not len(piece):
                break
            merged, i = np.divmod(lowest[piece], 256)
            gone = after[i, piece]
            end, left = after[gone, piece], before[i, piece]
            token[i, piece], token[gone, piece], rank[gone, piece] = merged, self.none, _NEVER
            after[i, piece], before[end, piece] = end, i
            rank[i, piece] = self._ranks_at(merged, token[end, piece], i)
            rank[left, piece] = self._ranks_at(token[left, piece], merged, left)
        held = token.T != self.none
        ids, ends = token.T[held].astype("<i4").tobytes(), np.cumsum(4 * held.sum(axis=1)).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, chunks: set[str]) -> None:
        """Remember chunks and the pre-tokens in them."""
        known, split = self.known, self.split.findall
        parts = {chunk: split(chunk) for chunk in chunks}
        short = []
        for part in {x for some in parts.values() for x in some if x not in known}:
            piece = part.encode("utf-8")
            if piece in self.ranks or len(piece) > SHORT:
                known[part] = np.array(self.merge(piece), dtype="<i4").tobytes()
            else:
                short.append((len(piece), piece, part))
        short.sort()
        for at in range(0, len(short), TOGETHER):
            _, pieces, names = zip(*short[at : at + TOGETHER])
            known.update(zip(names, self.merge_short(pieces)))
        for chunk, some in parts.items():
            if len(some) > 1:
                known[chunk] = b"".join([known[x] for x in some])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        known, found = self.known, []
        for some in portions(texts):
            if len(known) > REMEMBERED:
                known.clear()
            chunks = [_CHUNK.findall(x) for x in some]
            self._learn({x for those in chunks for x in those if x not in known})
            found += [b"".join([known[x] for x in those]) for those in chunks]
        return found

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; a null list gives null."""
        tokens = self.tokens.take(ids.values)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        # The tokens lie one behind the other, so a text is what lies between the ends of its list.
        _, ends, content = tokens.buffers()
        ends = np.frombuffer(ends, "<i4")[np.asarray(ids.offsets)]
        valid = np.packbits(np.asarray(ids.is_valid()), bitorder="little")
        return pa.Array.from_buffers(pa.binary(), len(ids), [pa.py_buffer(valid), pa.py_buffer(ends.tobytes()), content])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file: from the driver's own disk if it is there, else through Spark."""
    try:
        with open(path, "rb") as file:
            return file.read()
    except FileNotFoundError:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _id_lists(pairs: BytePairs, texts: pa.Array) -> pa.Array:
    found = pairs.encode_all([x or "" for x in texts.to_pylist()])
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of every document. Later columns may use the ids repeatedly; texts are encoded once."""
    content = docs.sparkSession.sparkContext.broadcast(read_bytes(docs.sparkSession, ranks_path))

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        pairs = kept_by_worker("byte pairs", lambda: BytePairs(content.value))
        return [batch.column(0), _id_lists(pairs, batch.column(1))]

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(columns, "doc_id long, ids array<int>", make, keeps="byte pairs")


def encoder(spark: SparkSession, ranks_path: str):
    """A function from a text column to a column of its ids (``array<int>``)."""
    content = spark.sparkContext.broadcast(read_bytes(spark, ranks_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = kept_by_worker("byte pairs", lambda: BytePairs(content.value))
        return _id_lists(pairs, texts)

    return lambda column: encode(F.coalesce(column, F.lit("")))


def decoder(spark: SparkSession, ranks_path: str):
    """A function from a column of ids to a column of the bytes they stand for; null ids give null."""
    content = spark.sparkContext.broadcast(read_bytes(spark, ranks_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        pairs = kept_by_worker("byte pairs", lambda: BytePairs(content.value))
        return pairs.decode(ids)

    return decode


def digests(ids: Column, decoded: Column) -> list[Column]:
    """Number of ids, digest of the ids in decimal, digest of the decoded bytes."""
    return [
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    ]
