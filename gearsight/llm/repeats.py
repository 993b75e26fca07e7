"""Removing passages that an earlier document already holds, with suffix arrays.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts in
a document with a smaller doc_id. Texts are UTF-8 bytes; matches never cross
documents and are judged on the input, not on what is left.

One suffix array can't hold a corpus, so equal strings are first brought
together. Every string of ``LENGTH`` bytes has an anchor, the run of ``GRAM``
bytes in it with the smallest hash; equal strings have equal anchors.
Neighbouring strings mostly share theirs and travel as one segment.

1. Anchors that occur in two documents or more are found. The rest of the text,
   most of it as a rule, holds nothing repeated and goes no further.
2. Segments with such anchors are dealt out by anchor. Each task builds the
   suffix array of its segments by two-stage sorting; adjacent suffixes with a
   common prefix of ``LENGTH`` bytes form a group, and the smallest doc_id in the
   group decides for all others.
3. The spans found are cut from their documents.

Every batch of documents first settles what it can by itself and passes on each
anchor and each segment once. Segments at the edge of a passage include text
around it and differ in most documents, so those of an anchor in very many
documents are taken apart into their strings, which are dealt out by their own
checksums. So a passage found in a third of all documents costs no task more than
one entry per batch for each string.

A null text is an empty one. Documents with a null doc_id count as later than all
others. Where several rows share a doc_id, each loses the spans found in any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearsight.llm.common import BITMAP_BITS, ROWS, bitmap, free_name, in_bitmap, let_go, stored
from gearsight.llm.suffixes import common_prefix_reaches, packed_symbols, suffix_array

LENGTH = 50
GRAM = 24
#: Text that the tasks of step 1 and step 2 are sized for, in bytes.
ANCHOR_SHARE = 64_000_000
SEGMENT_SHARE = 4_000_000
#: Documents that hold an anchor from which its segments are taken apart.
HOT_DOCUMENTS = 10_000
#: Batches pass on the counts of anchors that so many of their documents hold.
_COUNTED = 4
#: Bytes of text that are hashed at once.
_CHUNK = 100_000
#: Stands for a null doc_id.
_LAST = (1 << 63) - 1

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position that has so many after it."""
    n = len(data) - GRAM + 1
    h = np.full(n, _ODD)
    for at in [*range(0, GRAM - 8, 8), GRAM - 8]:
        h ^= np.ndarray(n, "<u8", data, at, (1,))  # the eight bytes from each position
        h *= _ODD
        h ^= h >> np.uint64(32)
    h *= _ODD
    h ^= h >> np.uint64(29)
    return h


def _window_minima(h: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    if size < width:
        h = np.minimum(h[: len(h) - (width - size)], h[width - size :])
    return h


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: text number, start, number of strings, 40-bit name of the anchor."""
    found: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= _CHUNK):
            size += len(texts[to])
            to += 1
        found.append(_segments_of(texts[at:to], at))
        at = to
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*found))


def _segments_of(texts: list[bytes], first: int) -> tuple[np.ndarray, ...]:
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    minima = _window_minima(_gram_hashes(data), LENGTH - GRAM + 1)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    whole = np.nonzero(owner[: len(minima)] == owner[LENGTH - 1 :])[0]
    if not len(whole):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    minima, owner = minima[whole], owner[whole]
    new = np.append(True, (minima[1:] != minima[:-1]) | (owner[1:] != owner[:-1]))
    starts = np.nonzero(new)[0]
    counts = np.diff(np.append(starts, len(whole)))
    owner = owner[starts].astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    names = (minima[starts] * _ODD >> np.uint64(24)).astype(np.int64)
    return owner + first, whole[starts] - begins[owner], counts, names


def _utf8(column: pa.Array) -> list[bytes]:
    return [(x or "").encode("utf-8", "surrogatepass") for x in column.to_pylist()]


def _cut(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, starts[1:]) if len(starts) else []


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, anchors): names of the anchors of each document that other documents have too."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            owner, _, _, names = _segments(_utf8(batch.column(1)))
            some, number = np.unique(ids, return_inverse=True)
            both = _distinct(names << 23 | number[owner])
            pairs = np.stack([both >> 23, some[both & (1 << 23) - 1]], axis=1)
            first = np.append(True, pairs[1:, 0] != pairs[:-1, 0])[: len(pairs)]
            many = np.diff(np.append(np.nonzero(first)[0], len(pairs)))
            settled = np.repeat(many > 1, many)
            rows = [(-1 - int(ids[0] % 1_000_003), pairs[settled])] if settled.any() else []
            asked = pairs[first]
            bucket = asked[:, 0] % buckets
            order = np.argsort(bucket, kind="stable")
            some, starts = np.unique(bucket[order], return_index=True)
            rows += list(zip(some.tolist(), _cut(asked[order], starts)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b for b, _ in rows], pa.int64()),
                    pa.array([np.ascontiguousarray(p[:, 0]).view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for _, p in rows], pa.binary()),
                    pa.array([np.ascontiguousarray(p[:, 1]) for _, p in rows], pa.list_(pa.int64())),
                    pa.array([int(ids[0])] * len(rows), pa.int64()),
                ],
                names=["bucket", "names", "docs", "batch"],
            )

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        raw = np.frombuffer(b"".join(table.column("names").to_pylist()), np.uint8).reshape(-1, 5)
        names = np.zeros((len(raw), 8), np.uint8)
        names[:, :5] = raw
        names = names.view(np.int64).ravel()
        lists = table.column("docs").combine_chunks()
        docs = lists.flatten().to_numpy()
        shared = np.ones(len(names), dtype=bool)
        if key[0].as_py() >= 0:
            order = np.argsort(names)
            same = names[order][1:] == names[order][:-1]
            shared[order] = np.append(same, False) | np.append(False, same)
        # Each batch gets back its own documents, in one row.
        ends = np.append(0, np.cumsum(shared))[np.cumsum([0, *lists.value_lengths().to_pylist()])]
        parts = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x[shared], pa.int64())) for x in (docs, names)]
        answers = pa.table({"batch": table.column("batch"), "docs": parts[0], "names": parts[1]})
        return answers.filter(pa.array(np.diff(ends) > 0))

    def gather(table: pa.Table) -> pa.Table:
        docs, names = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "names"))
        order = np.argsort(docs, kind="stable")
        some, starts = np.unique(docs[order], return_index=True)
        return pa.table({"doc_id": pa.array(some, pa.int64()), "anchors": pa.array(_cut(names[order], starts), pa.list_(pa.int64()))})

    asked = docs.mapInArrow(ask, "bucket long, names binary, docs array<long>, batch long")
    answered = asked.groupBy("bucket").applyInArrow(answer, "batch long, docs array<long>, names array<long>")
    found = answered.groupBy("batch").applyInArrow(gather, "doc_id long, anchors array<long>")
    # Batches that happen to start with the same doc_id are gathered together, so each document has one row
    # unless its rows were spread over batches.
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))


def _merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document with overlapping ones joined."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    _, row = np.unique(docs, return_inverse=True)
    lift = row * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + lift)
    new = np.append(True, starts[1:] + lift[1:] > reach[:-1])
    first = np.nonzero(new)[0]
    last = np.append(first[1:], len(docs)) - 1
    return docs[first], starts[first], reach[last] - lift[last]


def _repeated_in(texts: list[bytes], occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (doc, start, end) of strings that a smaller doc holds, from segments and where they occur.

    ``occurrences`` has a row for each: number of the segment's text, doc, start.
    """
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    joined = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int16) + 1
    begins = np.cumsum(lengths + 1) - lengths - 1
    joined[begins + lengths] = 0
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    whole = np.arange(len(joined)) + LENGTH <= (begins + lengths)[owner]
    order = suffix_array(joined, LENGTH, whole)
    order = order[whole[order]]
    least = np.full(len(texts), _LAST)
    np.minimum.at(least, occurrences[:, 0], occurrences[:, 1])
    groups = np.nonzero(np.append(True, ~common_prefix_reaches(order, packed_symbols(joined), LENGTH)))[0]
    smallest = np.minimum.reduceat(least[owner[order]], groups)
    holder = np.full(len(joined), _LAST)
    holder[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    row, step = _counted_up(lengths[occurrences[:, 0]] - LENGTH + 1)
    held = holder[begins[occurrences[row, 0]] + step] < occurrences[row, 1]
    row, step = row[held], step[held]
    new = np.append(True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1))[: len(row)]
    first = np.nonzero(new)[0]
    last = np.append(first[1:], len(row))[: len(first)] - 1
    start = occurrences[row[first], 2]
    return _merged(occurrences[row[first], 1], start + step[first], start + step[last] + LENGTH)


def _hot_anchors(shared: DataFrame) -> np.ndarray:
    """A bitmap of the anchors in more than about ``HOT_DOCUMENTS`` documents.

    Others that share a bit with one of them are taken apart too, in all documents alike.
    """
    least = min(_COUNTED, HOT_DOCUMENTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            many = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(names[many], pa.int64()), pa.array(counts[many], pa.int64())], names=["name", "documents"])

    counts = shared.select("anchors").mapInArrow(count, "name long, documents long").groupBy("name").agg(F.sum("documents").alias("documents"))
    return bitmap(counts.filter(F.col("documents") > HOT_DOCUMENTS).select((F.col("name") % BITMAP_BITS).alias("slot")))


def _among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Whether each value is one of ``some``, which are in ascending order."""
    if not len(some):
        return np.zeros(len(values), dtype=bool)
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values


def _counted_up(many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row number as often as ``many`` says, and 0, 1, 2, ... beside it."""
    row = np.repeat(np.arange(len(many)), many)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)


def _strings(texts: list[bytes], owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (texts[o][s:e] for o, s, e in zip(owner.tolist(), starts.tolist(), ends.tolist()))


def _held_before(strings: Iterator[bytes], docs: np.ndarray) -> np.ndarray:
    """Whether the first doc that has each string is a smaller one; the docs are in ascending order."""
    first: dict[bytes, int] = {}
    return np.fromiter(map(first.setdefault, strings, docs.tolist()), np.int64, len(docs)) < docs


def _dealt_segments(docs: DataFrame, buckets: int, hot: np.ndarray) -> DataFrame:
    """(bucket, parts, docs, starts): text that may be repeated, from documents given with their shared ``anchors``.

    Equal strings are in the same bucket. Negative buckets hold spans that a batch has settled, with their ends as parts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(hot)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), _utf8(batch.column(1))
            owner, start, count, names = _segments(texts)
            lists = batch.column(2)
            many = np.diff(lists.offsets.to_numpy())
            shared = _distinct(np.repeat(np.arange(len(ids)), many) << 40 | lists.flatten().to_numpy())
            chosen = np.nonzero(_among(owner << 40 | names, shared))[0]
            chosen = chosen[np.lexsort((start[chosen], ids[owner[chosen]]))]
            owner, start, count, names = (x[chosen] for x in (owner, start, count, names))
            docs, ends = ids[owner], start + count + (LENGTH - 1)
            held = _held_before(_strings(texts, owner, start, ends), docs)
            settled = [(docs[held], start[held], ends[held])]
            apart = in_bitmap(sent.value, names)
            together = np.nonzero(~held & ~apart)[0]
            asked = [(names[together] % buckets, docs[together], start[together])]
            parts = list(_strings(texts, owner[together], start[together], ends[together]))
            split = np.nonzero(~held & apart)[0]
            if len(split):
                row, step = _counted_up(count[split])
                row = split[row]
                owner, docs, start = owner[row], docs[row], start[row] + step
                held = _held_before(_strings(texts, owner, start, start + LENGTH), docs)
                settled.append((docs[held], start[held], start[held] + LENGTH))
                left = np.nonzero(~held)[0]
                strings = list(_strings(texts, owner[left], start[left], start[left] + LENGTH))
                asked.append((np.fromiter(map(zlib.crc32, strings), np.int64, len(strings)) % buckets, docs[left], start[left]))
                parts += strings
            bucket, docs, starts = (np.concatenate(x) for x in zip(*asked))
            order = np.argsort(bucket, kind="stable")
            some, firsts = np.unique(bucket[order], return_index=True)
            offsets = np.append(firsts, len(order))
            values = [pa.array([parts[i] for i in order.tolist()], pa.binary()), docs[order], starts[order]]
            doc, start, end = _merged(*(np.concatenate(x) for x in zip(*settled)))
            if len(doc):
                some = np.append(some, -1 - int(ids[0] % 1_000_003))
                offsets = np.append(offsets, offsets[-1] + len(doc))
                ends = pa.array([x.to_bytes(8, "little") for x in end.tolist()], pa.binary())
                values = [pa.concat_arrays([values[0], ends]), np.append(values[1], doc), np.append(values[2], start)]
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in values]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *lists], names=["bucket", "parts", "docs", "starts"])

    return docs.mapInArrow(ask, "bucket long, parts array<binary>, docs array<long>, starts array<long>")


def _found_spans(dealt: DataFrame) -> DataFrame:
    """(doc_id, start, end) of the repeated strings in dealt segments."""

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        parts, docs, starts = (table.column(c).combine_chunks().flatten() for c in ("parts", "docs", "starts"))
        parts, docs, starts = parts.to_pylist(), docs.to_numpy(), starts.to_numpy()
        if key[0].as_py() < 0:  # settled by the batch itself: the parts are the ends
            ends = np.frombuffer(b"".join(parts), "<i8")
        else:
            number: dict[bytes, int] = {}
            which = np.array([number.setdefault(x, len(number)) for x in parts])
            docs, starts, ends = _repeated_in(list(number), np.stack([which, docs, starts], axis=1))
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())})

    return dealt.groupBy("bucket").applyInArrow(answer, "doc_id long, start long, end long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): start and end bytes of the repeated strings of each document that has any, in any order."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = stored(_shared_anchors(texts, size // ANCHOR_SHARE + 1), "shared-anchors")
    marked = texts.join(shared.withColumnRenamed("doc_id", "marked_id"), F.col("doc_id") == F.col("marked_id")).select("doc_id", "text", "anchors")
    spans = _found_spans(_dealt_segments(marked, size // SEGMENT_SHARE + 1, _hot_anchors(shared)))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _pairs(spans: pa.Array) -> list[list[tuple[int, int]]]:
    """The start and end of each row's spans."""
    starts, ends = (x.to_pylist() for x in spans.flatten().flatten())
    to = np.cumsum(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return [list(zip(starts[a:b], ends[a:b])) for a, b in zip([0, *to], to)]


def _kept(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text without its spans, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted(spans):
        if start > end:
            runs += 1
            kept.append(text[at:start])
        end = max(end, stop)
        at = end
    kept.append(text[at:])
    return b"".join(kept), runs


def _in_portions(make, texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays([make(texts.slice(at, ROWS), spans.slice(at, ROWS)) for at in range(0, max(len(texts), 1), ROWS)])


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("runs", T.LongType())]))
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes left of each text, and how many runs of bytes were removed."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_kept(t, s) for t, s in zip(_utf8(texts), _pairs(spans))]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["kept", "runs"])

    return _in_portions(cut, texts, spans)


@F.arrow_udf(T.StringType())
def text_left(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans; bytes of characters cut in two are dropped."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), _pairs(spans))
        return pa.array([_kept(t.encode("utf-8", "surrogatepass"), s)[0].decode("utf-8", "ignore") if t and s else t for t, s in rows], pa.string())

    return _in_portions(cut, texts, spans)


def _with_cut(docs: DataFrame, name: str, cut) -> DataFrame:
    """``docs`` with what ``cut`` makes of the text and its repeated spans in the column ``name``."""
    key, spans = free_name(docs, "repeats_of"), free_name(docs, "repeats")
    found = stored(repeated_spans(docs), "repeated-spans").select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    joined = docs.join(found, F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST)) == F.col(key), "left")
    return joined.withColumn(name, cut(F.col("text").cast("string"), F.col(spans))).drop(key, spans)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and a digest of what is left."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return _with_cut(docs.select("doc_id", "text"), "cut", cut_spans).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("cut.kept")).alias("n_removed"),
        F.col("cut.runs").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents, with the same columns, without repeated passages; bytes of characters cut in two are dropped."""
    return _with_cut(docs, "text", text_left).select(*docs.columns)
