"""Document quality: length and repetition rules, then lines that a host repeats in many documents.

Navigation bars, notices and licence lines recur in many documents of one
host. Each line is normalised and hashed, and the distinct documents that hold
it are counted per host. Lines above the limit are removed, and a document of
which too little is left is rejected.

Copies and near copies of a document count once, so that copying a good document
does not turn its lines into boilerplate; removing copies is another step's task.
Documents count as copies if both the smallest and the largest of their line hashes are
the same; a single line that many documents share doesn't make them copies.

Nulls and edge cases: a null text has no words and fails the length rule; a
null host is a host of its own; rows that share a doc_id (nulls included) are
judged together, and all go if one does. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gearsight.llm.common import free_name, map_batches, stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """When a document or a line goes.

    min_words: documents with fewer words fail.
    repeat_percent: documents with a larger share of words in repeated windows fail.
    line_share, line_spread: a line is boilerplate if the documents that hold it are more
        than this share of the n documents of its host, and this many times the
        square root of n above it, so that small hosts need stronger evidence:
        7 documents of 10, 17 of 60 or 242 of 5,000.
    least_left: documents are depleted if a smaller share of their words is
        left without boilerplate.
    """

    min_words: int = 20
    repeat_percent: int = 30
    line_share: float = 0.02
    line_spread: float = 2.0
    least_left: float = 0.2


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = dict(zip(words, range(len(words))))
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    sums = np.zeros(n, dtype=np.int64)
    for j in range(window):
        sums *= 0x5851F42D4C957F2D
        sums += ids[j : j + n]
    order = np.argsort(sums, kind="stable")
    ranked = sums[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    # Only windows with equal sums can be equal; these are compared word by word.
    maybe = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    found = [ids[i : i + window].tobytes() for i in maybe]
    counts = Counter(found)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i, key in zip(maybe, found):
        if counts[key] > 1:
            covered[i] += 1
            covered[i + window] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def _line_name(line: bytes) -> tuple[int, int]:
    """A hash that is the same for lines that differ only in case and spaces, and the number of words."""
    parts = line.lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(parts)) - (1 << 63), len(parts)


def _copy_mark(names: Counter) -> int:
    """The same number for texts whose smallest and largest line hashes are the same."""
    ends = f"{min(names)} {max(names)}" if names else ""
    return xxhash.xxh3_64_intdigest(ends) - (1 << 63)


def _measure(batch: pa.RecordBatch) -> list[pa.Array]:
    rows = []
    for text in batch.column(1).to_pylist():
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip()]
        inside = b"".join(words)
        norm = Counter()
        for line in lines:
            name, n = _line_name(line)
            norm[name] += n
        rows.append(
            (
                len(words),
                len(inside.decode("utf-8", "surrogatepass")),
                sum(data.count(c) for c in SYMBOLS),
                len(lines) - len(set(lines)),
                repeated_words(words),
                _copy_mark(norm),
                list(norm),
                list(norm.values()),
            )
        )
    columns = list(zip(*rows)) or [()] * 8
    kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 2
    return [batch.column(0), batch.column(2), *(pa.array(c, type=k) for c, k in zip(columns, kinds))]


def judge_documents(
    docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``words_left`` and the verdict ``kept``.

    All counts but ``words_left`` are those of the whole text.
    """
    return _judged(docs, limits, id_col, text_col, host_col).drop("common")


def _judged(docs: DataFrame, limits: Limits, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The verdicts, with the hashes of each document's boilerplate lines as ``common``."""
    columns = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(host_col).cast("string").alias("host")
    )
    measured = stored(
        map_batches(
            columns,
            "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, copy_mark long, lines array<long>, line_words array<long>",
            _measure,
        ),
        "document-lines",
    )
    common = stored(_common_lines(measured, limits), "common-lines")
    removed = (
        measured.select("doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("at"))
        .select("doc_id", F.col("host").alias("line_host"), F.col("at.lines").alias("line_hash"), F.col("at.line_words").alias("words"))
        .join(common, F.col("line_host").eqNullSafe(F.col("host")) & (F.col("line_hash") == F.col("line")), "left_semi")
        .groupBy(F.col("doc_id").alias("removed_id"))
        .agg(F.sum("words").alias("words_removed"), F.collect_set("line_hash").alias("common"))
    )
    left = F.col("n_words") - F.coalesce("words_removed", F.lit(0))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words"))
    depleted = left < limits.least_left * F.col("n_words")
    return measured.join(removed, F.col("doc_id").eqNullSafe(F.col("removed_id")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        F.greatest(left, F.lit(0)).alias("words_left"),
        "common",
    )


def _common_lines(measured: DataFrame, limits: Limits) -> DataFrame:
    """(host, line) of the lines that too many distinct documents of their host hold."""
    # Near copies differ in some lines, so the lines of all documents count, each once per group of copies.
    held = measured.select("host", "copy_mark", F.explode("lines").alias("line")).distinct()
    sizes = measured.groupBy("host").agg(F.count_distinct("copy_mark").alias("documents")).withColumnRenamed("host", "sized_host")
    counts = (
        held.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return (
        counts.join(sizes, F.col("host").eqNullSafe(F.col("sized_host")))
        .filter(F.col("holders") > limits.line_share * F.col("documents") + limits.line_spread * F.sqrt("documents"))
        .select("host", "line")
    )


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are given."""
    out = []
    for text, gone in zip(texts.to_pylist(), common.to_pylist()):
        if text and gone:
            names = set(gone)
            lines = text.encode("utf-8", "surrogatepass").split(b"\n")
            text = b"\n".join(x for x in lines if not x.strip() or _line_name(x)[0] not in names).decode("utf-8", "surrogatepass")
        out.append(text)
    return pa.array(out, pa.string())


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with the same columns, without their boilerplate lines."""
    key, lines = free_name(docs, "judged_id"), free_name(docs, "boilerplate")
    # Rows that share a doc_id are judged together.
    judged = _judged(docs, limits).groupBy(F.col("doc_id").alias(key)).agg(F.min("kept").alias("kept"), F.flatten(F.collect_list("common")).alias(lines))
    judged = stored(judged.filter(~F.col("kept") | (F.size(lines) > 0)), "judged-documents")
    rejected, marked = judged.filter(~F.col("kept")).select(key), judged.filter("kept").select(key, lines)
    same = docs["doc_id"].eqNullSafe(F.col(key))
    left = docs.join(rejected, same, "left_anti").join(marked, same, "left")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(without_lines(F.col("text").cast("string"), F.col(lines)))
    return left.withColumn("text", text).select(*docs.columns)
