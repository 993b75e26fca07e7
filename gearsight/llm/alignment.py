"""Aligning the tokens that two tokenizers make of the same texts, and counting aligned pairs over a corpus.

Both tokenizers cut the same bytes, a space and the text. Where a token of each ends
at one byte, the text is cut into groups, the smallest stretches that both cover with
whole tokens. Every pair of tokens in a group is a link, and the count of a pair of
ids is the number of documents that hold it linked.

1. Texts are shuffled by their full content, so that each distinct text is tokenised
   and aligned once, with its number of documents as weight.
2. Texts are aligned in chunks. Each chunk passes on every pair of ids once, with the
   weight of the texts that hold it; these sums make the counts.
3. Each chunk gets the counts of its own pairs back, one row a pair, and adds them up
   for each text. The measures are joined to the documents by a digest of the text.

A null or empty text has no tokens, nor has one that either tokenizer doesn't give
back byte for byte; all its measures are zero. Rows with a null or repeated id are
treated like any other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.llm.bpe import SPLIT_PATTERN, BytePairs, read_bytes
from gearsight.llm.common import kept_by_worker, let_go, portions, stored

#: Characters of text in a chunk; a longer text is a chunk of its own.
CHUNK = 6_000_000
#: Links that are listed at once; groups with more are counted by id.
_LISTED = 4_000_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Pair:
    """Two tokenizers, with the bytes of their tokens and the decimal ids as they appear in a digest."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.ranks, self.patient = ranks, None
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size_a, self.size_b = max(by_bytes.values()) + 1, self.b.vocab_size()
        self.length_a = np.zeros(self.size_a, np.int64)
        self.length_a[list(by_bytes.values())] = [len(x) for x in by_bytes]
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        # An id of A is followed by a comma or, at the end of its group, by a bar; one of B by a comma or a semicolon.
        self.spelled = [b"%d%s" % (i, x) for n, ends in ((self.size_a, b",|"), (self.size_b, b",;")) for x in (ends[:1], ends[1:]) for i in range(n)]

    def _ids_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern matcher gives up on white space of millions of characters
            self.patient = self.patient or BytePairs(self.ranks)
            return np.frombuffer(self.patient.encode(text), "<u4")

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids of both tokenizers for each text, and whether they stand for exactly its bytes."""
        ids_a = [self._ids_a(" " + x).astype(np.int64) for x in texts]
        ids_b, whole = [], []
        for text, a, b in zip(texts, ids_a, self.b.encode(texts, num_threads=1)):
            data = b" " + text.encode("utf-8", "surrogatepass")
            whole.append(self.length_a[a].sum() == len(data) and b"".join(map(self.bytes_b.__getitem__, b)) == data)
            ids_b.append(np.array(b, dtype=np.int64))
        return ids_a, ids_b, whole


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` that end at ``ends``."""
    return np.diff(np.append(0, np.append(0, np.cumsum(values))[ends]))


def _links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, owner: np.ndarray, size_b: int, ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct linked pairs as text * ids + pair, ascending, with the number of their links.

    Group g holds the tokens of A up to ends_a[g] and of B up to ends_b[g], and belongs to text owner[g].
    """
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    sizes = (ends_a - starts_a) * (ends_b - starts_b)
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    reach = np.cumsum(sizes)
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + _LISTED, side="right")))
        if sizes[at] > _LISTED:
            some_a, many_a = np.unique(a[starts_a[at] : ends_a[at]], return_counts=True)
            some_b, many_b = np.unique(b[starts_b[at] : ends_b[at]], return_counts=True)
            keys.append((owner[at] * ids + some_a[:, None] * size_b + some_b).ravel())
            counts.append((many_a[:, None] * many_b).ravel())
        else:
            width = (ends_b - starts_b)[at:to]
            group = np.repeat(np.arange(to - at), (ends_a - starts_a)[at:to])
            row = np.repeat(np.arange(len(group)), width[group])
            step = np.arange(len(row)) - np.repeat(np.cumsum(width[group]) - width[group], width[group])
            listed = owner[at:to][group[row]] * ids + a[starts_a[at] + row] * size_b + b[starts_b[at:to][group[row]] + step]
            listed.sort()
            first = np.nonzero(np.append(True, listed[1:] != listed[:-1]))[0]
            keys.append(listed[first])
            counts.append(np.diff(np.append(first, len(listed))))
        at = to
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.nonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])[0]
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def align(pair: Pair, texts: list[str], weights: np.ndarray) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """For each text its digest, measures, digest of groups, pairs and links; then the chunk's pairs and their documents.

    A text's pairs are given by their numbers among the chunk's. Texts that
    aren't given back byte for byte are left out.
    """
    ids_a, ids_b, whole = pair.encode(texts)
    kept = [i for i, ok in enumerate(whole) if ok]
    if not kept:
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    tokens_a, tokens_b = np.cumsum([len(ids_a[i]) for i in kept]), np.cumsum([len(ids_b[i]) for i in kept])
    a, b = np.concatenate([ids_a[i] for i in kept]), np.concatenate([ids_b[i] for i in kept])
    # All texts as one stream of bytes: every text ends where both tokenizers end a token.
    to_a, to_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    cuts = np.intersect1d(to_a, to_b, assume_unique=True)
    ends_a, ends_b = np.searchsorted(to_a, cuts) + 1, np.searchsorted(to_b, cuts) + 1
    groups = np.searchsorted(cuts, to_a[tokens_a - 1]) + 1
    owner = np.repeat(np.arange(len(kept)), np.diff(np.append(0, groups)))
    links = _sums((np.diff(np.append(0, ends_a)) * np.diff(np.append(0, ends_b))), groups)

    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[ends_a - 1] = last_b[ends_b - 1] = 1
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, ends_b)[np.searchsorted(ends_a, np.arange(len(a)), side="right")]] = a + last_a * pair.size_a
    order[np.arange(len(b)) + ends_a[np.searchsorted(ends_b, np.arange(len(b)), side="right")]] = 2 * pair.size_a + b + last_b * pair.size_b

    ids = pair.size_a * pair.size_b
    keys, counts = _links(a, b, ends_a, ends_b, owner, pair.size_b, ids)
    text, held = np.divmod(keys, ids)
    codes, number = np.unique(held, return_inverse=True)
    documents = np.bincount(number, weights[kept][text], len(codes)).astype(np.int64)
    to = np.searchsorted(text, np.arange(len(kept)), side="right")
    rows, at, token = [], 0, 0
    for i, n_a, n_b, n_groups, n_links, end in zip(
        kept, np.diff(tokens_a, prepend=0).tolist(), np.diff(tokens_b, prepend=0).tolist(), np.diff(groups, prepend=0).tolist(), links.tolist(), to.tolist()
    ):
        written = b"".join(map(pair.spelled.__getitem__, order[token : token + n_a + n_b].tolist()))[:-1]
        token += n_a + n_b
        digest = hashlib.sha256(texts[i].encode("utf-8", "surrogatepass")).digest()
        rows.append((digest, n_a, n_b, n_groups, n_links, hashlib.sha256(written).hexdigest(), number[at:end].astype(np.int32), counts[at:end]))
        at = end
    return rows, codes, documents


_ALIGNED = (
    "chunk long, digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<int>, links array<long>, codes array<long>, documents array<long>"
)
_KINDS = [pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3]


def _aligned(texts: DataFrame, ranks, model) -> DataFrame:
    """Rows of texts, and one for each chunk that lists its pairs, from distinct (text, weight)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go("aligned tokenizers")
        pair = kept_by_worker("aligned tokenizers", lambda: Pair(ranks.value, model.value))
        chunk = TaskContext.get().partitionId() << 32
        names = [x.split()[0] for x in _ALIGNED.split(", ")]
        for batch in batches:
            weights, at = batch.column(1).to_numpy(), 0
            for some in portions(batch.column(0).to_pylist(), CHUNK):
                rows, codes, documents = align(pair, some, weights[at : at + len(some)])
                at += len(some)
                chunk += 1
                rows = [(chunk, *row, None, None) for row in rows] + [(chunk, *[None] * 8, codes, documents)]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), _KINDS)], names=names)

    return texts.select("text", "weight").mapInArrow(run, _ALIGNED)


def _scored(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds up, for each text of a chunk, the counts of its links and the links to an id's best partner."""
    let_go()
    number = pairs.column("number").to_numpy()
    count, best = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
    count[number], best[number] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    held, links = texts.column("pairs").combine_chunks(), texts.column("links").combine_chunks().flatten().to_numpy()
    ends = np.cumsum(held.value_lengths().to_numpy().astype(np.int64))
    held = held.flatten().to_numpy()
    sums = {"n_best": _sums(links * best[held], ends), "count_sum": _sums(links * count[held], ends)}
    return pa.table({"digest": texts.column("digest"), **{k: pa.array(v, pa.int64()) for k, v in sums.items()}})


def align_documents(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs``.

    ``ranks_path`` names the byte-level rank file of tokenizer A, ``model_path`` the piece model of B.
    n_best counts the links whose pair is the most frequent of its A id, ties included, and count_sum adds
    up the counts of all links.
    """
    spark: SparkSession = docs.sparkSession
    files = [spark.sparkContext.broadcast(read_bytes(spark, path)) for path in (ranks_path, model_path)]
    import sentencepiece

    size_b = sentencepiece.SentencePieceProcessor(model_proto=files[1].value).vocab_size()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    distinct = rows.filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("weight"))
    aligned = stored(_aligned(distinct, *files), "aligned-texts")
    held = aligned.filter("digest IS NULL").select("chunk", F.posexplode(F.arrays_zip("codes", "documents")).alias("number", "pair"))
    held = held.select("chunk", "number", F.col("pair.codes").alias("code"), F.col("pair.documents").alias("documents"))
    counts = stored(held.groupBy("code").agg(F.sum("documents").alias("count")), "pair-counts").withColumn("a", F.expr(f"code div {size_b}"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    known = counts.join(most, "a").select("code", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    answers = held.join(known, "code").select(F.col("chunk").alias("asked_by"), "number", "count", "best")
    texts = aligned.filter("digest IS NOT NULL")
    sums = texts.select("chunk", "digest", "pairs", "links").groupBy("chunk").cogroup(answers.groupBy("asked_by"))
    sums = sums.applyInArrow(_scored, "digest binary, n_best long, count_sum long")
    measured = texts.select("digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(sums, "digest")
    marked = rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    return marked.join(measured, "digest", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
