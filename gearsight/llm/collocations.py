"""Phrases whose words occur together far more often than their parts would by chance, the best of each language.

Texts are cut into pieces at punctuation and line ends, and pieces into words. A
candidate is a phrase of up to ``LONGEST`` words that occurs often enough. Cut after
its first k words, it scores a * n / (l * r): its own count and that of all words,
over the counts of both parts. The lowest-scoring cut decides.

Phrases grow word by word from their beginnings, best first. Whatever follows the
first word w, cutting there gives at most n / count(w), since no phrase is more
frequent than its rest. So a beginning with a low bound waits until the search needs
it. Each pass over the words counts the phrases that extend the beginnings chosen. A
language is settled when it has enough surviving phrases that score no less than any
bound still waiting; until then more beginnings are let in.

A candidate is dropped if a longer one holds it and is as frequent. Then all its
occurrences have the same word before or after them, which is noticed when they are
counted.

Most words and most phrases of two or three words are rare. Only hashes of them are shuffled at first,
and those that may be frequent are counted by name in a second pass. A rare word can't
be part of a frequent phrase, so texts are stored without rare words, each gap marked
like the end of a piece.

Which phrases a pass counts is told by bitmaps of fixed size over hashes. They may let
more phrases in, whose counts are right too, but never keep one out.

A null text is empty, a null language is ``und``. Ids play no part. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearsight.llm.common import BITMAP_BITS, bitmap, in_bitmap, let_go, stored
from gearsight.session import fresh_folder

LONGEST = 5
#: Bytes of text whose words are numbered together.
CHUNK = 2_000_000

_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def numbered_words(data: bytes) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of a text and the number of each word in order; number 0 ends a piece, number 1 stands for no word."""
    numbers: dict[bytes, int] = defaultdict(count(2).__next__, {b"\n": 0, b"": 1})
    parts = data.replace(b"\n", b" \n ").split(b" ")
    codes = np.fromiter(map(numbers.__getitem__, parts), np.int32, len(parts))
    return list(numbers), codes[codes != 1]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, distinct words and numbered words of each chunk of the batches' texts."""
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for language in sorted(set(languages)):
            for data in _chunks(batch.column(1).filter(pa.array(languages == language))):
                yield language, *numbered_words(data)


def _kind(words: int) -> type:
    """The smallest type that holds the numbers of so many words."""
    return np.uint16 if words < 1 << 16 else np.int32


def _chunks(texts: pa.Array) -> Iterator[bytes]:
    """The texts with one byte for every piece end, in parts of about ``CHUNK`` bytes that cut no piece."""
    data, size = [], 0
    for i in range(len(texts)):
        data.append((texts[i].as_py() or "").encode("utf-8", "surrogatepass").translate(_TABLE))
        size += len(data[-1]) + 1
        if size > CHUNK or i == len(texts) - 1:
            yield from _cut(b"\n".join(data))
            data, size = [], 0


def _cut(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        to = len(data) if len(data) - at <= 2 * CHUNK else data.rfind(b"\n", at, at + CHUNK)
        if to < at:
            to = data.find(b"\n", at + CHUNK)
        to = len(data) if to < 0 else to
        yield data[at:to]
        at = to + 1


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h * _ODD
    return h ^ h >> _SHIFT


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _start(language: str) -> np.uint64:
    """What the hashes of a language's phrases start from."""
    return np.uint64(xxhash.xxh3_64_intdigest(language))


def _phrases(codes: np.ndarray, hashes: np.ndarray, start: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: where phrases begin, and their hashes. No phrase goes beyond a 0."""
    at = np.nonzero(codes)[0]
    h = _mixed(hashes[codes[at]] ^ start)
    ended = np.append(codes, 0)
    for size in range(1, LONGEST + 1):
        yield at, h
        keep = ended[at + size] > 0
        at = at[keep]
        h = _mixed(h[keep] + hashes[codes[at + size]])


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` bits with one for each (language, phrase), whatever their number."""

    def slot(language: str, phrase: str) -> int:
        h = xxhash.xxh3_64_intdigest(language)
        for i, word in enumerate(phrase.encode("utf-8", "surrogatepass").split(b" ")):
            h = h + xxhash.xxh3_64_intdigest(word) if i else h ^ xxhash.xxh3_64_intdigest(word)
            h = h * int(_ODD) & (1 << 64) - 1
            h ^= h >> int(_SHIFT)
        return h & (BITMAP_BITS - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(map(slot, batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["slot"])

    return bitmap(phrases.select("language", "phrase").mapInArrow(run, "slot long"))


def _same(codes: np.ndarray, order: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each group the hash of the word that all its occurrences have beside them, or 0."""
    beside = codes[order]
    low, high = np.minimum.reduceat(beside, starts), np.maximum.reduceat(beside, starts)
    return np.where((low == high) & (low > 0), hashes[low], np.uint64(0)).view(np.int64)


def _tally(words: list[bytes], codes: np.ndarray, hashes: np.ndarray, at: np.ndarray, h: np.ndarray, size: int) -> tuple:
    """Phrase, count and common neighbours of the phrases of ``size`` words that begin at ``at``."""
    if not len(at):
        return [], [], [], []
    order = np.argsort(h, kind="stable")
    spelled = codes[at[order][:, None] + np.arange(size)]
    if size > 1 and ((spelled[1:] != spelled[:-1]).any(axis=1) & (h[order][1:] == h[order][:-1])).any():
        order = np.lexsort([codes[at + j] for j in range(size)])  # different phrases with one hash
        spelled = codes[at[order][:, None] + np.arange(size)]
    starts = np.nonzero(np.append(True, (spelled[1:] != spelled[:-1]).any(axis=1)))[0]
    counts = np.diff(np.append(starts, len(at)))
    before, after = np.where(at > 0, codes[at - 1], 0), np.append(codes, 0)[at + size]
    names = [b" ".join([words[c] for c in row]) for row in spelled[starts].tolist()]
    return names, counts, _same(before, order, starts, hashes), _same(after, order, starts, hashes)


_COUNTED = "language string, phrase string, n long, before long, after long"


class Corpus:
    """The numbered words of all texts, stored once without rare words, and passes over them."""

    def __init__(self, docs: DataFrame, text_col: str, language_col: str, least: int):
        self.spark, self.least = docs.sparkSession, least
        self.sent: list = []  # filters of the current pass

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            let_go()
            for language, words, codes in _numbered(batches):
                h = _mixed(_hashes(words) ^ _start(language)).view(np.int64)
                counts = np.bincount(codes, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(h[2:]), pa.array(counts[2:])], names=["h", "n"])
            let_go()

        texts = docs.select(F.coalesce(F.col(language_col).cast("string"), F.lit("und")), F.col(text_col).cast("string"))
        frequent = self._frequent(texts.mapInArrow(tally, "h long, n long"))

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            let_go()
            for language, words, codes in _numbered(batches):
                hashes, n = _hashes(words), np.count_nonzero(codes)
                keep = in_bitmap(frequent.value, _mixed(hashes ^ _start(language)))
                keep[:2] = False
                codes = np.where(keep, np.cumsum(keep), 0)[codes]
                codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)[: len(codes)]].astype(_kind(np.count_nonzero(keep)))
                columns = [[language], [b" ".join(compress(words, keep))], [hashes[keep].tobytes()], [codes.tobytes()], [n]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["language", "words", "hashes", "codes", "n"])
            let_go()

        folder = fresh_folder(self.spark, "numbered-words")
        # Few chunks to a row group, since a task holds a whole group in memory.
        numbered = texts.mapInArrow(number, "language string, words binary, hashes binary, codes binary, n long")
        numbered.write.option("parquet.block.size", 16 << 20).parquet(folder)
        self.chunks = self.spark.read.parquet(folder)
        self._forget()

    def _pass(self, choose, make, schema: str, spelled: bool) -> DataFrame:
        """What ``make`` returns for the phrases that ``choose`` picks in each chunk; only ``spelled`` ones need the words."""
        names = [x.split()[0] for x in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            let_go()
            for batch in batches:
                for i in range(len(batch)):
                    language, hashes, codes, *words = (column[i].as_py() for column in batch.columns)
                    hashes = np.frombuffer(b"\0" * 8 + hashes, np.uint64)
                    codes = np.frombuffer(codes, _kind(len(hashes) - 1)).astype(np.int32)
                    words = [b"", *words[0].split(b" ")] if words else []
                    for size, at, h in choose(_phrases(codes, hashes, _start(language))):
                        yield pa.RecordBatch.from_arrays(make(language, words, codes, hashes, at, h, size), names=names)
            let_go()

        return self.chunks.select("language", "hashes", "codes", *["words"] * spelled).mapInArrow(run, schema)

    def _counted(self, choose) -> DataFrame:
        """Exact counts of the frequent phrases among those chosen: (language, phrase, a, inside)."""

        def make(language, words, codes, hashes, at, h, size) -> list[pa.Array]:
            phrases, *numbers = _tally(words, codes, hashes, at, h, size)
            columns = [pa.array([language] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())]
            return columns + [pa.array(x, pa.int64()) for x in numbers]

        def all_same(side: str):
            return (F.min(side) == F.max(side)) & (F.min(side) != 0)

        counted = self._pass(choose, make, _COUNTED, spelled=True).groupBy("language", "phrase")
        counted = counted.agg(F.sum("n").alias("a"), (all_same("before") | all_same("after")).alias("inside"))
        found = stored(counted.filter(F.col("a") >= self.least).withColumn("size", F.size(F.split("phrase", " "))), "phrase-counts")
        self._forget()
        return found

    def _forget(self) -> None:
        while self.sent:
            self.sent.pop().destroy()

    def _send(self, bits: np.ndarray):
        self.sent.append(self.spark.sparkContext.broadcast(bits))
        return self.sent[-1]

    def _frequent(self, counts: DataFrame):
        """A bitmap of the hashes ``h`` whose counts ``n`` add up to enough."""
        counts = counts.groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") >= self.least)
        return self._send(bitmap(counts.select(F.col("h").bitwiseAND(F.lit(BITMAP_BITS - 1)).alias("slot"))))

    def _maybe_frequent(self, choose):
        """The choice without phrases that are surely rare, by counts of their hashes."""

        def make(language, words, codes, hashes, at, h, size) -> list[pa.Array]:
            found, counts = np.unique(h, return_counts=True)
            return [pa.array(found.view(np.int64)), pa.array(counts, pa.int64())]

        bits = self._frequent(self._pass(choose, make, "h long, n long", spelled=False))

        def choose_again(phrases):
            for size, at, h in choose(phrases):
                keep = in_bitmap(bits.value, h)
                yield size, at[keep], h[keep]

        return choose_again

    def words(self) -> DataFrame:
        """The frequent words with their counts."""
        return self._counted(lambda phrases: [(1, *next(phrases))])

    def extensions(self, beginnings: DataFrame, size: int) -> DataFrame:
        """The frequent phrases of ``size`` words that extend beginnings one word shorter."""
        bits = self._send(_filter(beginnings))

        def choose(phrases):
            for n, (at, h) in enumerate(phrases, start=1):
                if n == size - 1:
                    chosen = at[in_bitmap(bits.value, h)]
                if n == size:
                    keep = np.isin(at, chosen, assume_unique=True)
                    yield size, at[keep], h[keep]
                    return

        return self._counted(self._maybe_frequent(choose) if size <= 3 else choose)

    def exactly(self, wanted: DataFrame) -> DataFrame:
        """The given phrases, which are known to be frequent, with their counts."""
        bits = self._send(_filter(wanted))

        def choose(phrases):
            for size, (at, h) in enumerate(phrases, start=1):
                keep = in_bitmap(bits.value, h)
                if size > 1:
                    yield size, at[keep], h[keep]

        return self._counted(choose)


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds l, r, n and the score of the lowest-scoring cut, in whole numbers of any size."""
    words = F.split("phrase", " ")
    cuts = phrases.filter(~F.col("inside") | (F.col("size") == LONGEST)).select(
        "language", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("words")
    )
    cuts = cuts.select(
        "language", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, LONGEST), " ").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(part), F.col("a").alias(name)), ["language", part])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, l, r, n = (batch.column(c).to_pylist() for c in ("a", "l", "r", "n"))
            scores = pa.array([1000 * w * z // (x * y) for w, x, y, z in zip(a, l, r, n)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    each = cuts.join(totals, "language").select("language", "phrase", "a", "k", "l", "r", "n")
    each = each.mapInArrow(score, "language string, phrase string, a long, k int, l long, r long, n long, score long")
    lowest = each.groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("language", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def best_phrases(docs: DataFrame, top: int = 2000, least: int = 100, text_col: str = "text", language_col: str = "lang", first: int | None = None) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` surviving phrases of each language with a count of ``least`` or more.

    ``first`` is the number of words per language from which the search starts.
    """
    corpus = Corpus(docs, text_col, language_col, least)
    totals = stored(corpus.chunks.groupBy("language").agg(F.sum("n").alias("n")), "language-sizes")
    words = corpus.words().join(totals, "language").select("language", "phrase", "a", F.expr("1000 * n div a").alias("bound"))
    words = stored(words, "frequent-words")
    best_first = Window.partitionBy("language").orderBy(F.desc("bound"))
    bounds = words.groupBy("language", "bound").agg(F.count(F.lit(1)).alias("words")).withColumn("place", F.sum("words").over(best_first))
    bounds = stored(bounds, "bounds")  # with the number of words that have at least this bound
    lowest = bounds.groupBy("language").agg(F.min("bound").alias("lowest"), F.max("bound").alias("highest"))

    def next_in_line(place: int) -> DataFrame:
        some = bounds.filter(F.col("place") <= place).groupBy("language").agg(F.min("bound").alias("some"))
        return lowest.join(some, "language", "left").select("language", "lowest", F.coalesce("some", "highest").alias("next"))

    place = first or 4 * top
    # Beginnings with a bound of ``low`` or more are let in, those with ``high`` or more have grown already.
    search = stored(next_in_line(place).select("language", F.col("next").alias("low"), F.lit((1 << 63) - 1).alias("high")), "search")
    grown = counts = None
    while True:
        beginnings = words.join(search, "language").filter("bound >= low AND bound < high").select("language", "phrase")
        for size in range(2, LONGEST + 1):
            longer = corpus.extensions(beginnings, size)
            grown = longer if grown is None else grown.unionByName(longer)
            beginnings = longer
            if longer.isEmpty():
                break
        counts = _with_rests(corpus, grown, words.select("language", "phrase", "a") if counts is None else counts)
        found = stored(_ranked(_scored(grown, counts, totals), top), "ranked-phrases")
        last = found.filter(F.col("rank") == top).select("language", F.col("score").alias("last"))
        place *= 8
        waiting = search.join(last, "language", "left").join(next_in_line(place), "language").filter("low > lowest AND coalesce(last < low, true)")
        search = stored(waiting.select("language", F.least("low", F.coalesce("last", "next")).alias("low"), F.col("low").alias("high")), "search")
        if search.isEmpty():
            return found.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _with_rests(corpus: Corpus, grown: DataFrame, counts: DataFrame) -> DataFrame:
    """``counts`` with those of all grown phrases and of whatever follows the first words of one."""
    words = F.split("phrase", " ")
    known = counts.unionByName(grown.select("language", "phrase", "a")).dropDuplicates(["language", "phrase"])
    known = stored(known, "known-counts")
    rests = grown.filter("size > 2").select("language", "size", words.alias("words"))
    rests = rests.select("language", F.explode(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.array_join(F.slice("words", k, LONGEST), " "))).alias("phrase"))
    missing = stored(rests.distinct().join(known, ["language", "phrase"], "left_anti"), "missing-rests")
    if missing.isEmpty():
        return known
    more = corpus.exactly(missing).select("language", "phrase", "a")
    return known.unionByName(more).dropDuplicates(["language", "phrase"])
