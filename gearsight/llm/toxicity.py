"""Toxic documents by a support vector machine on a gapped-subsequence string kernel.

Two words are alike if they share subsequences of ``ORDER`` letters. The letters
need not be adjacent: each one skipped weakens a match by ``DECAY``. An insult
with a changed ending, an inserted character or letters set apart thus still
resembles the plain one.

Telling words are those of toxic documents whose letter runs or stems are
over-represented there. Some decide alone, as nearly all documents
that hold them are toxic. Others, such as inflected forms on a stem that clean
texts use now and then, only tell by their number. One machine is trained for
each of the two kinds, against the words of clean documents. Telling words are
also learned with a character inserted. The most common ones become the
landmarks of a Nystroem approximation of the kernel, in which a linear machine is
trained. Training examples are words, not sentences, as labels are known for whole
documents only; phrases of harmless words are therefore not found. As the kernel is a dot product of subsequence counts, the machine folds
into one weight per subsequence, so scoring costs the same for any number of
landmarks.

A document scores by its worst word, or by how many different suspicious words it
holds for its length if that weighs more, mapped to 0..1 by a logistic curve. A
null or empty text has no words and scores lowest. Without labels of both kinds
nothing can be learned, and every document scores 0.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.llm.common import kept_by_worker, portions

ORDER = 4
DECAY = 0.6
#: A match spans at most this many letters.
SPAN = 7
LANDMARKS = 96
#: Labelled documents of each kind that are learned from, and the longest text among them.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHARS = 20_000
#: Log-likelihood ratio from which a run of letters counts as over-represented in toxic documents.
EVIDENCE = 10.0
#: Letters at the start of a word that stand for its stem.
STEM = 5
#: A run of letters decides alone if at least this share of the documents that hold it is toxic.
CERTAIN = 0.9
#: Margins tried as the boundary; the one with the fewest errors on the training documents is taken.
BOUNDARIES = tuple(0.8 + i / 20 for i in range(35))
#: Rounds of training, each with up to so many more clean words that the last machine got wrong.
ROUNDS = 5
HARD_WORDS = 4000
#: Words remembered by a Python worker before it starts afresh.
REMEMBERED = 200_000

_STEPS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Stands for both edges of a word.
_EDGE = "\n"
_APART = re.compile(r"(?<!\w)\w(?:[^\w\n]{1,3}\w(?!\w)){3,}")


def units(text: str) -> list[str]:
    """The words of a text, and each run of single letters set apart, as one word."""
    return [*text.split(), *(x.group() for x in _APART.finditer(text))]


def _bare(word: str) -> str:
    return _NOT_LETTERS.sub("", word.lower())


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and edges of all words as numbers from 1 to 31, with gaps of zeros between words, and where each word starts."""
    bare = [_EDGE + _bare(w) + _EDGE for w in words]
    gap = " " * SPAN
    points = np.frombuffer((gap.join(bare) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    latin = (points >= 97) & (points <= 122)
    letters = np.where(latin, points - 96, np.where(points == 32, 0, np.where(points == ord(_EDGE), 31, 27 + points % 4))).astype(np.int32)
    lengths = np.fromiter(map(len, bare), dtype=np.int64, count=len(bare))
    return letters, np.cumsum(lengths + SPAN) - lengths - SPAN


def _matches(letters: np.ndarray):
    """For each shape of gaps: codes of the subsequences that start at each letter, and their weight."""
    n = len(letters) - SPAN + 1
    for step in _STEPS:
        code = np.zeros(n, dtype=np.int32)
        whole = np.ones(n, dtype=bool)
        for s in step:
            part = letters[s : s + n]
            code = code << 5 | part
            whole &= part > 0
        yield np.where(whole, code, 0), DECAY ** (step[-1] + 1 - ORDER)


def features(words: list[str]) -> list[dict[int, float]]:
    """Subsequence counts of each word, scaled to unit length."""
    letters, starts = _letters(words)
    found: list[dict[int, float]] = [{} for _ in words]
    for codes, weight in _matches(letters):
        at = np.nonzero(codes)[0]
        for i, code in zip((np.searchsorted(starts, at, side="right") - 1).tolist(), codes[at].tolist()):
            found[i][code] = found[i].get(code, 0.0) + weight
    for counts in found:
        norm = sum(v * v for v in counts.values()) ** 0.5
        for code in counts:
            counts[code] /= norm
    return found


@dataclass
class Words:
    """A machine that tells words apart: a weight for each subsequence, and a bias."""

    weights: np.ndarray
    bias: float


@dataclass
class Model:
    """Two machines for words, and the rules that make a verdict on a text of theirs.

    boundary: margin from which a word is toxic.
    count: what each suspicious word, each word and the text itself add to the
        evidence by number, which is toxic above 0.
    """

    alone: Words
    suspicious: Words
    boundary: float = 1.0
    count: tuple[float, float, float] = (0.0, 0.0, -9.0)

    @property
    def bias(self) -> float:
        return self.alone.bias

    def both_margins(self, words: list[str]) -> np.ndarray:
        """Signed distances of each word, by each machine; words too short for a subsequence get the bias."""
        machines = (self.alone, self.suspicious)
        if not words:
            return np.zeros((2, 0))
        letters, starts = _letters(words)
        totals = np.zeros((2, len(letters)), dtype=np.float32)
        power = np.zeros(len(letters), dtype=np.float32)
        n = len(letters) - SPAN + 1
        for codes, weight in _matches(letters):
            for total, machine in zip(totals, machines):
                total[:n] += machine.weights[codes] * np.float32(weight)
            power[:n] += (codes > 0) * np.float32(weight * weight)
        size = np.sqrt(np.maximum(np.add.reduceat(power.astype(np.float64), starts), 1e-9))
        return np.stack([np.add.reduceat(t.astype(np.float64), starts) / size + m.bias for t, m in zip(totals, machines)])

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the clean ones, by the machine for words that decide alone."""
        return self.both_margins(words)[0]

    def evidence(self, worst: np.ndarray, suspicious: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Margin at which texts score as toxic, from their worst word and their numbers of different suspicious words and of all words."""
        each, length, start = self.count
        number = np.where(suspicious > 0, each * suspicious + length * words + start, -9.0)
        return np.maximum(worst, self.boundary + number)

    def score(self, worst: np.ndarray) -> np.ndarray:
        """0 to 1 from a margin; 0.5 at the boundary."""
        return 1 / (1 + np.exp(-np.clip(3 * (worst - self.boundary), -30, 30)))


def _runs(bare: str, size: int = 4) -> set[str]:
    return {bare[i : i + size] for i in range(len(bare) - size + 1)}


def _start(bare: str) -> str:
    """The edge and first letters of a word, which its inflected forms share."""
    return _EDGE + bare[:STEM]


def _telling(texts: list[set[str]], toxic: np.ndarray) -> tuple[Counter, Counter]:
    """Words of toxic documents that decide alone, and all telling ones, with the number of toxic documents that hold them."""
    in_toxic: Counter = Counter()
    in_clean: Counter = Counter()
    for words, bad in zip(texts, toxic):
        (in_toxic if bad else in_clean).update(set().union(map(_start, words), *map(_runs, words)))
    n, m = toxic.sum() + 1.0, (~toxic).sum() + 1.0

    def weight(run: str) -> float:
        a, b = in_toxic[run], in_clean[run]
        if a / n <= b / m:
            return 0.0
        share = (a + b) / (n + m)
        return a * np.log(a / (n * share)) + (b * np.log(b / (m * share)) if b else 0.0)

    weights = {run: w for run in in_toxic if (w := weight(run)) > EVIDENCE}
    certain = {run: w for run, w in weights.items() if in_toxic[run] >= CERTAIN * (in_toxic[run] + in_clean[run])}
    held = Counter(w for words, bad in zip(texts, toxic) if bad for w in words if len(w) >= ORDER)
    alone = Counter({w: c for w, c in held.items() if np.mean([certain.get(r, 0.0) for r in _runs(w)]) > EVIDENCE / 2})
    return alone, alone | Counter({w: c for w, c in held.items() if _start(w) in weights})


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-3, passes: int = 40) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(passes):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(len(w)), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def _learn(telling: Counter, seen: Counter) -> Words:
    """A machine that tells words like the ``telling`` ones from those ``seen`` in clean documents."""
    blank = Words(np.zeros(1 << 5 * ORDER, dtype=np.float32), -9.0)
    positive = [w for w, n in sorted(telling.items(), key=lambda x: (-x[1], x[0])) if n > 1]
    if not positive:
        return blank
    noisy = [w[:i] + "xqz"[i % 3] + w[i:] for w in positive[:LANDMARKS] for i in range(1, len(w))]
    clean = sorted(w for w in seen if len(w) >= ORDER and w not in telling)
    negative = [w for w, _ in seen.most_common(5000) if len(w) >= ORDER and w not in telling]
    landmarks = features(positive[:LANDMARKS])
    shared: dict[int, list[tuple[int, float]]] = {}
    for j, counts in enumerate(landmarks):
        for code, value in counts.items():
            shared.setdefault(code, []).append((j, value))

    def kernel(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(landmarks)))
        for at in range(0, len(words), 1000):
            for i, counts in enumerate(features(words[at : at + 1000]), start=at):
                for code in counts.keys() & shared.keys():
                    for j, other in shared[code]:
                        out[i, j] += counts[code] * other
        return out

    values, vectors = np.linalg.eigh(kernel(positive[:LANDMARKS]))
    kept = values > 1e-6
    half = vectors[:, kept] / np.sqrt(values[kept])
    positive += noisy
    rows = kernel(positive + negative) @ half
    for _ in range(ROUNDS):
        x = np.column_stack([rows, np.ones(len(rows))])
        y = np.append(np.ones(len(positive)), -np.ones(len(negative)))
        w = _machine(x, y, np.where(y > 0, len(negative) / len(positive), 1.0) ** 0.5)
        weights = np.zeros_like(blank.weights)
        for j, beta in enumerate(half @ w[:-1]):
            for code, value in landmarks[j].items():
                weights[code] += beta * value
        machine = Words(weights, float(w[-1]))
        # Clean words that the machine takes for toxic ones, or nearly, are what it has to learn next.
        margins = Model(machine, machine).margins(clean)
        known = set(negative)
        hard = [clean[i] for i in np.argsort(-margins)[:HARD_WORDS] if margins[i] > -1 and clean[i] not in known]
        if not hard:
            break
        negative += hard
        rows = np.concatenate([rows, kernel(hard) @ half])
    return machine


def _count_rule(suspicious: np.ndarray, words: np.ndarray, bad: np.ndarray) -> tuple[float, float, float]:
    """What a suspicious word, any word and the text itself add to the evidence, from texts that hold suspicious words."""
    if not bad.any():
        return Model.count
    x = np.column_stack([suspicious, words / 100, np.ones(len(words))])
    each, length, start = _machine(x, np.where(bad, 1.0, -1.0), np.ones(len(bad)))
    return (float(each), float(length) / 100, float(start)) if each > 0 else Model.count


def train(texts: list[str], toxic: list[int]) -> Model:
    """A model from whole texts and their labels."""
    bad = np.array(toxic, dtype=bool)
    nothing = _learn(Counter(), Counter())
    if not bad.any() or bad.all():
        return Model(nothing, nothing)
    bare = [{_bare(w) for w in t.split()} for t in texts]
    seen = Counter(w for words, b in zip(bare, bad) if not b for w in sorted(words))
    certain, telling = _telling(bare, bad)
    model = Model(_learn(certain, seen), _learn(telling, seen))
    worst, suspicious, words = Scorer(model).measure(texts)
    model.boundary = min(BOUNDARIES, key=lambda b: (np.count_nonzero((worst >= b) != bad), b))
    open_ = (worst < model.boundary) & (suspicious > 0)
    model.count = _count_rule(suspicious[open_], words[open_], bad[open_])
    return model


class Scorer:
    """A model and what it makes of the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, float] = {}
        self.suspicious: dict[str, str] = {}

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: margin of its worst word, number of different suspicious words, number of words."""
        worst: list[float] = []
        suspicious: list[int] = []
        lengths: list[int] = []
        for some in portions(texts):
            words = [units(x) for x in some]
            if len(self.known) > REMEMBERED:
                self.known.clear()
                self.suspicious.clear()
            new = list(set().union(*words) - self.known.keys())
            for at in range(0, len(new), 20_000):
                part = new[at : at + 20_000]
                alone, other = self.model.both_margins(part)
                self.known.update(zip(part, alone.tolist()))
                self.suspicious.update((part[i], _bare(part[i])) for i in np.nonzero(other >= 0)[0])
            get = self.known.__getitem__
            worst += [max(map(get, w), default=self.model.bias) for w in words]
            suspicious += [len({self.suspicious[x] for x in self.suspicious.keys() & set(w)}) for w in words]
            lengths += map(len, words)
        return np.array(worst), np.array(suspicious), np.array(lengths)

    def score(self, texts: list[str]) -> np.ndarray:
        return self.model.score(self.model.evidence(*self.measure(texts)))


def scorer(spark: SparkSession, model: Model):
    """A function from a text column to its toxicity, 0 to 1."""
    sent, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = kept_by_worker(key, lambda: Scorer(sent.value))
        return pa.array(known.score([x or "" for x in texts.to_pylist()]))

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Trains on labelled documents that aren't held out.

    At most ``SAMPLE_DOCUMENTS`` of each label are used, those with the
    smallest hash of their doc_id among texts of up to ``SAMPLE_CHARS``
    characters. Null labels and texts teach nothing.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("is_toxic")
    )
    texts = docs.select(F.col("doc_id").alias("text_id"), F.col("text").alias("body")).filter(F.length("body").between(1, SAMPLE_CHARS))
    rows = []
    for label in (0, 1):
        some = known.filter(F.col("is_toxic") == label).join(texts.select("text_id"), F.col("labelled_id") == F.col("text_id"), "left_semi")
        order = F.xxhash64("labelled_id")
        chosen = [r[0] for r in some.orderBy(order, "labelled_id").limit(SAMPLE_DOCUMENTS).select("labelled_id").collect()]
        rows += [(r[0], r[1], label) for r in texts.filter(F.col("text_id").isin(chosen)).collect()]
    rows.sort()
    return train([r[1] for r in rows], [r[2] for r in rows])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, by a model trained on the others' labels."""
    score = scorer(docs.sparkSession, fit(docs, labels))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), score(F.col("text").cast("string")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns as they were."""
    score = scorer(docs.sparkSession, fit(docs, labels))
    return docs.filter(score(F.col("text").cast("string")) < 0.5)
