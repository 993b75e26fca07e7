"""Telling phrases against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gearsight.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_phrase(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, b in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q[i : i + k]] == b}
        ranked = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], start=1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -s))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # Made-up words: some frequent, many rare, in sentences that repeat fixed phrases.
    words = [f"w{i}" for i in range(60)] + ["Éa", "x\x00y", "A", "a"]
    fixed = ["out of the blue sky", "a a a a", "New  York", "one two three four five six"]
    out = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.1 else words[min(int(rng.expovariate(0.1)), 63)] + rng.choice(["", "", ",", "\n"]) for _ in range(40)]
        out.append((" ".join(parts), rng.choice(["en", "de", None])))
    return out + [(None, "en"), ("", "fr"), ("lonely", "it"), (" \t.", None), out[0], out[0]]


@pytest.mark.parametrize("top,least,first", [(2000, 3, None), (5, 4, 3)])
def test_phrases_equal_a_full_count(spark, monkeypatch, rows, top, least, first):
    monkeypatch.setattr(collocations, "CHUNK", 500)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations.best_phrases(docs, top, least, first=first).collect())) == every_phrase(rows, top, least)


def test_no_documents_no_phrases(spark):
    assert collocations.best_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
