"""Evaluators against brute-force definitions on made-up scores with ties."""

from __future__ import annotations

import itertools
import random

from gearsight.operators.evaluation import accuracy, auroc_value


def _brute_auroc(rows):
    pos = [s for s, l in rows if l == 1.0]
    neg = [s for s, l in rows if l == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auroc_is_exact_with_ties(spark):
    rng = random.Random(4)
    rows = [(float(rng.randint(0, 20)), float(rng.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label double").repartition(5)
    assert abs(auroc_value(df) - _brute_auroc(rows)) < 1e-12


def test_auroc_of_one_class_is_none(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.7, 1.0)], "score double, label double")
    assert auroc_value(df) is None
    assert auroc_value(df.limit(0)) is None


def test_accuracy(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 1.0)], "prediction double, label double")
    row = accuracy(df).first()
    assert row["n"] == 4 and row["accuracy"] == 0.75
    empty = accuracy(df.limit(0)).first()
    assert empty["n"] == 0 and empty["accuracy"] is None
