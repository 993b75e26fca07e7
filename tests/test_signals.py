"""Spectra, unusual readings and explained alarms against brute force on made-up readings."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from gearsight.operators.spectrum import vibration_spectrum
from gearsight.operators.unusual import smallest_covering, unusual_readings
from gearsight.schema import CHANNELS

LINES = "file_name string, line_no long, " + ", ".join(f"{c} double" for c in CHANNELS)
GOLD = "ID long, STATUS string, TIMESTAMP timestamp, " + ", ".join(f"{c} double" for c in CHANNELS)


def test_spectrum_is_that_of_whole_windows(spark):
    rng, width = random.Random(1), 8
    lines = {(f, i): [rng.gauss(0, 1) for _ in CHANNELS] for f, n in (("D1", 35), ("h2", 16), ("short", 7)) for i in range(1, n + 1)}
    lines["D1", 3][0], lines["D1", 12][0], lines["h2", 9][1] = None, math.nan, math.inf
    del lines["D1", 20]
    rows = [(f, i, *values) for (f, i), values in lines.items()] + [("h2", None, *[1.0] * 8)]
    rng.shuffle(rows)
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in vibration_spectrum(spark.createDataFrame(rows, LINES).repartition(3), width).collect()}
    expected = {}
    for f in ("D1", "h2", "short"):
        for c, channel in enumerate(CHANNELS):
            windows = [[lines.get((f, j * width + k), [None] * 8)[c] for k in range(1, width + 1)] for j in range(5)]
            whole = [w for w in windows if all(x is not None and math.isfinite(x) for x in w)]
            for k in range(width // 2 + 1) if whole else []:
                turns = np.exp(-2j * np.pi * k * np.arange(width) / width)
                expected[f, channel, k] = (len(whole), pytest.approx(np.mean([abs(np.dot(w, turns)) ** 2 for w in whole]) / width**2, abs=1e-12))
    assert found == expected
    assert vibration_spectrum(spark.createDataFrame([], LINES), width).count() == 0


def _gold(n: int, seed: int, day: str = "2020-02-01") -> list[tuple]:
    from datetime import datetime

    rng = random.Random(seed)
    rows = []
    for i in range(n):
        status = rng.choice(["healthy", "healthy", "damaged"])
        spread = [1.0] * 5 + [3.0 if status == "damaged" else 1.0] * 3
        rows.append((i, status, datetime.fromisoformat(day), *[rng.gauss(0, s) for s in spread]))
    return rows


def test_unusual_readings_by_their_definition(spark):
    rows = _gold(250, 2) + _gold(20, 2) + [(900, None, None, *[50.0] * 8)]
    found = {(r["ID"], r["STATUS"]): r for r in unusual_readings(spark.createDataFrame(rows, GOLD)).collect()}
    healthy = np.array([r[3:] for r in rows if r[1] == "healthy"])
    inverse, means = np.linalg.inv(np.cov(healthy.T)), healthy.mean(axis=0)
    distance = {(r[0], r[1]): math.sqrt((np.array(r[3:]) - means) @ inverse @ (np.array(r[3:]) - means)) for r in rows}
    reference = sorted(distance[r[0], r[1]] for r in rows if r[1] == "healthy")
    limit = reference[math.ceil(0.99 * len(reference)) - 1]
    for key, row in found.items():
        assert row["distance"] == pytest.approx(distance[key])
        assert row["unusual"] == (distance[key] > limit + 1e-9)
    assert found[900, None]["unusual"]


def test_no_verdict_if_a_channel_follows_from_another(spark):
    rows = [(*r[:4], 2 * r[3] + 1, *r[5:]) for r in _gold(60, 3)]
    assert {(r["distance"], r["unusual"]) for r in unusual_readings(spark.createDataFrame(rows, GOLD)).collect()} == {(None, None)}


def test_smallest_covering_value_with_ties(spark):
    values = [1.0] * 90 + [2.0] * 9 + [3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    assert [smallest_covering(df, "v", p) for p in (90, 91, 99, 100)] == [1.0, 2.0, 2.0, 3.0]
    assert smallest_covering(df.limit(0), "v", 99) is None
