"""Arrival delays behind earlier shards, checked against a plain Python running maximum."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from gearsight.operators.arrival import delay_buckets, prior_high_water, reading_delays, shard_latest

START = datetime(2020, 1, 1)


def _readings():
    # Made-up shards: times mostly rise with the shard name; some readings sit
    # in a later shard than their time, some are undated, one shard is all
    # undated, and one reading is repeated.
    rows = []
    for s in range(40):
        name = f"part-{s:05d}.csv"
        for k in range(5):
            rows.append((name, START + timedelta(minutes=10 * s + k)))
        if s % 7 == 3:
            rows.append((name, START + timedelta(minutes=10 * s - 300, microseconds=250)))
        if s % 9 == 4:
            rows.append((name, START + timedelta(minutes=10 * s - 1, seconds=59, microseconds=999_999)))
            rows.append((name, START + timedelta(minutes=10 * s - 1, seconds=59, microseconds=999_999)))
        if s % 5 == 0:
            rows.append((name, None))
    rows += [("part-99999.csv", None), ("part-99999.csv", None)]
    return rows


def _brute_force(rows):
    latest = {}
    for name, ts in rows:
        if ts is not None:
            latest[name] = max(latest.get(name, ts), ts)
    prior, seen = {}, None
    for name in sorted(latest):
        prior[name] = seen
        seen = latest[name] if seen is None else max(seen, latest[name])
    delays = []
    for name, ts in rows:
        if ts is None:
            continue
        mark = prior[name]
        us = 0 if mark is None or mark <= ts else (mark - ts) // timedelta(microseconds=1)
        delays.append(us)
    return prior, delays


def _bucket(us):
    if us == 0:
        return (False, 0, 0)
    s = us // 1_000_000
    if s == 0:
        return (True, 0, 1)
    p = s.bit_length() - 1
    return (True, 2**p, 2 ** (p + 1))


def _frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, TIMESTAMP timestamp")


def test_high_water_is_the_running_maximum_over_earlier_shards(spark):
    rows = _readings()
    prior, _ = _brute_force(rows)
    for blocks in (1, 3, 64):
        got = prior_high_water(shard_latest(_frame(spark, rows)), blocks=blocks).collect()
        assert {r["file_name"]: r["high_water"] for r in got} == prior


def test_delays_match_brute_force(spark):
    rows = _readings()
    prior, delays = _brute_force(rows)
    readings = _frame(spark, rows)
    high_water = prior_high_water(shard_latest(readings), blocks=4)
    got = sorted(r["delay_us"] for r in reading_delays(readings, high_water).collect())
    assert got == sorted(delays)
    assert any(d > 0 for d in delays) and 0 in delays


def test_buckets_count_every_dated_reading_and_admitted_share_rises_to_one(spark):
    rows = _readings()
    _, delays = _brute_force(rows)
    readings = _frame(spark, rows)
    high_water = prior_high_water(shard_latest(readings), blocks=5)
    out = delay_buckets(reading_delays(readings, high_water)).collect()
    expected = Counter(_bucket(us) for us in delays)
    assert {(r["late"], r["lower_s"], r["upper_s"]): r["n"] for r in out} == dict(expected)
    ordered = sorted(out, key=lambda r: (r["late"], r["upper_s"]))
    shares = [r["admitted_share"] for r in ordered]
    assert shares == sorted(shares) and abs(shares[-1] - 1.0) < 1e-12
    assert abs(sum(r["share"] for r in out) - 1.0) < 1e-12
