"""Sensor-file readers on small gzip files the test writes, with headers, short lines and bad numbers."""

from __future__ import annotations

import gzip
import os
import tempfile

from gearsight.operators.prepare import prepare_messages, reading_ids
from gearsight.operators.refine import parse_messages
from gearsight.sources.sensor import preview_lines, read_sensor_file_untyped, read_sensor_files

# Invented sensor lines: a header, a short line, an unparsable number, a repeat and a blank line.
D1 = ["AN3,AN4,AN5,AN6,AN7,AN8,AN9,AN10", "1,2,3,4,5,6,7,8", "1,2,3", "0.5,x,0.5,0.5,0.5,0.5,0.5,0.5", "1,2,3,4,5,6,7,8", "", "9,9,9,9,9,9,9,9"]
H1 = [",".join(str(i + j / 4) for j in range(8)) for i in range(300)]


def _folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in [("D1.csv.gz", D1), ("d2.csv.gz", D1[1:3]), ("H1.csv.gz", H1)]:
        with gzip.open(os.path.join(root, name), "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_typed_read_numbers_lines_and_keeps_bad_rows(spark):
    rows = read_sensor_files(spark, _folder()).collect()
    by_key = {(r["file_name"], r["line_no"]): r for r in rows}
    assert len(rows) == 7 + 2 + 300
    assert by_key[("D1.csv.gz", 6)]["AN3"] is None and by_key[("D1.csv.gz", 7)]["AN3"] == 9.0
    assert all(by_key[("D1.csv.gz", 1)][c] is None for c in ["AN3", "AN10"])
    assert by_key[("D1.csv.gz", 3)]["AN5"] == 3.0 and by_key[("D1.csv.gz", 3)]["AN6"] is None
    assert by_key[("D1.csv.gz", 4)]["AN4"] is None and by_key[("D1.csv.gz", 4)]["AN5"] == 0.5
    assert by_key[("D1.csv.gz", 2)]["AN8"] == by_key[("D1.csv.gz", 5)]["AN8"] == 6.0
    assert sorted(n for f, n in by_key if f == "H1.csv.gz") == list(range(1, 301))
    assert by_key[("H1.csv.gz", 300)]["AN3"] == 299.0


def test_untyped_read_and_preview(spark):
    folder = _folder()
    untyped = {r["line_no"]: r for r in read_sensor_file_untyped(spark, os.path.join(folder, "D1.csv.gz")).collect()}
    assert untyped[1]["_c0"] == "AN3" and untyped[3]["_c3"] is None and float(untyped[2]["_c7"]) == 8.0
    head = preview_lines(spark, os.path.join(folder, "H1.csv.gz"), 4).collect()
    assert [r["line_no"] for r in head] == [1, 2, 3, 4] and head[0]["line"] == H1[0]


def test_ids_unique_and_messages_round_trip(spark):
    from datetime import datetime

    lines = read_sensor_files(spark, _folder())
    ids = [r["ID"] for r in reading_ids(lines).collect()]
    assert len(ids) == len(set(ids)) == 309
    prepared = prepare_messages(lines, datetime(2020, 6, 1, 12, 0, 0, 123456), seed=1)
    rows = prepared.collect()
    assert {r["STATUS"] for r in rows if r["file_name"] == "d2.csv.gz"} == {"healthy"}
    assert {r["STATUS"] for r in rows if r["file_name"] == "D1.csv.gz"} == {"damaged"}
    assert all(0 <= r["key"] < 100_000 for r in rows)
    decoded = {r["ID"]: r for r in parse_messages(prepared.select("value")).collect()}
    for r in rows:
        d = decoded[r["ID"]]
        assert d["TIMESTAMP"] == r["TIMESTAMP"]


def test_split_plain_files_are_numbered_across_splits(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented plain (uncompressed) files large enough to be split many times.
    sizes = {"H7.csv": 900, "D8.csv": 40, "H9.csv": 1}
    for name, n in sizes.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write("\n".join(",".join([str(i)] * 8) for i in range(1, n + 1)) + "\n")
    keep = {k: spark.conf.get(k) for k in ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.csv(root).rdd.getNumPartitions() > len(sizes)
        rows = read_sensor_files(spark, root).collect()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    for name, n in sizes.items():
        mine = sorted((r["line_no"], r["AN3"]) for r in rows if r["file_name"] == name)
        assert mine == [(i, float(i)) for i in range(1, n + 1)]
