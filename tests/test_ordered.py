"""Block-wise running aggregates agree with a plain sorted pass for any block count."""

from __future__ import annotations

from gearsight.operators.ordered import positions, prior_max


def _rows(spark):
    # Made-up names in shuffled order, values that rise and fall, and NULL values.
    names = [f"f-{(i * 37) % 101:03d}" for i in range(101)]
    values = [None if i % 11 == 0 else (i * 13) % 50 for i in range(101)]
    return spark.createDataFrame(list(zip(names, values)), "name string, v int"), names, values


def test_positions_number_rows_in_name_order(spark):
    df, names, _ = _rows(spark)
    expected = {n: i for i, n in enumerate(sorted(names))}
    for blocks in (1, 4, 200):
        got = {r["name"]: r["position"] for r in positions(df, "name", blocks).collect()}
        assert got == expected


def test_prior_max_is_the_max_before_each_row(spark):
    df, names, values = _rows(spark)
    by_name = dict(zip(names, values))
    expected, seen = {}, None
    for n in sorted(names):
        expected[n] = seen
        v = by_name[n]
        if v is not None:
            seen = v if seen is None else max(seen, v)
    for blocks in (1, 3, 200):
        got = {r["name"]: r["before"] for r in prior_max(df, "name", "v", "before", blocks).collect()}
        assert got == expected
