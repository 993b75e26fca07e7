"""Near-duplicate embeddings against all pairs of cosines."""

from __future__ import annotations

import numpy as np

from gearsight.llm.neighbours import near_vectors


def all_pairs(rows: list[tuple], least: float) -> dict:
    usable = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {i: [0, i] for i, _ in rows}
    links = []
    for i, a in usable:
        for j, b in usable:
            if i != j and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                out[i][0] += 1
                links.append((i, j))
    for _ in rows:
        for i, j in links:
            out[i][1] = out[j][1] = min(out[i][1], out[j][1])
    return {i: tuple(x) for i, x in out.items()}


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    # Made-up vectors: dense groups, a chain, exact copies, scaled copies, and unusable ones.
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.2])).tolist() for i in range(240)]
    vectors += rng.normal(size=(120, 16)).tolist() + vectors[:5] * 8 + [[2 * x for x in vectors[0]]]
    vectors += [[float(np.cos(a / 5)), float(np.sin(a / 5))] for a in range(12)]
    vectors += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = list(enumerate(vectors, start=100))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS shard").repartition(3)
    found = {r["vec_id"]: r for r in near_vectors(table, shard_rows=100).collect()}
    expected = all_pairs(rows, 0.95)
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == expected
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_no_vectors_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
