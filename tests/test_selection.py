"""Run selection and version numbering on made-up run and registration rows."""

from __future__ import annotations

from datetime import datetime

from gearsight.operators import selection

RUNS = "run_id string, model string, run_status string, auroc double, start_time timestamp_ntz, model_path string"


def test_best_run_breaks_ties_by_start_then_run_id(spark):
    # Invented runs with equal AUROC, unfinished runs, zero and NULL metrics.
    runs = spark.createDataFrame(
        [
            ("a", "m", "FINISHED", 0.9, datetime(2021, 1, 1), "p/a"),
            ("b", "m", "FINISHED", 0.9, datetime(2021, 2, 1), "p/b"),
            ("c", "m", "FINISHED", 0.9, datetime(2021, 2, 1), "p/c"),
            ("d", "m", "RUNNING", 0.99, datetime(2021, 3, 1), "p/d"),
            ("e", "m ", "FINISHED", 0.95, datetime(2021, 3, 1), "p/e"),
            ("f", "n", "FINISHED", 0.0, datetime(2021, 3, 1), "p/f"),
            ("g", "n", "FINISHED", None, datetime(2021, 3, 1), "p/g"),
        ],
        RUNS,
    )
    best = {r["model"]: r["run_id"] for r in selection.best_runs(runs).collect()}
    assert best == {"m": "c", "m ": "e"}
    assert [r["run_id"] for r in selection.finished_runs(runs, "m").collect()] == ["a", "b", "c"]
    ranked = {r["run_id"]: r["rank"] for r in selection.runs_by_auroc(runs).collect()}
    assert ranked["d"] == 1 and ranked["e"] == 2 and ranked["c"] < ranked["b"] < ranked["a"]


def test_versions_and_stages(spark):
    log = spark.createDataFrame(
        [(1, "x", "r1", "p1"), (5, "x", "r1", "p1"), (3, "y", "r2", "p2"), (9, "x", "r3", "p3")],
        "seq long, model string, run_id string, model_path string",
    )
    staged = selection.model_stages(selection.model_versions(log)).collect()
    got = {(r["model"], r["version"]): (r["seq"], r["stage"]) for r in staged}
    assert got == {
        ("x", 1): (1, "Archived"),
        ("x", 2): (5, "Archived"),
        ("x", 3): (9, "Production"),
        ("y", 1): (3, "Production"),
    }
    assert selection.production_model(log, "x").first()["run_id"] == "r3"
    assert selection.last_seq(log) == 9
