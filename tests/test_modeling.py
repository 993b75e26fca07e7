"""The damage model on the small stored tables: held-out quality, weights, reloads and stream scoring."""

from __future__ import annotations

import os

import pytest
from gearsight.plans import inputs, modelling, scoring


@pytest.fixture(scope="module")
def run(spark, folders):
    return modelling.trained(spark, folders["small"])


def test_run_quality_and_sizes(spark, folders, run):
    eligible = modelling._eligible(spark, folders["small"]).count()
    assert run.train_rows + run.test_rows == eligible
    assert run.auroc >= 0.85
    assert run.max_depth in (4, 5, 6)


def test_depth_search_reports_each_depth(spark, folders, run):
    rows = modelling.cross_validate_depth(spark, folders["small"]).collect()
    assert sorted(r["max_depth"] for r in rows) == [4, 5, 6]
    assert sum(r["chosen"] for r in rows) == 1
    assert all(0.5 <= r["mean_auroc"] <= 1.0 for r in rows)


def test_feature_weights_sum_to_one(spark, folders, run):
    rows = modelling.feature_importance_ranking(spark, folders["small"]).collect()
    assert abs(sum(r["weight"] for r in rows) - 1.0) < 1e-9
    top = sum(r["weight"] for r in rows if r["feature"] in ("AN8", "AN9", "AN10"))
    assert top >= 0.6


def test_each_training_is_a_new_run_with_the_same_outcome(spark, folders, run):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = modelling.train_damage_classifier(spark, folders["small"]).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert again["run_id"] != run.run_id
    assert (again["auroc"], again["accuracy"], again["max_depth"]) == (run.auroc, run.accuracy, run.max_depth)


def test_alarms_fall_with_the_threshold(spark, folders, run):
    rows = sorted(modelling.alarm_threshold_tradeoff(spark, folders["small"]).collect())
    assert [r["threshold_pct"] for r in rows] == list(range(0, 101, 5))
    assert rows[0]["alarms"] == run.test_rows and rows[0]["recall"] == 1.0
    for lower, higher in zip(rows, rows[1:]):
        assert lower["alarms"] >= higher["alarms"] and lower["caught"] >= higher["caught"]
    half = rows[10]
    assert half["precision"] == half["caught"] / half["alarms"] > rows[0]["precision"]


def test_damaged_turbines_show_more_damaged_readings(spark, folders, run):
    rows = modelling.flag_damaged_turbines(spark, folders["small"]).collect()
    assert len(rows) == inputs.sensor_lines(spark, folders["small"]).select("file_name").distinct().count()
    large = [(r["file_name"][0] in "Dd", r["damaged_share"]) for r in rows if r["readings"] >= 50]
    assert min(s for damaged, s in large if damaged) > max(s for damaged, s in large if not damaged)


def test_the_best_stored_run_is_promoted(spark, folders, run):
    history = inputs.runs(spark, folders["small"]), inputs.promotions(spark, folders["small"])
    registry = scoring.Registry(spark, *history)
    registry.record(run)
    with pytest.raises(ValueError):
        registry.record(run)
    stages = scoring.promote_stored_best(registry, run.model, "turbine_gbt_sl").collect()
    assert [r["run_id"] for r in stages if r["stage"] == "Production"] == [run.run_id]
