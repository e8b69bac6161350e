"""Plan shape: model tables are broadcast, points are never joined with points or sent
through row-at-a-time Python, and scans read only the columns a job needs."""

from __future__ import annotations

from pointshape.plans import analysis, inputs, warehouse
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_broadcasts_the_model_and_stays_in_the_jvm(spark):
    plan = _plan(inputs.labelled(spark, f"{data_root()}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scores_need_no_shuffle_of_points_for_the_model(spark):
    plan = _plan(analysis.kmeans_assign(spark, f"{data_root()}/sf0.001"))
    assert plan.count("SortMergeJoin") == 0


def test_summary_scan_prunes_columns(spark):
    plan = _plan(warehouse.coordinate_summary(spark, f"{data_root()}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "points.parquet" in line]
    assert scans and all("batch" not in line.split("ReadSchema:")[-1] for line in scans)


def test_silhouette_needs_no_pairs(spark):
    plan = _plan(analysis.silhouette_score(spark, f"{data_root()}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
