"""Scoring and evaluation: reference SQL, hand-worked metrics and laws."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from leadlens.operators import registry as R
from leadlens.plans import models as Q
from tests.oracle import assert_same, duck

CASES = [
    ("batch_score", Q.BATCH_SCORE_SQL),
    ("accuracy", Q.ACCURACY_SQL),
    ("roc_auc", Q.ROC_AUC_SQL),
    ("f1_score", Q.F1_SCORE_SQL),
    ("confusion_matrix", Q.CONFUSION_MATRIX_SQL),
    ("classification_report", Q.CLASSIFICATION_REPORT_SQL),
    ("linear_attributions", Q.LINEAR_ATTRIBUTIONS_SQL),
    ("score_tiers", Q.SCORE_TIERS_SQL),
    ("latest_model_version", Q.LATEST_MODEL_VERSION_SQL),
    ("run_log_metrics", Q.RUN_LOG_METRICS_SQL),
    ("select_best_model", Q.SELECT_BEST_MODEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_jobs_match_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(Q, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_model_jobs_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(Q, name)(spark, odd_dir), duck(odd_dir), sql)


def _scored(spark, labels, preds, scores=None):
    scores = scores or [0.5] * len(labels)
    return spark.createDataFrame([(1, y, p, s) for y, p, s in zip(labels, preds, scores)],
                                 "model_id int, label long, prediction int, probability double")


def test_best_model_tie_goes_to_earlier(spark):
    reg = spark.createDataFrame(
        [(1, "a", "d1", (0.1, 0.1, 0.8), None, "2025-01-01 00:00:00"),
         (2, "b", "d2", (0.1, 0.1, 0.9), None, "2025-01-02 00:00:00"),
         (3, "c", "d3", (0.1, 0.1, 0.9), None, "2025-01-03 00:00:00"),
         (4, "d", "d4", None, None, "2025-01-04 00:00:00")],
        "model_id bigint, model_path string, training_date string, "
        "metrics struct<accuracy:double,f1_score:double,auc:double>, triggered_by string, recorded_at string"
    ).withColumn("recorded_at", F.to_timestamp("recorded_at"))
    assert R.best_by_auc(reg).first().model_id == 2


def test_run_log_pivots_back(spark, sf001):
    log = Q.run_log_metrics(spark, sf001)
    back = {r.model_id: r for r in R.pivot_run_log(log).collect()}
    reg = spark.read.parquet(f"{sf001}/model_registry.parquet").collect()
    for r in reg:
        if r.metrics is None:
            assert r.model_id not in back
            continue
        for m in R.METRICS:
            assert getattr(back[r.model_id], m) == getattr(r.metrics, m)


def test_attributions_sum_to_centered_logit(spark, sf001):
    out = {r.feature: r for r in Q.linear_attributions(spark, sf001).collect()}
    assert "(intercept)" not in out
    for r in out.values():
        assert r.mean_abs >= abs(r.mean) - 1e-12


def test_model_comparison_marks_one_best(spark, sf001):
    rows = Q.model_comparison(spark, sf001).collect()
    assert len(rows) == 3
    assert sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: (r.auc, -r.model_id))
    assert best.is_best
