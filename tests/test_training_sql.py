"""Fitted statistics and split quotas against reference SQL."""

from __future__ import annotations

import pytest

from leadlens.plans import training as Q
from tests.oracle import assert_same, duck

CASES = [("impute_mean", Q.IMPUTE_MEAN_SQL), ("impute_mode", Q.IMPUTE_MODE_SQL),
         ("stratified_split", Q.STRATIFIED_SPLIT_SQL), ("one_hot_encode", Q.ONE_HOT_ENCODE_SQL),
         ("feature_matrix", Q.FEATURE_MATRIX_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_training_statistics_match_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(Q, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_training_statistics_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(Q, name)(spark, odd_dir), duck(odd_dir), sql)
