"""Drift tests: hand-worked cases, laws, and the lead jobs against reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from leadlens.operators import drift as D
from leadlens.plans import drift as Q
from tests.oracle import assert_same, duck


def _pair(spark, base, cur, dtype="double"):
    rows = [(v, 0) for v in base] + [(v, 1) for v in cur]
    df = spark.createDataFrame(rows, f"x {dtype}, _side int")
    cols = D.split_columns(df.schema, df.schema, ["x"])
    return D.value_counts(df, cols), cols


def test_ks_and_wasserstein_small_case(spark):
    counts, cols = _pair(spark, [1.0, 2.0, 3.0, 4.0], [2.0, 3.0, 4.0, 5.0])
    ks = D.ks_test(counts, cols).first()
    assert ks.statistic == pytest.approx(0.25)
    w = D.wasserstein(counts, cols).first()
    assert w.distance == pytest.approx(1.0)
    assert w.normalized == pytest.approx(0.894427, abs=1e-6)


def test_chi_square_small_case(spark):
    counts, cols = _pair(spark, ["a"] * 10 + ["b"] * 10 + ["c"] * 10, ["a"] * 5 + ["b"] * 10 + ["c"] * 15, "string")
    r = D.chi_square(counts, cols).first()
    assert r.statistic == pytest.approx(5.0)
    assert r.dof == 2
    assert r.p_value == pytest.approx(0.082085, abs=1e-6)


def test_chi_square_unseen_value_gives_zero(spark):
    counts, cols = _pair(spark, ["a", "b"], ["a", "z"], "string")
    assert D.chi_square(counts, cols).first().p_value == 0.0


def test_z_test_small_case(spark):
    counts, cols = _pair(spark, [0] * 50 + [1] * 50, [0] * 70 + [1] * 30, "int")
    r = D.z_test(counts, cols).first()
    assert r.z == pytest.approx(-2.886751, abs=1e-6)
    assert r.p_value == pytest.approx(0.003892, abs=1e-6)


def test_z_test_constant_side(spark):
    counts, cols = _pair(spark, ["a"] * 5, ["a"] * 7, "string")
    r = D.z_test(counts, cols).first()
    assert (r.z, r.p_value, r.drifted) == (0.0, 1.0, False)


def test_jensen_shannon_disjoint(spark):
    counts, cols = _pair(spark, ["a", "b"], ["c", "d"], "string")
    assert D.jensen_shannon(counts, cols).first().distance == pytest.approx(math.sqrt(math.log(2)))


def test_identical_sides_do_not_drift(spark):
    vals = [float(i % 17) for i in range(300)]
    counts, cols = _pair(spark, vals, vals)
    assert D.wasserstein(counts, cols).first().distance == pytest.approx(0.0)
    assert D.ks_test(counts, cols).first().statistic == pytest.approx(0.0)
    assert D.jensen_shannon(counts, cols).first().distance == pytest.approx(0.0, abs=1e-9)


def test_nan_and_infinity_are_removed(spark):
    counts, cols = _pair(spark, [1.0, float("nan"), float("inf"), None], [1.0, 2.0])
    stats = D.column_stats(counts, cols).first()
    assert (stats.n, stats.m, stats.u) == (1, 2, 2)


def test_dataset_verdict_share(spark):
    res = spark.createDataFrame([("a", "ks", True), ("b", "ks", True), ("c", "ks", False), ("d", "ks", False),
                                 ("e", None, None)], "column_name string, test string, drifted boolean")
    v = D.dataset_verdict(res).first()
    assert (v.tested_columns, v.drifted_columns, v.dataset_drift) == (4, 2, True)
    assert v.drifted_names == ["a", "b"]


CASES = [
    ("drift_value_counts", Q.DRIFT_VALUE_COUNTS_SQL),
    ("drift_test_selection", Q.DRIFT_TEST_SELECTION_SQL),
    ("drift_ks", Q.DRIFT_KS_SQL),
    ("drift_wasserstein", Q.DRIFT_WASSERSTEIN_SQL),
    ("drift_jensen_shannon", Q.DRIFT_JENSEN_SHANNON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_lead_drift_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(Q, name)(spark, sf001), duck(sf001), sql)


def test_lead_drift_on_odd_rows(spark, odd_dir):
    assert_same(Q.drift_value_counts(spark, odd_dir), duck(odd_dir), Q.DRIFT_VALUE_COUNTS_SQL)
