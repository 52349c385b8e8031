"""Training: split quotas and properties, the logistic objective's gradient, saved models."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadlens.functions import presets as P
from leadlens.operators import features as FT
from leadlens.operators.cleaning import LeadCleaner
from leadlens.plans import training


@given(st.dictionaries(st.integers(0, 3), st.integers(1, 500), min_size=1, max_size=4))
@settings(max_examples=200, deadline=None)
def test_quotas_sum_and_share(counts):
    q = FT.test_quotas(counts)
    n = sum(counts.values())
    total = int(np.ceil(0.2 * n - 1e-9))
    assert sum(q.values()) == total
    for k in counts:
        assert abs(q[k] - total * counts[k] / n) < 1 + 1e-9
        assert 0 <= q[k] <= counts[k]


@pytest.mark.parametrize("bits", [1, FT.SPLIT_BITS])
def test_split_is_disjoint_complete_and_stable(spark, monkeypatch, bits):
    monkeypatch.setattr(FT, "SPLIT_BITS", bits)  # with one bit half of the rows have to be ranked
    rows = [(i % 3, i // 3, "x" if i % 7 else None) for i in range(101)] + [(0, 0, "x")] * 2 + [(1, 7, "many")] * 300
    df = spark.createDataFrame(rows, "label long, a long, b string")
    t1, counts, quotas = FT.stratified_split(df, "label")
    t2, _, _ = FT.stratified_split(df.repartition(7), "label")
    tagged = Counter(map(tuple, t1.collect()))
    assert tagged == Counter(map(tuple, t2.collect()))
    assert Counter(r[:3] for r in tagged.elements()) == Counter(rows)
    assert counts == Counter(r[0] for r in rows)
    assert {k: sum(n for r, n in tagged.items() if r[0] == k and r[3]) for k in counts} == quotas
    if bits > 1:
        other, _, _ = FT.stratified_split(df, "label", seed=1)
        assert Counter(map(tuple, other.collect())) != tagged
    everything, _, _ = FT.stratified_split(df, "label", test_fraction=1.0)
    assert everything.where("is_test").count() == len(rows)


def test_logistic_gradient_is_near_zero(spark, sf0001):
    leads = spark.read.parquet(f"{sf0001}/leads.parquet")
    cleaned = LeadCleaner.fit(leads).transform(leads).where(F.col(P.LABEL).isNotNull())
    layout = FT.fit_layout(cleaned, label=P.LABEL)
    vec = layout.transform(cleaned).select(FT.FEATURES, F.col(P.LABEL).cast("double").alias("label"))
    weights = {r.slot: r.weight for r in training.train_logistic(spark, sf0001).collect()}
    x = np.array([r.features.toArray() for r in vec.collect()])
    y = np.array([r.label for r in vec.collect()])
    w = np.array([weights[i] for i in range(x.shape[1])])
    b = weights[-1]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    g = x.T @ (p - y) + w
    gb = (p - y).sum()
    scale = np.abs(x).max(axis=0) + 1
    assert np.max(np.abs(g) / (scale * len(y))) < 1e-4
    assert abs(gb) / len(y) < 1e-4


def test_feature_layout_encodes_unseen_as_zeros(spark):
    train = spark.createDataFrame([("b", 1.0), ("a", None), ("b", 3.0)], "c string, x double")
    layout = FT.fit_layout(train)
    other = spark.createDataFrame([("a", None), ("b", 5.0), ("z", 1.0), (None, 1.0)], "c string, x double")
    vecs = [r.features.toArray().tolist() for r in layout.transform(other).collect()]
    assert vecs == [[2.0, 1.0, 0.0], [5.0, 0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.0, 1.0]]
    slots = [tuple(r) for r in layout.slots(spark).orderBy("slot").collect()]
    assert slots == [(0, "x", None), (1, "c", "a"), (2, "c", "b")]


def test_layout_of_absent_empty_and_odd_columns(spark, tmp_path):
    train = spark.createDataFrame([("b'\\", 1.0, None, None, 5), ("a", float("nan"), None, None, None)],
                                  "`c 1` string, x double, empty string, none double, n int")
    layout = FT.fit_layout(train).save(spark, str(tmp_path / "layout"))
    layout = FT.FeatureLayout.load(spark, str(tmp_path / "layout"))
    assert (layout.numeric, layout.dropped, layout.sizes) == (["x", "n"], ["none"], {"c 1": 2, "empty": 0})
    texts = spark.createDataFrame([("b'\\", "7.5"), (None, "no number")], "`c 1` string, x string")
    vecs = [r.features.toArray().tolist() for r in layout.transform(texts).orderBy(F.desc("x")).collect()]
    assert vecs == [[1.0, 5.0, 1.0, 0.0], [7.5, 5.0, 0.0, 1.0]]


def test_large_vocabularies_are_joined_not_collected(spark):
    leads = spark.range(3000).selectExpr("concat('text ', id) AS note", "double(id) AS x", "id % 2 AS label")
    layout = FT.fit_layout(leads, label="label")
    assert layout.sizes == {"note": 3000} and "text 17" not in repr(layout)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        plan = layout.transform(leads)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_backtest_months(spark, sf0001):
    rows = training.retraining_backtest(spark, sf0001).orderBy("month").collect()
    assert [r.month.month for r in rows] == [2, 3, 4, 5, 6]
    assert rows[0].fixed_auc == rows[0].retrained_auc
    for before, r in zip(rows, rows[1:]):
        assert r.retrained_rows == before.retrained_rows + before.test_rows
        assert r.fixed_rows == rows[0].fixed_rows
