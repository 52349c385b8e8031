"""Counts, models and object ages beyond what the sample tables hold."""

from __future__ import annotations

import json
import os

import pytest

from leadlens.operators import drift, features, registry, scoring

BILLIONS = 4_000_000_000


def test_drift_tests_with_billions_of_rows(spark):
    rows = [("x", None, float(v), BILLIONS, BILLIONS) for v in (1, 2)]
    counts = spark.createDataFrame(
        rows, "column_name string, value_text string, value_num double, baseline_count bigint, current_count bigint")
    cols = drift.DriftColumns(text=[], numeric=["x"])
    assert drift.ks_test(counts, cols).first()["p_value"] == 1.0
    assert drift.chi_square(counts, cols).first()["statistic"] == 0.0


def test_row_keys_tell_nulls_and_separators_apart(spark):
    rows = [("a", None), (None, "a"), ("a:", "b"), ("a", ":b"), (None, None), ("", ""), ("a", None)]
    keyed = features.with_row_keys(spark.createDataFrame(rows, "x string, y string"))
    assert keyed.select("row_key").distinct().count() == len(rows)


def test_model_with_many_levels_scores(spark):
    rows = [(1, "(intercept)", None, 0.0, None)] + [(1, "city", f"c{i}", i / 25_000, None) for i in range(25_000)]
    table = spark.createDataFrame(rows, "model_id long, feature string, level string, weight double, center double")
    model = scoring.load_models(table)[0]
    cities = spark.createDataFrame([("c24999",), ("c5",), ("new",), (None,)], "city string")
    assert [r[0] for r in cities.select(model.logit(cities)).collect()] == [24_999 / 25_000, 5 / 25_000, 0.0, 0.0]


@pytest.mark.parametrize("keys", [("1", "2026-01-02"), ("2026-01-02", "1")])
def test_all_version_records_stay(spark, tmp_path, keys):
    for number, key in enumerate(keys):
        registry.write_version(spark, f"{tmp_path}/registry", key, number, f"models/{number}", "2026-01-02", None)
    assert registry.current_versions(registry.read_versions(spark, f"{tmp_path}/registry")).count() == 2
