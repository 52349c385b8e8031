"""Landed-store jobs: type inference rules, reruns that replace, round trips, file drift."""

from __future__ import annotations

import csv
import io
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlens.operators import landing as LD
from leadlens.plans import landed
from leadlens.sources import landed as L
from leadlens.sources.csv_lines import BLOCK_LINES


def _lines_df(spark, files: dict[str, list[str]]):
    rows = [(k, i, line) for k, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "key string, line_no long, line string")


def test_type_inference_rules(spark):
    # Made-up file contents for the test.
    df = _lines_df(spark, {"a.csv": ["i,d,t,e,big", "1,1.5, 12,,99999999999999999999", "-2,1e3,x,NA,1",
                                     "+3,.5,7,,2"]})
    parsed = L.ParsedFiles.of(df)
    types = {r.column_name: (r.data_type, r.non_null) for r in L.infer_types(parsed).collect()}
    assert types == {"i": ("bigint", 3), "d": ("double", 3), "t": ("string", 3), "e": ("string", 0),
                     "big": ("double", 3)}


def test_header_only_file_has_columns(spark):
    parsed = L.ParsedFiles.of(_lines_df(spark, {"h.csv": ["a,b"]}))
    rows = sorted((r.column_name, r.non_null, r.data_type) for r in L.infer_types(parsed).collect())
    assert rows == [("a", 0, "string"), ("b", 0, "string")]


def test_rejects_keep_raw_text(spark):
    # Made-up file contents for the test.
    df = _lines_df(spark, {"r.csv": ["a,b", '1,"x', 'y",2,3\r', "4,5"]})
    parsed = L.ParsedFiles.of(df)
    rej = parsed.rejected.collect()
    assert len(rej) == 1
    assert (rej[0].record_no, rej[0].first_line_no, rej[0].fields, rej[0].expected) == (1, 1, 4, 2)
    assert rej[0].text == '1,"x\ny",2,3'
    acc = {r.record_no: list(r["values"]) for r in parsed.accepted.collect()}
    assert acc == {2: ["4", "5"]}


def test_archive_rerun_replaces(spark, sf001, tmp_path):
    store = str(tmp_path / "archive")
    key = "incoming/lead_export_2025-06-28_0000003.csv"
    first = landed.archive_processed_batch(spark, sf001, key, "2025-06-30", store).count()
    again = landed.archive_processed_batch(spark, sf001, key, "2025-06-30", store).count()
    src = L.lines(spark, sf001).where(F.col("key") == key)
    assert first == again == src.count()
    copy = LD.read_archive(spark, store)
    assert copy.count() == src.count()
    assert copy.select("line_no", "line").exceptAll(src.select("line_no", "line")).count() == 0
    landed.archive_processed_batch(spark, sf001, key, "2025-07-01", store)
    assert LD.read_archive(spark, store).select("archive_key").distinct().count() == 2


def test_warehouse_load_rerun_replaces(spark, sf001, tmp_path):
    store = str(tmp_path / "loads")
    key = "incoming/lead_export_2025-06-28_0000003.csv"
    a = landed.warehouse_load_batch(spark, sf001, key, "2025-06-28", store=store).count()
    b = landed.warehouse_load_batch(spark, sf001, key, "2025-06-28", store=store).count()
    base = spark.read.parquet(f"{sf001}/leads.parquet").count()
    accepted = L.parse(spark, sf001, keys=[key]).accepted.count()
    assert a == b == base + accepted


def test_exported_files_stay_small(spark, tmp_path):
    path = str(tmp_path / "out")
    LD.export_csv(spark.range(120_000).coalesce(1), path)
    lines = spark.read.text(path).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in lines) <= LD.EXPORT_FILE_ROWS + 1
    assert LD.read_exported_csv(spark, path, spark.range(1).schema).distinct().count() == 120_000


def test_csv_export_round_trip(spark, sf001, tmp_path):
    back = landed.csv_export(spark, sf001, str(tmp_path / "out"))
    leads = spark.read.parquet(f"{sf001}/leads.parquet")
    exprs = []
    for f in leads.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.when(c == "", None).otherwise(c)
        elif f.dataType.simpleString() == "double":
            c = F.when(F.isnan(c), None).otherwise(c)
        exprs.append(c.alias(f.name))
    want = leads.select(*exprs)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_display_projection_rule(spark, sf001):
    rows = {r.key: r for r in landed.display_projection(spark, sf001).collect()}
    for key, r in rows.items():
        if key.startswith("uploads/"):
            assert r.display and r.kept_columns == ["Prospect_ID", "Lead_Number", "city", "country", "Prediction"]
        else:
            assert not r.display and r.kept_columns[-1] == "Prediction"


def _brute_counts(rows):
    c = Counter(v for v in rows if v is not None)
    return c


def _headers(folder):
    t = pq.read_table(os.path.join(folder, "lead_file_lines.parquet")).to_pylist()
    out = {}
    for r in t:
        if r["key"].endswith(".csv") and r["line_no"] == 0:
            line = r["line"][1:] if r["line"].startswith("﻿") else r["line"]
            out[r["key"]] = next(csv.reader(io.StringIO(line.rstrip("\r") + "\n", newline="")))
    return out


def test_header_jobs_brute_force(spark, sf001):
    heads = _headers(sf001)
    names = {(r.source, r.position): r for r in landed.normalize_column_names(spark, sf001).collect()}
    for key, head in heads.items():
        norm = [h.strip().lower().replace(" ", "_") for h in head]
        for i, h in enumerate(head):
            r = names[(key, i)]
            assert (r.original_name, r.normalized_name) == (h, norm[i])
            assert r.collision == (norm.count(norm[i]) > 1)
    ref = heads["training/train_reference.csv"]
    got = {(r.key, r.column_name): r.position for r in landed.align_common_columns(spark, sf001).collect()}
    want = {(k, c): ref.index(c) for k, h in heads.items() if k != "training/train_reference.csv"
            for c in h if c in ref}
    assert got == want
