"""The distributed CSV parser against a brute-force, single-document parse."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlens.sources import csv_lines as CL


def brute_force(rows):
    """Records per key via Python's csv reader over each whole document."""
    by_key = {}
    for key, line_no, line in rows:
        if key.endswith(".csv"):
            by_key.setdefault(key, []).append((line_no, line))
    out = {}
    for key, ls in by_key.items():
        ls.sort()
        bodies = []
        for i, (_, line) in enumerate(ls):
            if i == 0 and line.startswith("﻿"):
                line = line[1:]
            bodies.append(line[:-1] if line.endswith("\r") else line)
        doc = "\n".join(bodies) + "\n"
        out[key] = [r for r in csv.reader(io.StringIO(doc, newline=""))]
    return out


def spark_records(spark, rows, block_lines=CL.BLOCK_LINES):
    df = spark.createDataFrame(rows, "key string, line_no long, line string")
    recs = CL.parse_records(df, block_lines=block_lines).collect()
    out = {}
    for r in recs:
        out.setdefault(r.key, {})[r.record_idx] = list(r.fields)
    return {k: [v[i] for i in sorted(v)] for k, v in out.items()}


def _compare(spark, rows, block_lines=CL.BLOCK_LINES):
    want = brute_force(rows)
    got = spark_records(spark, rows, block_lines)
    assert set(got) == set(want)
    for key in want:
        assert len(got[key]) == len(want[key]), key
        for i, (g, w) in enumerate(zip(got[key], want[key])):
            assert g == w, (key, i, g, w)


# Made-up file contents for the test, including malformed quoting.
TRICKY = [
    "a,b,c",
    '1,"x, y",3',
    '2,"say ""hi""",4',
    '3,"open',
    'still inside, "" quote',
    'done" tail,5',
    '4,ab"c,6',
    '5,"",7',
    '"""lead""",x,y\r',
    '6,"multi',
    '',
    'line",8',
    '# exported rows: 6',
    '7,"unterminated',
]


def test_tricky_document(spark):
    rows = [("t.csv", i, line) for i, line in enumerate(TRICKY)]
    rows.append(("skip.CSV", 0, "a,b"))
    _compare(spark, rows)


def test_blocks_do_not_change_the_result(spark):
    rows = [("t.csv", i, line) for i, line in enumerate(TRICKY * 3)]
    _compare(spark, rows, block_lines=2)
    _compare(spark, rows, block_lines=5)


def test_files_of_one_block(spark):
    rows = [(k, i, line) for k in ("a.csv", "b.csv") for i, line in enumerate(
        ['"x', 'y",z', '1,"a', '""b', 'c",', '2,3', '"open'])]
    _compare(spark, rows, block_lines=None)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_landed_files_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder, "lead_file_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no landed lines here")
    t = pq.read_table(path).to_pylist()
    rows = [(r["key"], r["line_no"], r["line"]) for r in t]
    _compare(spark, rows, block_lines=512)


def test_headers_are_read_from_the_first_lines(spark, sf0001):
    # Made-up files; the last two headers end far below the first lines, or never.
    long = ['a,"b', *(["more"] * 400), 'end",c', "1,2,3"]
    files = {"plain.csv": ["\ufeffa,b\r", "1,2"], "break.csv": ['a,"b', 'c",d', '"1', '2",3,4'], "empty.csv": [""],
             "long.csv": long, "open.csv": ['a,"b', "1,2"], "never.csv": ['a,"b', *(["more"] * 300)], "other.txt": ["a"]}
    rows = [(key, i, line) for key, lines in files.items() for i, line in enumerate(lines)]
    made = spark.createDataFrame(rows, "key string, line_no long, line string")
    for lines in (made, spark.read.parquet(f"{sf0001}/lead_file_lines.parquet")):
        whole = {r.key: r.header for r in CL.headers(CL.parse_records(lines)).collect()}
        assert {r.key: r.header for r in CL.read_headers(lines).collect()} == whole
        assert len(whole) > 4
    unread = made.withColumn("line", F.when(F.col("line_no") < 4, F.col("line")).otherwise(F.raise_error("read too far")))
    few = CL.read_headers(unread.where("key IN ('plain.csv', 'break.csv', 'open.csv')"))
    assert {r.key: r.header for r in few.collect()}["break.csv"] == ["a", "b\nc", "d"]
