"""Repeated lines, draws like a target and clusters, against brute force in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from leadlens.llm import pivot_clusters, repeated_lines, target_sample
from leadlens.llm.text_arrays import TextBlock

SCHEMA = "doc_id long, text string, version string, score string, rank string, dropped string, n_lines string"


@pytest.fixture(scope="module")
def rows():
    """Shared, padded, short and empty lines, null and long texts, repeated rows and missing ids; all text is made up."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgéß漢1") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 9))) for _ in range(80)]
    edges = ["", " ", "\t \r", "\x0b\f", " " * 70]

    def line():
        text = rng.choice(lines)
        return rng.choice(edges) + (text.upper() if rng.random() < 0.2 else text) + rng.choice(edges)

    texts = ["\n".join(line() for _ in range(rng.randint(0, 12))) for _ in range(90)]
    texts += [None, "", "\n", "\n\n", "éééé ééééé", "éééé ééééé", "a" * 5000, "A" * 5000 + " \n\n", "the same line\n" * 900 + "end", "x, y;z"]
    out = [(i, t, "v", "s", "r", "d", "n") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[4], *"vsrdn"), (None, f"{lines[5]}\n{lines[5]}", *"vsrdn"), (7, texts[8], *"vsrdn")]


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text)


@pytest.mark.parametrize("least", [2, 4])
def test_repeated_lines(spark, rows, least):
    def order(doc):
        return doc is None, doc

    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    expected = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < least or doc == min(holders[key(x)], key=order)]
        expected[doc, len(lines), len(lines) - len(stay), "\n".join(stay)] += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_lines.drop_repeated_lines(docs, least_documents=least)
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()) == expected
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return len(words), [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("at_once", [7, target_sample.WORDS_AT_ONCE])
def test_buckets_of_runs(monkeypatch, rows, at_once):
    monkeypatch.setattr(target_sample, "WORDS_AT_ONCE", at_once)
    texts = [(text or "").encode() for _, text, *_ in rows]
    block = TextBlock(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), 0)
    found = Counter((t, b) for text, bucket in target_sample.run_buckets(block) for t, b in zip(text.tolist(), bucket.tolist()))
    assert found == Counter((i, zlib.crc32(run) % 10_000) for i, t in enumerate(texts) for run in runs(t.decode())[1])


def test_draw_like_target(spark, rows):
    target = [(i, text) for i, text, *_ in rows[:10]] + [(None, None)]
    all_runs = [runs(text) for _, text, *_ in rows]
    source = Counter(zlib.crc32(run) % 10_000 for _, found in all_runs for run in found)
    wanted = Counter(zlib.crc32(run) % 10_000 for _, text in target for run in runs(text)[1])
    whole = source.total() + 10_000, wanted.total() + 10_000
    expected = []
    for (doc, *_), (n_words, found) in zip(rows, all_runs):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * whole[0] / ((source[b] + 1) * whole[1])))
                 for b in (zlib.crc32(run) % 10_000 for run in found)]
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([n_words >= 20, doc, len(found), sum(gains), sum(gains) + noise, None])
    eligible = sorted((r for r in expected if r[0]), key=lambda r: (-r[4], r[1] is not None, r[1]))
    for rank, row in enumerate(eligible[: 30 * len(eligible) // 100], start=1):
        row[5] = rank
    docs = spark.createDataFrame(rows, SCHEMA)
    found = target_sample.draw_like_target(docs, spark.createDataFrame(target, "item_id long, text string"), percent=30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[1:]) for r in expected)
    assert target_sample.draw_like_target(docs.where("false"), docs.where("false")).count() == 0


def plain_clusters(vectors, start, rounds):
    """Whole-numbered k-means on all pairs."""
    centroids = start
    for last in range(rounds + 1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if last == rounds:
            return cluster, distance.min(axis=1), centroids
        means = [vectors[cluster == n].sum(axis=0) // max((cluster == n).sum(), 1) for n in range(len(centroids))]
        centroids = np.where(np.bincount(cluster, minlength=len(centroids))[:, None] > 0, means, centroids)


@pytest.mark.parametrize("digits", [0, 2])
def test_clusters(spark, digits):
    rng = np.random.default_rng(5)  # rounded to whole numbers, many vectors are equal or equally near
    points = rng.normal(0, 1, (400, 3)).round(digits).astype(np.float32)
    odd = [(900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 3), (903, [1.0]), (904, [float("inf")] * 3)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS cluster", "2 AS id")
    found, centroids = pivot_clusters.cluster_vectors(frame, clusters=12, rounds=4, width=3)
    whole = np.floor(256 * points.astype(float)).astype(np.int64)
    start = sorted([*range(400), 0, 1, 2], key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    cluster, distance, expected = plain_clusters(np.concatenate([whole, whole[:3]]), whole[start], 4)
    assert centroids.tolist() == expected.tolist()
    ids = [*range(400), 0, 1, 2]
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, cluster.tolist(), distance.tolist()))
    few, centroids = pivot_clusters.cluster_vectors(frame.where("vec_id BETWEEN 10 AND 12"), width=3)
    assert few.count() == len(centroids) == 3
    assert pivot_clusters.cluster_vectors(frame.where("false"), width=3)[0].count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(6)
    vectors, centroids, pivots = (rng.integers(-300, 300, (n, 4)) for n in (300, 20, 4))
    bounds = pivot_clusters.least_distances(*(pivot_clusters.pivot_distances(x, pivots) for x in (vectors, centroids)), pivots)
    exact = np.sqrt(((vectors[:, None] - centroids) ** 2).sum(axis=2))
    assert (bounds <= exact).all() and (bounds > 0.5 * exact).mean() > 0.3
