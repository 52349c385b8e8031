"""Operators on whole corpora, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import shards, shared_passages, similar_sets, source_mix, vector_search
from leadlens.llm.text_arrays import TextBlock

SCHEMA = "doc_id long, text string, source string, spans int, class int"


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, periodic, short, empty and null texts, repeated rows; all text is made up."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 300))) for _ in range(30)]
    passage = " ".join(rng.choice(words) for _ in range(100))
    for _ in range(12):
        copy = texts[0].split()
        copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += [texts[1], texts[1], *(f"{t} {passage} {t[::-1]}" for t in texts[2:8]), "xyz " * 300, "a b", "A  b", None, "", " \n", "é" * 450]
    out = [(i, t, f"s{i % 3}", 1, 2) for i, t in enumerate(texts)]
    return [*out, out[5], out[-1]]


def test_repeated_passages(spark, rows):
    passage = "".join(random.Random(5).choices("hijklm ", k=900))  # made up, and partly shared with a row without an id
    rows = [*rows, (None, f"{passage} without an id {rows[9][1]}", "s0", 1, 2), (90, f"other {passage[150:]}", "s0", 1, 2)]
    texts = [(t or "").encode() for _, t, *_ in rows]
    count = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for (doc, *_), text in zip(rows, texts, strict=True):
        gone = {i + k for i in range(len(text) - 399) if count[text[i : i + 400]] > 1 for k in range(400)}
        expected[doc, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    for most in (shared_passages.MOST_STRETCHES, 1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(shared_passages, "MOST_STRETCHES", most)
            found = shared_passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
        assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
        assert all(r.n_spans == len(r.spans) and r.n_removed == sum(b - a for a, b in r.spans) for r in found)


def test_anchors_behind_the_end_of_a_count_of_places(monkeypatch):
    data = np.random.default_rng(3).integers(97, 123, 9000).astype(np.uint8)  # made-up text
    data[5000:6500] = data[1900:3400]
    data[7000:8000] = 120
    block = TextBlock(data, np.array([0, 700, 9000]), 0)
    expected = shared_passages.stretches(block)
    monkeypatch.setattr(shared_passages, "PLACE_BITS", np.uint64(10))
    for name, values in shared_passages.stretches(block).items():
        assert values.tolist() == expected[name].tolist(), name


def plain_groups(rows):
    """The number of shingles and the group of each id, from all pairs."""

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc: shingles(text) for doc, text, *_ in rows}
    links = [(a, b) for a in sets for b in sets if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    group, before = {doc: doc for doc in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


@pytest.mark.parametrize("block", [similar_sets.BLOCK_SHINGLES, 2000])
def test_large_groups_of_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(2000)]  # made-up words
    rows = []
    for group in range(3):
        text = rng.choices(words, k=150)
        for _ in range(130):  # about as similar as the limit asks, so that some belong to the group and some do not
            copy = list(text)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(150)] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    sets, group = plain_groups(rows)
    assert 10 < len(set(group.values())) < 200
    found = similar_sets.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_near_duplicate_groups(spark, rows):
    sets, group = plain_groups(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = similar_sets.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}
    kept = similar_sets.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_best_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(0, 1, 12).round(1).tolist()) for i in range(200)] + [(200, None), (201, [1.0, None]), (202, [float("nan")])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.array([v for _, v in vectors[:200]], dtype=np.float32).astype(float)).astype(int)
    expected = {
        (q, rank, i, int(whole[i] @ whole[q]))
        for q in range(0, 200, 50)
        for rank, i in enumerate(sorted((i for i in range(200) if i != q), key=lambda i: (-(whole[i] @ whole[q]), i))[:5], 1)
    }
    found = vector_search.top_matches(frame, frame.where("vec_id % 50 = 0"), 5)
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_matches(frame.where("false"), frame.where("false"), 5).count() == 0


def test_shards_fit_their_limit(spark, rows):
    docs = spark.createDataFrame(rows + [(7, "same id " * 20, "s", 1, 2)] * 40, SCHEMA)
    found = shards.assign_shards(docs, 2000).collect()
    size = Counter()
    for r in found:
        size[r.shard] += r.n_bytes
    longest = {r.shard for r in found if r.n_bytes > 2000}
    assert len(found) == docs.count() and all(n <= 2000 or s in longest for s, n in size.items())
    assert all(size[r.shard] == r.shard_bytes for r in found)
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    assert shards.assign_shards(docs.where("false")).count() == 0


def test_mix_reaches_weights(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 10 = 0, 'small', 'large') AS source", "1 AS copy")
    mixed = source_mix.mix_sources(docs, {"small": 1, "large": 1})
    count = {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(count["small"] - 10000) < 600 and abs(count["large"] - 10000) < 600
    spread = mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.var_pop("count"), F.count("*")).first()
    assert abs(spread[1] / 2000 - (1 - np.exp(-5))) < 0.02 and 4 < spread[0] < 6  # of Poisson numbers with mean 5
    assert sorted(mixed.collect()) == sorted(source_mix.mix_sources(docs.repartition(7), {"small": 1, "large": 1}).collect())
    assert source_mix.mix_sources(docs.where("false")).count() == 0
