"""Exact search for the vectors with the highest inner product.

A vector is summed up by the mean and deviation of its segments, at first of one
segment, then of more. They bound the distance of two vectors from below, and so
their inner product from above; only pairs that could still enter a query's best
are looked at more finely, and in the end multiplied out.

Queries and candidates are cut into blocks, and every pair of blocks is one group
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Candidates that are compared at once; after each of these steps the best scores so far prune more.
STEP = 1024
SEGMENTS = (1, 4, 16)
PAIRS_AT_ONCE = 1 << 17
#: Below this share of wanted pairs they are multiplied one by one instead of as matrices.
FEW = 0.02


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that squared differences bound squared distances."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    parts = [vectors[:, a:b].astype(np.float64) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    if not parts:
        return np.zeros((len(vectors), 0))
    weight = [np.sqrt(p.shape[1]) for p in parts]
    means = [w * p.mean(axis=1) for w, p in zip(weight, parts, strict=True)]
    return np.stack(means + [w * p.std(axis=1) for w, p in zip(weight, parts, strict=True)], axis=1)


class BestMatches:
    """The k best candidates of each query so far, in order of falling score, then rising id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.einsum("ij,ij->i", vectors.astype(np.float64), vectors.astype(np.float64))
        self.levels = [segment_statistics(vectors, n) for n in SEGMENTS]
        self.query, self.vec, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let more candidates compete."""
        least = np.full(len(self.ids), -np.inf)
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.ids)) == self.k)
        if len(full):
            np.minimum.at(worst := np.full(len(self.ids), np.inf), self.query, self.score)
            least[full] = worst[full]
        norms = np.einsum("ij,ij->i", vectors.astype(np.float64), vectors.astype(np.float64))
        room = 1e-9 * (self.norms[:, None] + norms) + 1e-3
        alive = self.ids[:, None] != ids
        for own, segments in zip(self.levels, SEGMENTS, strict=True):
            # (both squared norms - the least squared distance) / 2 is this product, as the statistics keep the norms.
            alive &= products(own, segment_statistics(vectors, segments), alive) + room >= least[:, None]
        exact = np.sqrt(self.norms.max(initial=0) * norms.max(initial=0)) < 2**52
        score = products(*((m.astype(np.float64) if exact else m) for m in (self.vectors, vectors)), alive)
        if alive.shape[1] > self.k and exact:
            least = np.maximum(least, np.partition(np.where(alive, score, -np.inf), -self.k, axis=1)[:, -self.k])
            alive &= score >= least[:, None]
        query, other = np.nonzero(alive)
        vec = np.concatenate([self.vec, ids[other]])
        score = np.concatenate([self.score, score[query, other].astype(np.int64)])
        query = np.concatenate([self.query, query])
        order = np.lexsort((vec, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[place < self.k]
        self.query, self.vec, self.score = query[place < self.k], vec[best], score[best]


def products(left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Inner products of the rows of left with those of right where wanted; elsewhere any number."""
    if left.dtype == np.float64 and wanted.mean() > FEW:
        return left @ right.T
    out = np.zeros(wanted.shape, dtype=left.dtype)
    a, b = np.nonzero(wanted)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        some = slice(at, at + PAIRS_AT_ONCE)
        out[a[some], b[some]] = np.einsum("ij,ij->i", left[a[some]], right[b[some]])
    return out


def whole_numbers(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """floor(scale * component) of each vector, in rows of the same width; missing components are 0."""
    lists = column.combine_chunks()
    values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width), dtype=np.int64)
    out[np.repeat(np.arange(len(size)), size), np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each query's k rows of `vectors` with the highest inner product: query_id, rank, vec_id, score.

    Components x count as floor(scale * x). A query does not match rows of its own
    id; ties go to the smaller id. Vectors that are null or hold a null or
    non-finite component take no part, and a shorter vector counts as ending in
    zeros. Repeated query ids are searched once. k, if there are as many.
    """
    clean = f"{vector_col} IS NOT NULL AND forall({vector_col}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < 'inf')"
    ids_and_vectors = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    candidates = vectors.where(clean).where(F.col(id_col).isNotNull()).select(*ids_and_vectors)
    asked = queries.where(clean).where(F.col(id_col).isNotNull()).select(*ids_and_vectors).dropDuplicates(["id"])
    rows, most = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked_rows, asked_most = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    query_blocks, blocks = -(-asked_rows // QUERY_BLOCK) or 1, -(-rows // CANDIDATE_BLOCK) or 1
    width = max(most or 0, asked_most or 0)

    def block(of: int, seed: int) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(of))

    def every(of: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))

    cells = asked.select("*", F.lit(True).alias("asks"), block(query_blocks, 1).alias("a"), every(blocks).alias("b"))
    cells = cells.unionByName(
        candidates.select("*", F.lit(False).alias("asks"), every(query_blocks).alias("a"), block(blocks, 2).alias("b"))
    )

    def search(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        ids, numbers = cell["id"].to_numpy(), whole_numbers(cell["vector"], scale, width)
        best = BestMatches(ids[asks], numbers[asks], k)
        others, numbers = ids[~asks], numbers[~asks]
        for at in range(0, len(others) if asks.any() else 0, STEP):
            best.add(others[at : at + STEP], numbers[at : at + STEP])
        return pa.table({"query_id": best.ids[best.query], "vec_id": best.vec, "score": best.score})

    found = cells.groupBy("a", "b").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of each embedding whose id is divisible by `every`, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0), k)
