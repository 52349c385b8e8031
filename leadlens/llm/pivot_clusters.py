"""Clusters of vectors around centroids, with bounds from Ptolemy's inequality.

For any four points, |d(v,p) d(c,q) - d(v,q) d(c,p)| <= d(v,c) d(p,q). The distances
of every vector v to a few fixed pivots p, q are stored once. In each round they and
the distances of a centroid c to the pivots bound the distance of v and c from below,
and only centroids that could still be the nearest are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import stored
from leadlens.sources.tables import read_table

CLUSTERS, ROUNDS, WIDTH, SEED = 40, 5, 64, 2
SCALE = 256
PIVOTS = 4
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share of the compared products that rounding may have changed at most.
ROUNDING = 1e-12


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(np.float64))


def least_distances(of_vectors: np.ndarray, of_centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances of vectors (rows) and centroids, from both sides' distances to the pivots."""
    bounds = np.zeros((len(of_vectors), len(of_centroids)))
    between = pivot_distances(pivots, pivots)
    for p, q in combinations(range(len(pivots)), 2):
        if between[p, q]:
            one = np.outer(of_vectors[:, p], of_centroids[:, q])
            other = np.outer(of_vectors[:, q], of_centroids[:, p])
            np.maximum(bounds, (np.abs(one - other) - ROUNDING * (one + other)) / between[p, q], out=bounds)
    return bounds * (1 - ROUNDING)


def nearest(vectors: np.ndarray, bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on a tie, and its squared distance."""
    cluster = bounds.argmin(axis=1)
    distance = np.einsum("ij,ij->i", vectors - centroids[cluster], vectors - centroids[cluster])
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero(bounds[:, number] <= np.sqrt(distance.astype(np.float64)))
        found = squared_distances(vectors[near], centroid)
        better = (found < distance[near]) | (found == distance[near]) & (number < cluster[near])
        cluster[near[better]], distance[near[better]] = number, found[better]
    return cluster, distance


def rows_of(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = SEED, scale: int = SCALE,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign whole-numbered vectors to the nearest of `clusters` centroids: id_col, cluster and squared distance; and the centroids.

    Vectors with `width` components, none of them null or not finite, take part, with
    floor(scale * component). The first centroids are the vectors with the smallest
    seeded hashes of their ids, ties by components; with fewer vectors there are fewer
    centroids, and without any none. Each round replaces a centroid by the rounded-down
    mean of its vectors and leaves it where it has none. Repeated rows all count, and a
    missing id counts as an empty one.
    """
    clean = f"size({vector_col}) = {width} AND forall({vector_col}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < 'inf')"
    whole = f"transform({vector_col}, x -> int(greatest(least(floor({scale} * double(x)), {LARGEST}), -{LARGEST})))"
    kept = vectors.where(clean).select(F.col(id_col).alias("id"), F.expr(whole).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = kept.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in start], dtype=np.int64).reshape(-1, width)
    pivots = centroids[:PIVOTS]
    id_type = kept.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(rows_of(batch.column(1), width, np.int64), pivots)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(distances.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=["id", "vector", "distances"])

    if not len(centroids):
        return kept.selectExpr(f"id AS {id_col}", "0 AS cluster", "0L AS distance"), centroids
    measured = stored(kept.mapInArrow(measure, f"id {id_type}, vector array<int>, distances array<double>"), "vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = rows_of(batch.column("vector"), width, np.int64)
        known = rows_of(batch.column("distances"), len(pivots), np.float64)
        return rows, *nearest(rows, least_distances(known, pivot_distances(centroids, pivots), pivots), centroids)

    def sums(centroids: np.ndarray) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, size = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                rows, cluster, _ = assigned(batch, centroids)
                for number in np.unique(cluster):
                    total[number] += rows[cluster == number].sum(axis=0)
                size += np.bincount(cluster, minlength=len(centroids))
            cluster, component = np.indices(centroids.shape).reshape(2, -1)
            columns = [cluster, component, total.ravel(), np.repeat(size, width)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "component", "total", "size"])

        parts = measured.mapInArrow(add_up, "cluster long, component long, total long, size long")
        return parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))

    for _ in range(rounds):
        moved = centroids.copy()
        for row in sums(centroids).where("size > 0").collect():
            moved[row.cluster, row.component] = row.total // row["size"]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "cluster", "distance"])

    return measured.mapInArrow(assign, f"{id_col} {id_type}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances of its cluster and of all, and the centroid's hash."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid, as below
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    centres = [(n, inertia[n], sum(inertia.values()), hashes[n]) for n in sorted(inertia)]
    centres = spark.createDataFrame(centres, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.join(F.broadcast(centres), "cluster").select(*columns)
