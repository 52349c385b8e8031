"""Sharding of a corpus into parts of bounded size by extendible hashing.

A document's hash bits lead to its shard through a directory. Where the documents
under one prefix exceed the limit, that bucket alone is split on the next bit, so
shards stay within the limit and the others keep their documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

SHARD_BYTES = 64 << 20
#: Directory bits beyond those that equal shards would need, and the fewest bits of a directory.
SPARE_BITS, LEAST_BITS = 6, 10
HASH_BITS = 64
#: Low bits that come from the row instead of the id, to tell rows of the same id apart.
ROW_BITS = 20


def prefix(bits: str, depth: str) -> str:
    """The leading `depth` bits of a 64-bit number (a shift by 64 would shift by 0)."""
    return f"IF({depth} = 0, 0L, shiftrightunsigned({bits}, {HASH_BITS} - {depth}))"


def assign_shards(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard of every document: id_col, shard, depth, n_bytes and shard_bytes.

    shard is the prefix of depth bits, written as 0s and 1s, that the ids' hashes
    share ("all", if nothing is split). n_bytes counts the text in UTF-8; null texts
    have none. A document longer than shard_bytes has a shard to itself. One row
    comes back for each row of docs; rows of the same id may be split.
    """
    own = f"shiftleft(shiftright(xxhash64(`{id_col}`), {ROW_BITS}), {ROW_BITS})"
    row = f"shiftrightunsigned(xxhash64(monotonically_increasing_id()), {HASH_BITS - ROW_BITS})"
    waiting = docs.selectExpr(
        f"`{id_col}`", f"COALESCE(octet_length(`{text_col}`), 0) AS n_bytes", f"{own} | {row} AS bits"
    )
    total = waiting.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(LEAST_BITS, SPARE_BITS + math.ceil(math.log2(max(1, total / shard_bytes))))
    done, top = [], 0
    while True:
        deep = min(HASH_BITS, top + step)
        cells = waiting.groupBy(F.expr(prefix("bits", str(deep))).alias("cell")).agg(
            F.sum("n_bytes").alias("size"), F.count("*").alias("n")
        )
        by_depth = cells.withColumn("depth", F.explode(F.sequence(F.lit(top), F.lit(deep))))
        by_depth = by_depth.withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {deep} - depth)"))
        fitting = by_depth.groupBy("depth", "bucket").agg(F.sum("size").alias("shard_bytes"), F.sum("n").alias("n"))
        fitting = fitting.where(f"shard_bytes <= {int(shard_bytes)} OR n = 1 OR depth = {HASH_BITS}")
        # A cell's shard is the shallowest bucket above it that fits.
        directory = (
            by_depth.select("cell", "depth", "bucket")
            .join(fitting.drop("n"), ["depth", "bucket"])
            .groupBy("cell")
            .agg(F.min(F.struct("depth", "bucket", "shard_bytes")).alias("shard"))
        )
        found = waiting.withColumn("cell", F.expr(prefix("bits", str(deep)))).join(directory, "cell", "left")
        done.append(found.where("shard IS NOT NULL"))
        if deep == HASH_BITS or directory.count() == cells.count():
            break
        waiting, top = found.where("shard IS NULL").select(*waiting.columns), deep
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return placed.selectExpr(
        f"`{id_col}`",
        "IF(shard.depth = 0, 'all', lpad(bin(shard.bucket), shard.depth, '0')) AS shard",
        "shard.depth AS depth",
        "CAST(n_bytes AS LONG) AS n_bytes",
        "shard.shard_bytes AS shard_bytes",
    )


def document_shards(spark: SparkSession, data_dir: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document, each within shard_bytes of text."""
    return assign_shards(read_table(spark, data_dir, "documents"), shard_bytes)
