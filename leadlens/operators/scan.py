"""Ordered prefix sums that stay distributed.

A running sum per group (``Window.partitionBy(group).orderBy(x)``) puts a whole
group in one task, and a group here can be a single column holding most of the
data. Instead rows are range-partitioned on ``(group, x)`` so every task holds a
balanced, ordered slice; sums run within each slice (bounded windows), and each
slice's totals are offset by the totals of the slices before it. The slice
table has one row per (slice, group), so it is tiny and is broadcast back.

The input must already be reduced to one row per (group, order value), which
is what makes the written slice table small next to the data it summarises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from leadlens.session import reliable_checkpoint


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                 num_slices: int | None = None) -> DataFrame:
    """Add ``<c>_cum`` (inclusive running sum of ``c`` within the group, ordered by
    ``order_col``) and ``next_<order_col>`` (the next larger value in the group).

    ``(group_cols, order_col)`` must be unique per row (aggregate first).
    """
    n = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Slice ids come from the partition a row lands in, so the slicing is written
    # once (checkpoint, reliable storage) and both branches below read that copy.
    ranged = df.repartitionByRange(n, *group_cols, order_col).withColumn("_slice", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    keys = ["_slice", *group_cols]
    w = Window.partitionBy(*keys).orderBy(order_col)
    local = ranged.withColumns({f"_{c}_local": F.sum(c).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for c in sum_cols})
    local = local.withColumn("_next_local", F.lead(order_col).over(w))

    totals = ranged.groupBy(*keys).agg(*[F.sum(c).alias(f"_{c}_tot") for c in sum_cols],
                                       F.min(order_col).alias("_first"))
    ws = Window.partitionBy(*group_cols).orderBy("_slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys,
                            *[F.coalesce(F.sum(f"_{c}_tot").over(before), F.lit(0)).alias(f"_{c}_off")
                              for c in sum_cols],
                            F.lead("_first").over(ws).alias("_next_slice"))
    out = local.join(F.broadcast(offsets), keys, "left")
    return out.select(*df.columns,
                      *[(F.col(f"_{c}_local") + F.col(f"_{c}_off")).alias(f"{c}_cum") for c in sum_cols],
                      F.coalesce("_next_local", "_next_slice").alias(f"next_{order_col}"))
