"""Labelled training rows: the split that is held out and bounded samples of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that is kept for testing; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """About `most` rows of each label (all, if there are fewer), chosen by a hash of the id.

    The same rows are chosen again when an executor is lost. The shares have one row
    per label, as has every model fitted on the sample, so they are broadcast; the
    rows themselves are not shuffled.
    """
    shares = rows.groupBy(label).count().select(
        F.col(label).alias("_label"), (F.lit(float(most)) / F.col("count")).alias("_share")
    )
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.withColumn("_place", place).join(F.broadcast(shares), F.col(label) == F.col("_label"))
    return chosen.where("_place < _share").drop("_place", "_label", "_share")
