"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlens.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as compressed Parquet under spark.checkpoint.dir and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but columns
    of ids and overlapping texts take a fraction of the room.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
