"""Model version records: current record per path, latest model, run log, best run.

The registry is an append-only table of ``(model_id, model_path, training_date,
metrics struct<accuracy, f1_score, auc>, triggered_by, recorded_at)``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS = ["accuracy", "f1_score", "auc"]
REGISTRY_SCHEMA = ("model_id bigint, model_path string, training_date string, "
                   "metrics struct<accuracy:double,f1_score:double,auc:double>, triggered_by string, "
                   "recorded_at timestamp")


def current_versions(registry: DataFrame) -> DataFrame:
    """One row per model path: its newest record (ties by greatest model_id), and
    ``is_latest`` for the single newest record overall."""
    order = F.struct("recorded_at", "model_id")
    cur = registry.groupBy("model_path").agg(F.max_by(F.struct("*"), order).alias("r"))
    cur = cur.select("r.*")
    top = cur.agg(F.max(F.struct("recorded_at", "model_id")).alias("top")).first()["top"]
    out = cur.withColumn("top", F.struct(F.lit(top["recorded_at"]).alias("recorded_at"),
                                         F.lit(top["model_id"]).cast("bigint").alias("model_id"))
                         if top is not None else F.lit(None))
    return out.select("model_path", "model_id", "training_date",
                      F.col("metrics.accuracy").alias("accuracy"), F.col("metrics.f1_score").alias("f1_score"),
                      F.col("metrics.auc").alias("auc"), "triggered_by",
                      (F.struct("recorded_at", "model_id") == F.col("top")).alias("is_latest"))


def run_log(registry: DataFrame) -> DataFrame:
    """One row per record and non-null metric."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"metrics.{m}").cast("double").alias("value"))
                        for m in METRICS])
    e = registry.where(F.col("metrics").isNotNull()).select("model_id", "training_date",
                                                             F.explode(entries).alias("e"))
    return e.select("model_id", "training_date", "e.metric", "e.value").where(F.col("value").isNotNull())


def pivot_run_log(log: DataFrame) -> DataFrame:
    """Back to one row per model with one column per metric."""
    return log.groupBy("model_id").pivot("metric", METRICS).agg(F.first("value"))


def best_by_auc(registry: DataFrame) -> DataFrame:
    """The record with the highest AUC; earlier records (recorded_at, model_id) win ties.

    Equivalent to scanning in time order and keeping a strictly better AUC,
    starting from 0, so records without an AUC above 0 never win.
    """
    auc = F.col("metrics.auc")
    cand = registry.where(auc.isNotNull() & (auc > 0))
    return (cand.orderBy(auc.desc(), F.col("recorded_at").asc(), F.col("model_id").asc()).limit(1)
                .select("model_id", "model_path", "training_date", auc.alias("auc")))


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers meet the old text or the new one, never a part or none."""
    fs = spark._jvm.org.apache.hadoop.fs
    target = fs.Path(path)
    draft = fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fs.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, options)


def write_version(spark: SparkSession, registry: str, key: str, model_id: int, model_path: str, training_date: str,
                  metrics: dict | None, triggered_by: str | None = "manual",
                  recorded_at: dt.datetime | None = None, folder: str | None = None) -> None:
    """Write one version record, with the folder of the model's files, to its own file in one step."""
    recorded_at = (recorded_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    record = {"model_id": model_id, "model_path": model_path, "training_date": training_date,
              "metrics": metrics and {m: metrics.get(m) for m in METRICS}, "triggered_by": triggered_by,
              "recorded_at": recorded_at.isoformat(timespec="microseconds"), "folder": folder}
    replace_text(spark, f"{registry}/{quote(str(key), safe='')}.json", json.dumps(record))


def read_versions(spark: SparkSession, registry: str) -> DataFrame:
    """All version records written to ``registry``, with each model's ``folder``."""
    return spark.read.schema(f"{REGISTRY_SCHEMA}, folder string").json(registry)
