"""Jobs over the landed-file store: parsing, schema discovery, header checks,
batch choice, inventory, archiving, warehouse loads and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.functions import cleaning as C
from leadlens.functions import presets as P
from leadlens.operators import landing as LD
from leadlens.operators.cleaning import clean_basic
from leadlens.session import new_work_dir
from leadlens.sources import csv_lines as CL
from leadlens.sources import landed as L
from leadlens.sources.tables import LEADS, read_table


def csv_scan(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every accepted field of every landed ``.csv`` object, in long form.

    Records whose field count differs from their header are written aside to
    ``quarantine`` with their key, record number and raw text.
    """
    parsed = L.parse(spark, data_dir)
    quarantine = quarantine or new_work_dir(spark, "csv-quarantine")
    parsed.rejected.write.mode("overwrite").parquet(quarantine)
    return parsed.long()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    return L.parse(spark, data_dir).rejected


def schema_discovery(spark: SparkSession, data_dir: str, register: bool = True) -> DataFrame:
    """Inferred type of every column of every landed CSV; one table definition per prefix."""
    types = L.infer_types(L.parse(spark, data_dir))
    if register:
        L.register_definitions(spark, types)
    return types


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized names of the warehouse columns and of every landed CSV header."""
    leads_cols = read_table(spark, data_dir, LEADS).columns
    wh = spark.createDataFrame([("leads", i, c) for i, c in enumerate(leads_cols)],
                               "source string, position int, original_name string")
    wh = wh.withColumn("normalized_name", C.normalize_name_expr(F.col("original_name")))
    names = wh.unionByName(L.normalized_header_names(CL.read_headers(L.lines(spark, data_dir))))
    dup = F.count(F.lit(1)).over(Window.partitionBy("source", "normalized_name")) > 1
    return names.select("source", F.col("position").cast("int"), "original_name", "normalized_name",
                        dup.alias("collision"))


def align_common_columns(spark: SparkSession, data_dir: str,
                         reference_key: str = L.REFERENCE_KEY) -> DataFrame:
    """Columns each batch shares with the reference file (exact names), in reference order."""
    cols = L.columns_of(CL.read_headers(L.lines(spark, data_dir)))
    ref = cols.where(F.col("key") == reference_key).select(
        F.col("column_name").alias("ref_name"), F.col("position").alias("ref_position"))
    batches = cols.where(F.col("key") != reference_key)
    joined = batches.join(F.broadcast(ref), batches["column_name"] == ref["ref_name"], "inner")
    return joined.select("key", "column_name", F.col("ref_position").cast("int").alias("position")).distinct()


def display_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landed CSV, the columns shown once it is scored."""
    hdr = CL.read_headers(L.lines(spark, data_dir))
    scored = F.concat(F.col("header"), F.array(F.lit("Prediction")))
    want = F.array(*[F.lit(c) for c in P.DISPLAY_COLUMNS])
    has_all = F.forall(want, lambda x: F.array_contains(scored, x))
    return hdr.select("key", has_all.alias("display"),
                      F.when(has_all, want).otherwise(scored).alias("kept_columns"))


def newest_processed_date(spark: SparkSession, data_dir: str) -> str | None:
    """The latest date folder that holds a CSV batch under ``processed/``."""
    row = (L.csv_keys(L.files(spark, data_dir), "processed/")
             .select(F.split("key", "/")[1].alias("d"))
             .where(F.col("d").rlike(r"^\d{4}-\d{2}-\d{2}$"))
             .agg(F.max("d")).first())
    return row[0] if row else None


def latest_batch_scan(spark: SparkSession, data_dir: str, date: str | None = None,
                      mode: str = "fallback") -> DataFrame:
    """Parse the newest CSV batch under ``processed/<date>/`` (fallback: any processed date)."""
    date = date or newest_processed_date(spark, data_dir) or "1970-01-01"
    key = L.latest_batch_key(L.files(spark, data_dir), date, mode)
    if key is None:
        return L.parse(spark, data_dir, keys=[]).long()
    return L.parse(spark, data_dir, keys=[key]).long()


def landed_batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, accepted records and the latest file per landed prefix and batch date."""
    listing = L.csv_keys(L.files(spark, data_dir))
    listing = listing.select("key", "last_modified", "size_bytes",
                             F.substring_index("key", "/", 1).alias("prefix"), LD.batch_date().alias("batch_date"))
    records = (L.parse(spark, data_dir).accepted.groupBy("key")
                .agg(F.count(F.lit(1)).alias("n")))
    joined = listing.join(records, "key", "left")
    latest = F.max_by("key", F.struct("last_modified", "key"))
    return (joined.groupBy("prefix", "batch_date")
                  .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
                       latest.alias("latest_key")))


def _newest_incoming(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    row = (L.csv_keys(L.files(spark, data_dir), "incoming/")
             .orderBy(F.desc("last_modified"), F.desc("key"))
             .select("key", LD.utc_date_of(F.col("last_modified")).alias("d")).first())
    if row is None:
        raise FileNotFoundError("no incoming CSV batch")
    return row["key"], row["d"].isoformat()


def archive_processed_batch(spark: SparkSession, data_dir: str, source_key: str | None = None,
                            date: str | None = None, store: str | None = None) -> DataFrame:
    """Copy a claimed batch (default: the newest incoming file, dated by its
    modification day) to ``processed/<date>/<file name>``."""
    if source_key is None:
        source_key, default_date = _newest_incoming(spark, data_dir)
        date = date or default_date
    store = store or new_work_dir(spark, "archive")
    return LD.archive_batch(spark, L.lines(spark, data_dir), source_key, date, store)


def warehouse_load_batch(spark: SparkSession, data_dir: str, key: str | None = None,
                         date: str | None = None, trigger: str = "manual",
                         store: str | None = None) -> DataFrame:
    """The warehouse after loading one landed batch (default: the newest incoming file)."""
    if key is None:
        key, default_date = _newest_incoming(spark, data_dir)
        date = date or default_date
    date = date or dt.date.today().isoformat()
    base = read_table(spark, data_dir, LEADS)
    parsed = L.parse(spark, data_dir, keys=[key])
    rows = LD.batch_as_warehouse_rows(parsed, key, base.schema, date, trigger)
    store = store or new_work_dir(spark, "warehouse-loads")
    LD.load_batch(spark, rows, store, key, date)
    return LD.warehouse_with_loads(spark, base, store)


def csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the warehouse leads as a headed CSV (replacing the target) and read it back."""
    leads = read_table(spark, data_dir, LEADS)
    path = path or new_work_dir(spark, "leads-csv") + "/leads"
    LD.export_csv(leads, path)
    return LD.read_exported_csv(spark, path, leads.schema)


def preprocess_batch(spark: SparkSession, data_dir: str, key: str = L.REFERENCE_KEY,
                     out_dir: str | None = None, flags: list[str] | None = None) -> DataFrame:
    """Basic cleaning of one landed batch; features and label written as two headed CSVs."""
    typed = L.typed_batch(spark, data_dir, key)
    cleaned = clean_basic(typed, flags=flags)
    order = {c: i for i, c in enumerate(["record_no"] + P.WAREHOUSE_COLUMNS)}
    cols = sorted(cleaned.columns, key=lambda c: (order.get(c, len(order)), cleaned.columns.index(c)))
    cleaned = cleaned.select(*cols)
    out_dir = out_dir or new_work_dir(spark, "preprocessed")
    feats = [c for c in cols if c != P.LABEL]
    LD.export_csv(cleaned.select(*feats), f"{out_dir}/features")
    LD.export_csv(cleaned.select("record_no", P.LABEL), f"{out_dir}/label")
    return cleaned
