"""Side-effecting operators on landed batches: archive copies, warehouse loads, CSV export.

Each write is keyed so that a rerun replaces its own earlier output instead of
adding to it: Parquet with dynamic partition overwrite on the load's own
partition values.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions import cleaning as C
from leadlens.functions import presets as P
from leadlens.sources.landed import ParsedFiles, records_as_columns
from leadlens.sources.tables import nan_to_null


def utc_date_of(ts) -> F.Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` of a timestamp in UTC, independent of the session time zone."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(86_400_000_000))
    tod = us - day * F.lit(86_400_000_000)

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_from_unix_date(day.cast("int")).cast("string"), F.lit(" "),
                    two(F.floor(tod / 3_600_000_000)), F.lit(":"), two(F.floor(tod / 60_000_000) % 60),
                    F.lit(":"), two(F.floor(tod / 1_000_000) % 60), F.lit("."),
                    F.lpad((tod % 1_000_000).cast("string"), 6, "0"))


def parse_utc_timestamp(text) -> F.Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a UTC timestamp; other text is NULL."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def batch_date() -> F.Column:
    """The date of a listed object: its folder under ``processed/``, else its UTC modification day."""
    return (F.when(F.col("key").startswith("processed/"), F.split("key", "/")[1].try_cast("date"))
             .otherwise(utc_date_of(F.col("last_modified"))))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small named file, replacing it if it exists, on whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def archive_batch(spark: SparkSession, line_rows: DataFrame, source_key: str, date: str,
                  store: str) -> DataFrame:
    """Copy a batch's lines to ``processed/<date>/<file name>`` in the archive store.

    Lines are copied, not parsed. The store is partitioned by date and file
    name and written with dynamic partition overwrite, so a rerun for the same
    source and date leaves exactly one copy. The source rows are untouched.
    """
    name = source_key.rsplit("/", 1)[-1]
    archive_key = f"processed/{date}/{name}"
    rows = (line_rows.where(F.col("key") == source_key)
                     .select(F.lit(archive_key).alias("archive_key"), "line_no", "line",
                             F.lit(date).alias("execution_date"), F.lit(name).alias("file_name")))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("execution_date", "file_name").parquet(store))
    return read_archive(spark, store).where(F.col("archive_key") == archive_key)


def read_archive(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select("archive_key", "line_no", "line")


def batch_as_warehouse_rows(parsed: ParsedFiles, key: str, warehouse_schema: T.StructType,
                            date: str, trigger: str | None) -> DataFrame:
    """The accepted records of ``key`` shaped as warehouse rows, tagged with the load.

    A file column feeds the warehouse column with its normalized name; values
    are converted from their text (``try_cast``; timestamps from
    ``YYYY-MM-DD HH:MM:SS`` in UTC), anything unconvertible becomes NULL.
    """
    acc = parsed.accepted.where(F.col("key") == key)
    header = parsed.headers().where(F.col("key") == key).first()
    names = list(header["header"]) if header else []
    position = {}
    for i, n in enumerate(names):
        position.setdefault(C.normalize_name(n), i)
    exprs = []
    for f in warehouse_schema.fields:
        if f.name in position:
            text = F.get("values", F.lit(position[f.name]))
            if isinstance(f.dataType, T.TimestampType):
                v = parse_utc_timestamp(text)
            elif isinstance(f.dataType, T.StringType):
                v = text
            else:
                v = text.try_cast(f.dataType)
            exprs.append(v.alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    exprs += [F.lit(key).alias("source_file"),
              F.lit(dt.date.fromisoformat(date)).alias("execution_date"),
              F.lit(trigger).cast("string").alias("triggered_by")]
    return nan_to_null(acc.select(*exprs))


def landed_lead_rows(accepted: DataFrame) -> DataFrame:
    """Accepted records of any files as typed lead columns, with ``key``, ``record_no`` and ``campaign_code``.

    Conversion is that of :func:`batch_as_warehouse_rows`, looked up in each record's own header.
    """
    wide = records_as_columns(accepted, [*P.WAREHOUSE_COLUMNS[:-1], "campaign_code"])
    typed = {c: F.col(c).try_cast(kind) for c, kind in P.NUMERIC_TYPES.items()}
    return nan_to_null(wide.withColumns(typed | {"created_at": parse_utc_timestamp(F.col("created_at"))}))


def load_batch(spark: SparkSession, rows: DataFrame, store: str, key: str, date: str) -> None:
    """Append a load to the load store; a rerun of the same file and date replaces it, also with no rows."""
    folder = f"{store}/execution_date={date}/source_file={quote(key, safe='')}"
    rows.drop("execution_date", "source_file").write.mode("overwrite").parquet(folder)


def warehouse_with_loads(spark: SparkSession, base: DataFrame, store: str | None) -> DataFrame:
    """The warehouse table: base rows (untagged) followed by every load in the store."""
    tagged = base.select("*", F.lit(None).cast("string").alias("source_file"),
                         F.lit(None).cast("date").alias("execution_date"),
                         F.lit(None).cast("string").alias("triggered_by"))
    if store is None:
        return tagged
    loads = spark.read.schema(tagged.schema).parquet(store)  # a load may have no rows to infer types from
    return tagged.unionByName(loads.select(*tagged.columns))


CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC", "lineSep": "\n",
}


#: A file whose fields may hold line breaks is read by a single task, so files stay small.
EXPORT_FILE_ROWS = 50_000


def export_csv(df: DataFrame, path: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """Write a headed CSV output (one header per part file), replacing the target."""
    df.write.mode("overwrite").option("maxRecordsPerFile", file_rows).options(**CSV_WRITE_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV back with the given types; empty text and NaN become NULL."""
    df = (spark.read.options(**CSV_WRITE_OPTIONS).option("multiLine", "true")
               .option("mode", "FAILFAST").schema(schema).csv(path))
    exprs = {f.name: F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return nan_to_null(df.withColumns(exprs))
