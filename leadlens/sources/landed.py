"""The landed-file store: object listing, CSV contents and typed batch frames.

``lead_files`` lists objects (key, last_modified, size_bytes); ``lead_file_lines``
holds the physical lines of every object. Everything here is a DataFrame job
over those two tables; the per-file results (headers, inferred types) that
reach the driver are one row per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions import cleaning as C
from leadlens.sources import csv_lines as CL
from leadlens.session import reliable_checkpoint
from leadlens.sources.tables import LEAD_FILE_LINES, LEAD_FILES, read_table

REFERENCE_KEY = "training/train_reference.csv"

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# --------------------------------------------------------------------------- reading

def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEAD_FILES)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEAD_FILE_LINES)


def csv_keys(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Listing rows of parseable CSV objects (suffix ``.csv``, case-sensitive)."""
    out = listing.where(F.col("key").endswith(".csv"))
    return out.where(F.col("key").startswith(prefix)) if prefix else out


@dataclass
class ParsedFiles:
    """Parsed records of a set of landed objects, split into accepted and rejected."""

    records: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, line_rows: DataFrame, block_lines: int | None = CL.BLOCK_LINES) -> "ParsedFiles":
        # Headers, accepted and rejected records all read the parsed records:
        # they are written once (checkpoint) instead of being parsed per branch.
        records = reliable_checkpoint(CL.parse_records(line_rows, block_lines=block_lines))
        accepted, rejected = CL.accepted_and_rejected(records)
        return cls(records, accepted, rejected)

    def headers(self) -> DataFrame:
        return CL.headers(self.records)

    def long(self) -> DataFrame:
        return CL.long_fields(self.accepted)

    def header_columns(self) -> DataFrame:
        """(key, position, column_name) for every header column."""
        return columns_of(self.headers())


def columns_of(headers: DataFrame) -> DataFrame:
    """(key, position, column_name) for every column of (key, header) rows."""
    named = headers.select("key", F.posexplode("header").alias("position", "column_name"))
    return named.withColumn("position", F.col("position").cast("int"))


def parse(spark: SparkSession, data_dir: str, keys: list[str] | None = None,
          prefix: str | None = None) -> ParsedFiles:
    """Parse the named keys (or every key under ``prefix``, or every key)."""
    rows = lines(spark, data_dir)
    if keys is not None:
        rows = rows.where(F.col("key").isin(keys))
    elif prefix:
        rows = rows.where(F.col("key").startswith(prefix))
    return ParsedFiles.of(rows)


# --------------------------------------------------------------------------- schema inference

def is_whole_number(text: F.Column) -> F.Column:
    """Whether a text is an optional sign and digits that fit in 64 bits."""
    return text.rlike(_INT_RE) & text.try_cast("bigint").isNotNull()


def infer_types(parsed: ParsedFiles) -> DataFrame:
    """Per (key, column_name): position, non_null and the inferred type.

    ``bigint`` when every present value is an optional sign and digits that fit
    in 64 bits, ``double`` when every present value is a decimal number,
    otherwise ``string``. Values are not trimmed. One partial/final aggregate
    over the exploded fields.
    """
    z = parsed.accepted.select("key", F.posexplode("values").alias("position", "value"))
    v = F.col("value")
    is_int = is_whole_number(v)
    is_dec = v.rlike(_DEC_RE)
    stats = (z.groupBy("key", "position")
              .agg(F.count("value").alias("non_null"),
                   F.bool_and(v.isNull() | is_int).alias("all_int"),
                   F.bool_and(v.isNull() | is_dec).alias("all_dec")))
    hdr = parsed.header_columns()
    out = hdr.join(stats, ["key", "position"], "left")
    nn = F.coalesce(F.col("non_null"), F.lit(0)).cast("long")
    dtype = (F.when((nn > 0) & F.col("all_int"), F.lit("bigint"))
              .when((nn > 0) & F.col("all_dec"), F.lit("double"))
              .otherwise(F.lit("string")))
    return out.select("key", "column_name", F.col("position").cast("int").alias("position"),
                      nn.alias("non_null"), dtype.alias("data_type"))


def register_definitions(spark: SparkSession, types: DataFrame, name_prefix: str = "landed_") -> list[str]:
    """Register one table definition per landed prefix (the text before the first ``/``).

    A column's type is the widest type seen for it across the prefix's files
    (bigint < double < string). Returns the registered view names. Only one row
    per (prefix, column) reaches the driver.
    """
    rank = F.when(F.col("data_type") == "bigint", 0).when(F.col("data_type") == "double", 1).otherwise(2)
    per_prefix = (types.withColumn("prefix", F.substring_index("key", "/", 1))
                       .groupBy("prefix", "column_name")
                       .agg(F.max(rank).alias("r"), F.min("position").alias("p"))
                       .orderBy("prefix", "p", "column_name").collect())
    names = {0: T.LongType(), 1: T.DoubleType(), 2: T.StringType()}
    schemas: dict[str, list[T.StructField]] = {}
    for row in per_prefix:
        fields = schemas.setdefault(row["prefix"], [])
        if row["column_name"] not in [f.name for f in fields]:
            fields.append(T.StructField(row["column_name"], names[row["r"]], True))
    registered = []
    for prefix, fields in schemas.items():
        view = name_prefix + "".join(ch if ch.isalnum() else "_" for ch in prefix)
        spark.createDataFrame([], T.StructType(fields)).createOrReplaceTempView(view)
        registered.append(view)
    return registered


# --------------------------------------------------------------------------- batch choice

def latest_key(listing: DataFrame, prefix: str) -> str | None:
    """The newest ``.csv`` key under ``prefix``: greatest last_modified, then greatest key."""
    row = (csv_keys(listing, prefix).orderBy(F.desc("last_modified"), F.desc("key"))
                                   .select("key").limit(1).collect())
    return row[0]["key"] if row else None


def latest_batch_key(listing: DataFrame, date: str, mode: str = "fallback") -> str | None:
    """Newest batch under ``processed/<date>/``; in fallback mode any processed date."""
    key = latest_key(listing, f"processed/{date}/")
    if key is None and mode == "fallback":
        key = latest_key(listing, "processed/")
    if key is None and mode == "strict":
        raise FileNotFoundError(f"no CSV batch under processed/{date}/")
    return key


# --------------------------------------------------------------------------- typed frames

def typed_batch(spark: SparkSession, data_dir: str, key: str, *, parsed: ParsedFiles | None = None,
                types: DataFrame | None = None) -> DataFrame:
    """One landed file as a typed wide DataFrame: ``record_no`` plus its header columns.

    Built from the accepted records' value arrays with positional ``select`` —
    a narrow projection, no pivot shuffle. Types come from :func:`infer_types`.
    """
    parsed = parsed or parse(spark, data_dir, keys=[key])
    types = types if types is not None else infer_types(parsed)
    cols = (types.where(F.col("key") == key).orderBy("position")
                 .select("position", "column_name", "data_type").collect())
    acc = parsed.accepted.where(F.col("key") == key)
    exprs = [F.col("record_no")]
    for r in cols:
        v = F.get("values", F.lit(r["position"]))  # a rejected record may be shorter, and filters may move
        if r["data_type"] == "bigint":
            v = v.try_cast("bigint")
        elif r["data_type"] == "double":
            v = v.try_cast("double")
        exprs.append(v.alias(r["column_name"]))
    if len({r["column_name"] for r in cols}) != len(cols):
        raise ValueError(f"{key}: duplicate header names")
    return acc.select(*exprs)


def normalized_header_names(headers: DataFrame) -> DataFrame:
    """(source, position, original_name, normalized_name) for every column of (key, header) rows."""
    hdr = columns_of(headers)
    return hdr.select(F.col("key").alias("source"), "position",
                      F.col("column_name").alias("original_name"),
                      C.normalize_name_expr(F.col("column_name")).alias("normalized_name"))


def records_as_columns(accepted: DataFrame, columns: list[str], *, normalize: bool = True,
                       keep: tuple[str, ...] = ("key", "record_no")) -> DataFrame:
    """Accepted records of any number of files as one wide frame of text columns.

    Each wanted column is looked up in the record's own header (names
    normalized when ``normalize``; first match wins), so files with different
    column orders or extra and missing columns need no per-file frames: a
    narrow projection over all files at once. Missing columns are NULL.
    """
    header = F.transform("header", lambda h: C.normalize_name_expr(h)) if normalize else F.col("header")
    with_h = accepted.withColumn("_h", header)
    exprs = []
    for c in columns:
        pos = F.array_position("_h", F.lit(c))
        exprs.append(F.when(pos > 0, F.element_at("values", pos.cast("int"))).alias(c))
    return with_h.select(*keep, *exprs)


def field_by_exact_name(name: str) -> F.Column:
    """The value of the header column named exactly ``name`` (NULL when absent)."""
    pos = F.array_position("header", F.lit(name))
    return F.when(pos > 0, F.element_at("values", pos.cast("int")))
